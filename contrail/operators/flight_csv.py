"""Landing raw flight CSV files, from a folder or a table of their lines, as canonical flights.

Lines of all source layouts are read in one pass: each file's header says where
a column stands, and that small table of positions joins the data lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.columns import assemble_date, null_if_nan, parse_iso_date, safe_cast
from contrail.operators.flights import DATE_PARTS, RENAMES
from contrail.schemas import CANONICAL_FLIGHTS
from contrail.session import cut_lineage, small_side

LINES = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
                      T.StructField("line", T.StringType())])

# One field behind a comma. The repeats never give back, so long lines need no deep stack.
FIELD = r',([^",]*+(?:"[^"]*+"[^",]*+)*+)'
MISSING = ("", "NA")

SOURCES = {f.name: [f.name, *(old for old, new in RENAMES.items() if new == f.name)] for f in CANONICAL_FLIGHTS}
SOURCES |= {part: [part] for part in DATE_PARTS}


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all CSV files under ``folder``, with the file's path below it and the line's number from 1.

    Large files are read in blocks by several tasks. Lines are counted per block,
    and the counts of the blocks before it number a block's lines.
    """
    name = F.substring_index(F.col("_metadata.file_path"), "/" + folder.rstrip("/").rsplit("/", 1)[-1] + "/", -1)
    raw = (spark.read.option("recursiveFileLookup", True).text(folder)
           .select(name.alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")))
    blocks = raw.groupBy("file_name", "block").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file_name", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return raw.join(small_side(cut_lineage(starts)), ["file_name", "block"]).select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def _fields(line: Column) -> Column:
    """The fields of a CSV line; a quoted field loses its quotes, and doubled ones become single."""
    inner = lambda x: F.replace(F.regexp_replace(x, '^"|"$', ""), F.lit('""'), F.lit('"'))
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1)), lambda x: F.when(x.startswith('"'), inner(x)).otherwise(x))


def _parsed(lines: DataFrame) -> DataFrame:
    """Data lines with their fields, where each column stands, and whether they are malformed."""
    names = _fields(F.col("line"))
    place = lambda olds: F.greatest(F.lit(0), *[F.array_position("names", old) for old in olds]).cast("int")
    headers = (lines.where("line_no = 1").select("file_name", names.alias("names"))
               .select("file_name", F.size("names").alias("width"),
                       F.struct(*[place(olds).alias(new) for new, olds in SOURCES.items()]).alias("at")))
    open_quote = F.length(F.regexp_replace("line", '[^"]', "")) % 2 == 1
    return (lines.where("line_no <> 1").withColumn("fields", _fields(F.col("line")))
            .join(small_side(headers), "file_name", "left")
            .withColumn("malformed", F.col("width").isNull() | open_quote | (F.size("fields") != F.col("width"))))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines with an open quote or another number of fields than the header, and all of files without one."""
    return _parsed(lines).where("malformed").select("file_name", "line_no", "line")


def landed_flights(lines: DataFrame) -> DataFrame:
    """Well-formed data lines as (file_name, line_no) and the 25 canonical columns.

    Empty fields, ``NA`` and columns that a file lacks are NULL. Repeated flights stay.
    """
    def text(name: str) -> Column:
        value = F.get("fields", F.col(f"at.{name}") - 1)
        return F.when(~value.isin(*MISSING), value)

    parts = [null_if_nan(text(p).try_cast("double")) for p in DATE_PARTS]
    date = F.when(F.col("at.Date") > 0, parse_iso_date(text("Date"))).otherwise(assemble_date(*parts))
    columns = [date.alias("Date") if f.name == "Date" else safe_cast(text(f.name), T.StringType(), f.dataType).alias(f.name)
               for f in CANONICAL_FLIGHTS]
    return _parsed(lines).where("not malformed").select("file_name", "line_no", *columns)
