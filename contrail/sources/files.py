"""File sinks and file-shaped sources: parquet, CSV and JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_parquet(df: DataFrame, path: str, files: int | None = None, mode: str = "overwrite",
                  partition_by=(), compression: str | None = None) -> None:
    """Write ``df`` as parquet; ``files`` fixes the file count (a shuffle, or a coalesce for 1)."""
    if files == 1:
        df = df.coalesce(1)
    elif files:
        df = df.repartition(files)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)


def write_parquet_files(df: DataFrame, path: str, files: int, scratch: str) -> None:
    """Write a large ``df`` as ``files`` parquet files, overwriting.

    Every task first writes its own rows to ``scratch``. The final writers then read
    compressed columns there, a fraction of the size that the same rows have in a shuffle.
    """
    write_parquet(df, scratch, compression="zstd")
    held = df.sparkSession.read.schema(df.schema).parquet(scratch)
    # A table of fewer pieces than files is small enough to be dealt row by row.
    few = held.rdd.getNumPartitions() < files
    (held.repartition(files) if few else held.coalesce(files)).write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, paths, recursive: bool = False,
                 glob: str | None = None, schema: StructType | str | None = None) -> DataFrame:
    """Read many parquet files or folders as one table, optionally walking sub-folders."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(*([paths] if isinstance(paths, str) else paths))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", partition_by=(),
              header: bool = True) -> None:
    """Write CSV with a header; quoted multi-line text survives a read back with ``read_csv``."""
    writer = df.write.mode(mode).option("header", header).option("escape", '"')
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, paths, schema: StructType | str | None = None,
             header: bool = True, encoding: str = "UTF-8") -> DataFrame:
    """Read CSV files or globs; quoted fields may span lines."""
    reader = (spark.read.option("header", header).option("multiLine", True)
              .option("escape", '"').option("encoding", encoding))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(paths)


def read_json_records(spark: SparkSession, paths, schema: StructType | str) -> DataFrame:
    """Read JSON files holding one object or an array of objects each."""
    return spark.read.schema(schema).option("multiLine", True).json(paths)


def write_json_arrays(records: DataFrame, files: DataFrame, by: list[str], path: str) -> None:
    """Write one file per row of ``files``, each a JSON array of the records with equal values of ``by``.

    Every file is streamed by one task, record by record, under a folder per value
    of ``by``. A rerun replaces these folders and no others. Files without records
    hold an empty array; NULL fields are written.
    """
    record = F.to_json(F.struct(*[c for c in records.columns if c not in by]), {"ignoreNullFields": "false"})
    bracket = lambda place, sign: files.select(*by, F.lit(place).alias("place"), F.lit(sign).alias("value"))
    lines = (bracket(0, "[").unionByName(records.select(*by, F.lit(1).alias("place"), record.alias("value")))
             .unionByName(bracket(2, "]")))
    in_order = Window.partitionBy(*by).orderBy("place", "value")
    follows = (F.col("place") == 1) & (F.lag("place").over(in_order) == 1)
    (lines.select(*by, F.when(follows, F.concat(F.lit(","), F.col("value"))).otherwise(F.col("value")).alias("value"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).text(path))


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """The files that ``write_json_arrays`` wrote, one row each, and their records."""
    files = spark.read.text(path).where("value = '['").drop("value")
    return files, read_json_records(spark, path, schema)


def read_json_tuples(spark: SparkSession, path: str, names: list[str],
                     types: list[str] | None = None) -> DataFrame:
    """Read files that each hold one JSON array of positional arrays, e.g. ``[[2019, 1, "X"]]``.

    Each file is one record (``wholetext``), parsed as ``array<array<string>>``
    and exploded into one row per tuple; element ``i`` becomes column ``names[i]``.
    """
    types = types or ["string"] * len(names)
    raw = spark.read.option("wholetext", True).text(path)
    rows = raw.select(F.explode(F.from_json("value", "array<array<string>>")).alias("t"))
    return rows.select(*[F.get(F.col("t"), i).try_cast(typ).alias(n)
                         for i, (n, typ) in enumerate(zip(names, types))])
