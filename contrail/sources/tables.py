"""Reading landed tables with declared schemas, and registering them in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.schemas import INPUT_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, with_row_id: bool = False) -> DataFrame:
    """Read input table ``name`` under ``root`` with its declared schema.

    ``with_row_id`` adds ``_row_id``: the table name, the file's path below the
    table's folder and the row's position in the file. It is stable whatever
    the partitioning, so it can seed hashes for repeatable sampling even where
    whole rows repeat.
    """
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(root, name))
    if with_row_id:
        df = df.withColumn(
            "_row_id",
            F.concat_ws(":", F.lit(name), F.regexp_extract(F.col("_metadata.file_path"), rf"/{name}\.parquet(.*)$", 1),
                        F.col("_metadata.row_index").cast("string")))
    return df


def register_tables(spark: SparkSession, root: str, names=None) -> list[str]:
    """Register input tables as session views with their declared schemas.

    SQL naming a registered table reads the whole table from its files.
    """
    names = list(names or INPUT_SCHEMAS)
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return names


def catalog_tables(spark: SparkSession, root: str) -> DataFrame:
    """Register the twelve input tables and report each one's row count.

    The counts run as one union of per-table aggregates; each aggregate reads
    only parquet footers' worth of columns (an empty projection).
    """
    names = register_tables(spark, root)
    parts = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
