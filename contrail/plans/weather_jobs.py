"""Coordinate, weather and flight-weather jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import flights as fl
from contrail.operators import weather as wx
from contrail.session import scratch_path
from contrail.sources.files import write_parquet, write_parquet_files
from contrail.sources.tables import read_table, table_path


def coordinates_table(spark: SparkSession, root: str) -> DataFrame:
    return wx.build_coordinates(fl.canonical_flights(spark, root),
                                read_table(spark, root, "coordinates"),
                                read_table(spark, root, "airports"))


def build_coordinates_job(spark: SparkSession, input_root: str, output_path: str) -> DataFrame:
    """Extend the coordinate table to every flight origin and write it, overwriting."""
    write_parquet(coordinates_table(spark, input_root), output_path)
    return spark.read.parquet(output_path)


def build_coordinates(spark: SparkSession, root: str) -> DataFrame:
    return build_coordinates_job(spark, root, scratch_path(spark, "coordinates"))


def airports_with_elevation(spark: SparkSession, root: str) -> DataFrame:
    return wx.airports_with_elevation(read_table(spark, root, "airports"))


def weather_request_grid(spark: SparkSession, root: str, first_month: str = "2022-01",
                         last_month: str = "2023-12") -> DataFrame:
    return wx.month_grid(read_table(spark, root, "coordinates"), first_month, last_month)


def pending_weather_months(spark: SparkSession, root: str) -> DataFrame:
    return wx.pending_months(weather_request_grid(spark, root),
                             read_table(spark, root, "weather_payloads"))


def _write_months(hourly: DataFrame, output_path: str) -> None:
    """Write hourly rows partitioned by year and month, replacing only those months.

    A range shuffle on (year, month, latitude) gives each task a contiguous
    slice, so files per month stay few and a busy month spreads over tasks.
    """
    (hourly.repartitionByRange("year", "month", "latitude_deg").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(output_path))


def weather_hourly_load_job(spark: SparkSession, input_root: str, output_path: str) -> DataFrame:
    """Convert landed monthly payloads into hourly parquet partitioned by year and month.

    Only the partitions present in the input are replaced (dynamic overwrite),
    and each key is reduced to one deterministic copy, so a rerun or a restart
    after a stop leaves the same table.
    """
    hourly = wx.flatten_hourly(read_table(spark, input_root, "weather_payloads"))
    _write_months(hourly, output_path)
    return spark.read.parquet(output_path)


def weather_json_to_parquet_job(spark: SparkSession, json_root: str, output_path: str) -> DataFrame:
    """The same conversion for payloads landed as monthly JSON files ``.../YYYY/M.json``.

    Each file holds one payload object or an array of them; the file path
    supplies ``source_path``, hence year and month.
    """
    from contrail.schemas import INPUT_SCHEMAS
    from contrail.sources.files import read_json_records
    schema = INPUT_SCHEMAS["weather_payloads"]
    payload_schema = type(schema)([f for f in schema.fields if f.name != "source_path"])
    raw = read_json_records(spark, json_root, payload_schema)
    raw = raw.withColumn("source_path", F.col("_metadata.file_path"))
    hourly = wx.flatten_hourly(raw)
    _write_months(hourly, output_path)
    return spark.read.parquet(output_path)


def weather_hourly_load(spark: SparkSession, root: str) -> DataFrame:
    return weather_hourly_load_job(spark, root, scratch_path(spark, "weather_hourly"))


def flight_weather_table(spark: SparkSession, root: str, with_row_id: bool = False) -> DataFrame:
    """The 38-column flight-weather table as a lazy plan over the landed tables."""
    flights = fl.canonical_flights(spark, root, with_row_id=with_row_id)
    origins = wx.origin_lookup(read_table(spark, root, "coordinates"),
                               read_table(spark, root, "airports"))
    hourly = wx.hourly_rows(read_table(spark, root, "weather_payloads"))
    return wx.join_flight_weather(flights, origins, hourly)


def build_flight_weather_job(spark: SparkSession, input_root: str, output_path: str,
                             files: int | None = 10) -> DataFrame:
    """Join flights to origin weather and write the 38-column table in ``files`` files.

    Ten files is the table's customary layout; pass ``files=None`` to let
    every task write its own file when the table is too large for ten writers.
    """
    table = flight_weather_table(spark, input_root)
    if files:
        write_parquet_files(table, output_path, files, scratch_path(spark, "flight_weather_parts"))
    else:
        write_parquet(table, output_path)
    return spark.read.parquet(output_path)


def build_flight_weather(spark: SparkSession, root: str) -> DataFrame:
    return build_flight_weather_job(spark, root, scratch_path(spark, "flight_weather"))


def flight_weather_at_departure_job(spark: SparkSession, input_root: str, output_path: str) -> DataFrame:
    """Join flights to the weather of their real departure hour (UTC) and write the table, overwriting."""
    origins = wx.origin_lookup(read_table(spark, input_root, "coordinates"), read_table(spark, input_root, "airports"))
    zones = spark.read.schema("Origin string, zone string").parquet(table_path(input_root, "airport_zones"))
    zones = zones.where("zone is not null").groupBy("Origin").agg(F.min("zone").alias("zone"))
    hourly = wx.hourly_rows(read_table(spark, input_root, "weather_payloads"))
    write_parquet(wx.join_weather_at_departure(fl.canonical_flights(spark, input_root), origins, zones, hourly), output_path)
    return spark.read.parquet(output_path)


def flight_weather_at_departure(spark: SparkSession, root: str) -> DataFrame:
    return flight_weather_at_departure_job(spark, root, scratch_path(spark, "departure_weather"))


def weather_match_rate(spark: SparkSession, root: str) -> DataFrame:
    return wx.match_rate(flight_weather_table(spark, root))


def weather_disruption_by_condition(spark: SparkSession, root: str) -> DataFrame:
    return wx.disruption_by_condition(flight_weather_table(spark, root))
