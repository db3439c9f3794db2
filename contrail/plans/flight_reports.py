"""Flight jobs and reports over a folder of landed tables.

Each report function takes a session and the folder holding the landed
tables and returns a lazy DataFrame; ``build_flights_job`` is the batch job
that writes the canonical table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import flight_csv
from contrail.operators import flights as fl
from contrail.operators import reviews
from contrail.session import scratch_path
from contrail.sources.files import write_parquet
from contrail.sources.tables import read_table, table_path

log = logging.getLogger(__name__)


def build_flights_job(spark: SparkSession, input_root: str, output_path: str) -> DataFrame:
    """Harmonise the three flight layouts and write the canonical table, overwriting.

    Columns that the harmonisation would silently lose are reported first.
    Returns the written table, read back.
    """
    unmapped = fl.unmapped_columns(spark, input_root).collect()
    if unmapped:
        log.warning("unmapped flight source columns: %s",
                    ", ".join(f"{r.source}.{r.column}" for r in unmapped))
    write_parquet(fl.canonical_flights(spark, input_root), output_path)
    return spark.read.parquet(output_path)


def build_flights(spark: SparkSession, root: str) -> DataFrame:
    return build_flights_job(spark, root, scratch_path(spark, "flights"))


def land_flight_csv_job(spark: SparkSession, input_path: str, output_path: str, quarantine_path: str) -> DataFrame:
    """Land raw CSV lines as flights, overwriting; malformed lines go to ``quarantine_path``.

    The input is a folder of CSV files, or a Parquet table of their lines where its
    name ends in ``.parquet``. Returns the landed flights, read back.
    """
    if input_path.rstrip("/").endswith(".parquet"):
        lines = spark.read.schema(flight_csv.LINES).parquet(input_path)
    else:
        lines = flight_csv.numbered_lines(spark, input_path)
    write_parquet(flight_csv.malformed_lines(lines), quarantine_path)
    write_parquet(flight_csv.landed_flights(lines), output_path)
    return spark.read.parquet(output_path)


def land_flight_csv(spark: SparkSession, root: str) -> DataFrame:
    return land_flight_csv_job(spark, table_path(root, "flight_csv_lines"), scratch_path(spark, "csv_flights"),
                               scratch_path(spark, "csv_malformed"))


def unmapped_source_columns(spark: SparkSession, root: str) -> DataFrame:
    return fl.unmapped_columns(spark, root)


def carrier_delay_ranking(spark: SparkSession, root: str) -> DataFrame:
    return fl.carrier_delay_ranking(fl.canonical_flights(spark, root))


def top_delay_carriers(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return fl.top_delay_carriers(fl.canonical_flights(spark, root), k)


def carrier_cancellation_ranking(spark: SparkSession, root: str, coded_only: bool = True) -> DataFrame:
    return fl.carrier_cancellation_ranking(fl.canonical_flights(spark, root),
                                           read_table(spark, root, "airlines"), coded_only)


def carrier_diversion_ranking(spark: SparkSession, root: str) -> DataFrame:
    return fl.carrier_diversion_ranking(fl.canonical_flights(spark, root),
                                        read_table(spark, root, "airlines"))


def carrier_delays_by_year(spark: SparkSession, root: str, carrier: str = "AA") -> DataFrame:
    return fl.carrier_delays_by_year(fl.canonical_flights(spark, root), carrier)


def carrier_disruption_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return fl.carrier_disruption_scorecard(fl.canonical_flights(spark, root),
                                           read_table(spark, root, "airlines"))


def active_carriers(spark: SparkSession, root: str) -> DataFrame:
    return fl.active_carriers(fl.canonical_flights(spark, root), read_table(spark, root, "airlines"))


def delayed_flights_job(spark: SparkSession, input_root: str, output_path: str) -> DataFrame:
    """Write the delayed flights as a parquet table, overwriting; returns it read back."""
    write_parquet(fl.delayed_flights(fl.canonical_flights(spark, input_root)), output_path)
    return spark.read.parquet(output_path)


def delayed_flights(spark: SparkSession, root: str) -> DataFrame:
    return delayed_flights_job(spark, root, scratch_path(spark, "delayed_flights"))


def weather_cancelled_flights(spark: SparkSession, root: str) -> DataFrame:
    return fl.weather_cancelled_flights(fl.canonical_flights(spark, root))


def cancellation_summary(spark: SparkSession, root: str) -> DataFrame:
    return fl.cancellation_summary(fl.canonical_flights(spark, root))


def cancelled_delay_audit(spark: SparkSession, root: str) -> DataFrame:
    return fl.cancelled_delay_audit(fl.canonical_flights(spark, root))


def flight_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return fl.null_profile(fl.canonical_flights(spark, root))


def distinct_flight_values(spark: SparkSession, root: str) -> DataFrame:
    return fl.distinct_flight_values(fl.canonical_flights(spark, root))


def origin_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return fl.value_counts(fl.canonical_flights(spark, root), "Origin", "flights")


def flight_sample(spark: SparkSession, root: str, fraction: float = 0.08, seed: int = 213) -> DataFrame:
    sampled = fl.sample_rows(fl.canonical_flights(spark, root, with_row_id=True), fraction, seed)
    return sampled.drop("_row_id")


def pending_flight_years(spark: SparkSession, root: str, last_year: int = 2023) -> DataFrame:
    return fl.pending_flight_years(fl.canonical_flights(spark, root), last_year=last_year)


def missing_origins(spark: SparkSession, root: str) -> DataFrame:
    return fl.missing_origins(fl.canonical_flights(spark, root), read_table(spark, root, "coordinates"))


def route_disruption_ranking(spark: SparkSession, root: str) -> DataFrame:
    return fl.route_disruption_ranking(fl.canonical_flights(spark, root))


def carrier_route_trend(spark: SparkSession, root: str) -> DataFrame:
    return fl.carrier_route_trend(fl.canonical_flights(spark, root))


def carrier_rating_vs_delays(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier and year: review ratings beside delayed and cancelled shares."""
    ratings = reviews.coded_ratings_by_year(read_table(spark, root, "reviews"))
    return reviews.rating_vs_operations(ratings, fl.canonical_flights(spark, root))


def carrier_delay_minutes_by_cause(spark: SparkSession, root: str) -> DataFrame:
    return fl.delay_minutes_by_cause(fl.canonical_flights(spark, root))
