"""The canonical flight table and the carrier reports built on it.

Three landed layouts (legacy 1987-2008 with split date parts, and two modern
layouts with upper-case names) are harmonised into one 25-column table.
Every report is a single aggregation pass over that table; dimension
lookups join after the aggregation, when they meet one row per carrier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.columns import assemble_date, parse_iso_date, safe_cast, uniform_hash
from contrail.schemas import CANONICAL_COLUMNS, CANONICAL_FLIGHTS, DELAY_CAUSES, FLIGHT_TABLES
from contrail.session import small_side
from contrail.sources.tables import read_table, table_path

# Source column -> canonical column, for the modern layouts (upper-case names).
RENAMES = {
    "FL_DATE": "Date",
    "OP_CARRIER": "UniqueCarrier",
    "OP_CARRIER_FL_NUM": "FlightNum",
    "ORIGIN": "Origin",
    "DEST": "Dest",
    "CRS_DEP_TIME": "CRSDepTime",
    "DEP_TIME": "DepTime",
    "DEP_DELAY": "DepDelay",
    "TAXI_OUT": "TaxiOut",
    "WHEELS_OFF": "WheelsOff",
    "WHEELS_ON": "WheelsOn",
    "TAXI_IN": "TaxiIn",
    "CRS_ARR_TIME": "CRSArrTime",
    "ARR_TIME": "ArrTime",
    "ARR_DELAY": "ArrDelay",
    "CANCELLED": "Cancelled",
    "CANCELLATION_CODE": "CancellationCode",
    "DIVERTED": "Diverted",
    "CRS_ELAPSED_TIME": "CRSElapsedTime",
    "ACTUAL_ELAPSED_TIME": "ActualElapsedTime",
    "AIR_TIME": "AirTime",
    "DISTANCE": "Distance",
    "CARRIER_DELAY": "CarrierDelay",
    "WEATHER_DELAY": "WeatherDelay",
    "NAS_DELAY": "NASDelay",
    "SECURITY_DELAY": "SecurityDelay",
    "LATE_AIRCRAFT_DELAY": "LateAircraftDelay",
    # the third layout names carrier and flight number differently
    "AIRLINE_CODE": "UniqueCarrier",
    "FL_NUMBER": "FlightNum",
}

# Legacy date parts, folded into Date.
DATE_PARTS = ("Year", "Month", "DayofMonth")

# Columns dropped on purpose: wheel times (modern) and weekday and tail number (legacy).
DROPPED_BY_RULE = ("WHEELS_OFF", "WHEELS_ON", "WheelsOff", "WheelsOn", "DayOfWeek", "TailNum")


def harmonize(df: DataFrame, renames: dict[str, str] = RENAMES) -> DataFrame:
    """One source layout -> the 25 canonical columns, typed, in canonical order.

    Drops ``Unnamed`` columns, renames what the map names, derives ``Date``
    (ISO text or split parts) and casts every column without raising.
    Extra columns such as ``_row_id`` are carried through after the 25.
    """
    df = df.drop(*[c for c in df.columns if "Unnamed" in c])
    present = {k: v for k, v in renames.items() if k in df.columns}
    df = df.withColumnsRenamed(present)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    exprs = []
    for field in CANONICAL_FLIGHTS.fields:
        name = field.name
        if name == "Date":
            if "Date" in types:
                exprs.append(parse_iso_date(F.col("Date")).alias("Date"))
            elif all(p in types for p in DATE_PARTS):
                exprs.append(assemble_date(*[F.col(p) for p in DATE_PARTS]).alias("Date"))
            else:
                exprs.append(F.lit(None).cast("date").alias("Date"))
        elif name in types:
            exprs.append(safe_cast(F.col(name), types[name], field.dataType).alias(name))
        else:
            exprs.append(F.lit(None).cast(field.dataType).alias(name))
    extras = [c for c in df.columns if c.startswith("_")]
    return df.select(*exprs, *extras)


def canonical_flights(spark: SparkSession, root: str, with_row_id: bool = False,
                      tables=FLIGHT_TABLES) -> DataFrame:
    """Bag union of every flight layout under ``root`` in the canonical columns.

    Repeated rows are kept. With ``with_row_id`` a stable per-row key
    ``_row_id`` (table, file, row position) rides along for repeatable sampling.
    """
    parts = [harmonize(read_table(spark, root, t, with_row_id=with_row_id)) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmapped_columns(spark: SparkSession, root: str, renames: dict[str, str] = RENAMES,
                     tables=FLIGHT_TABLES) -> DataFrame:
    """Source columns that the harmonisation neither maps, uses for the date, nor drops by rule.

    Reads each table's own file schema, so a layout that grows a column shows up here.
    """
    rows = []
    for t in tables:
        for c in spark.read.parquet(table_path(root, t)).columns:
            if (c in CANONICAL_COLUMNS or c in renames or c in DATE_PARTS
                    or c in DROPPED_BY_RULE or "Unnamed" in c):
                continue
            rows.append((t, c))
    return spark.createDataFrame(rows, "source string, column string")


def is_delayed(prefix: str = "") -> "F.Column":
    """Any of the five delay causes above 0; NULL counts as not delayed."""
    return F.coalesce(F.greatest(*[F.col(prefix + c) for c in DELAY_CAUSES]) > 0, F.lit(False))


def is_cancelled() -> "F.Column":
    return F.coalesce(F.col("Cancelled") == 1, F.lit(False))


def is_diverted() -> "F.Column":
    return F.coalesce(F.col("Diverted") == 1, F.lit(False))


def delayed_flights(flights: DataFrame) -> DataFrame:
    """Flights with any delay cause above 0 (arrival and departure delay are not consulted)."""
    return flights.filter(is_delayed())


def weather_cancelled_flights(flights: DataFrame) -> DataFrame:
    """Flights cancelled with code exactly 'B' (weather)."""
    return disrupted_flights(flights, "weather")


def disrupted_flights(flights: DataFrame, kind: str = "cancelled") -> DataFrame:
    """Flights that are 'cancelled', 'coded' (cancelled with a code), 'weather' (code B)
    or 'diverted'."""
    conditions = {
        "cancelled": is_cancelled(),
        "coded": is_cancelled() & F.col("CancellationCode").isNotNull(),
        "weather": is_cancelled() & (F.col("CancellationCode") == "B"),
        "diverted": is_diverted(),
    }
    return flights.filter(conditions[kind])


def carrier_delay_ranking(flights: DataFrame) -> DataFrame:
    """Delayed flights per carrier, most first; carriers without delays stay with 0."""
    return (flights.groupBy("UniqueCarrier")
            .agg(F.count_if(is_delayed()).alias("total_delay"))
            .orderBy(F.desc("total_delay"), F.asc("UniqueCarrier")))


def top_delay_carriers(flights: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` carriers with the most delayed flights, with their 1-based rank."""
    top = carrier_delay_ranking(flights).limit(k)
    w = Window.orderBy(F.desc("total_delay"), F.asc("UniqueCarrier"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "UniqueCarrier",
                      "total_delay")


def _with_names(per_carrier: DataFrame, carriers: DataFrame) -> DataFrame:
    names = small_side(carriers.select(F.col("Code").alias("UniqueCarrier"), "Description"))
    # Codes are unique in the lookup, so the join keeps one row per carrier.
    return per_carrier.join(names, "UniqueCarrier", "left")


def carrier_cancellation_ranking(flights: DataFrame, carriers: DataFrame,
                                 coded_only: bool = True) -> DataFrame:
    """Cancellations per carrier with its name, most first (coded ones only by default)."""
    cond = is_cancelled()
    if coded_only:
        cond = cond & F.col("CancellationCode").isNotNull()
    counts = flights.filter(cond).groupBy("UniqueCarrier").agg(F.count(F.lit(1)).alias("cancellations"))
    return (_with_names(counts, carriers)
            .select("UniqueCarrier", "Description", "cancellations")
            .orderBy(F.desc("cancellations"), F.asc("UniqueCarrier")))


def carrier_diversion_ranking(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Diversions per carrier with its name, most first."""
    counts = flights.filter(is_diverted()).groupBy("UniqueCarrier").agg(
        F.count(F.lit(1)).alias("diversions"))
    return (_with_names(counts, carriers)
            .select("UniqueCarrier", "Description", "diversions")
            .orderBy(F.desc("diversions"), F.asc("UniqueCarrier")))


def carrier_delays_by_year(flights: DataFrame, carrier: str = "AA") -> DataFrame:
    """Delayed flights per calendar year for one carrier, in year order."""
    return (flights.filter((F.col("UniqueCarrier") == carrier) & is_delayed()
                           & F.col("Date").isNotNull())
            .groupBy(F.year("Date").alias("Year"))
            .agg(F.count(F.lit(1)).alias("delayed_flights"))
            .orderBy("Year"))


def carrier_disruption_scorecard(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Flights, delays, cancellations, weather cancellations and diversions per carrier."""
    cancelled = is_cancelled()
    counts = flights.groupBy("UniqueCarrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(is_delayed()).alias("delayed"),
        F.count_if(cancelled).alias("cancelled"),
        F.count_if(cancelled & F.col("CancellationCode").isNotNull()).alias("coded_cancelled"),
        F.count_if(cancelled & (F.col("CancellationCode") == "B")).alias("weather_cancelled"),
        F.count_if(is_diverted()).alias("diverted"))
    return (_with_names(counts, carriers)
            .select("UniqueCarrier", "Description", "flights", "delayed", "cancelled",
                    "coded_cancelled", "weather_cancelled", "diverted")
            .orderBy(F.desc("flights"), F.asc("UniqueCarrier")))


def route_disruption_ranking(flights: DataFrame) -> DataFrame:
    """Flights, delays, cancellations and diversions per (Origin, Dest) route, busiest first.

    Routes with a NULL end are left out. One aggregation pass; the shares are
    per route.
    """
    cancelled = is_cancelled()
    counts = (flights.filter(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
              .groupBy("Origin", "Dest").agg(
                  F.count(F.lit(1)).alias("flights"),
                  F.count_if(is_delayed()).alias("delayed"),
                  F.count_if(cancelled).alias("cancelled"),
                  F.count_if(is_diverted()).alias("diverted")))
    return (counts.withColumns({"delayed_share": F.col("delayed") / F.col("flights"),
                                "cancelled_share": F.col("cancelled") / F.col("flights")})
            .orderBy(F.desc("flights"), "Origin", "Dest"))


def carrier_route_trend(flights: DataFrame) -> DataFrame:
    """Per (carrier, route, year): flights with delayed and cancelled shares.

    Shows whether a carrier's delays sit on a few routes or spread evenly.
    Rows with a NULL carrier, route end or date are left out.
    """
    cancelled = is_cancelled()
    keep = (F.col("UniqueCarrier").isNotNull() & F.col("Origin").isNotNull()
            & F.col("Dest").isNotNull() & F.col("Date").isNotNull())
    counts = (flights.filter(keep)
              .groupBy("UniqueCarrier", "Origin", "Dest", F.year("Date").alias("Year"))
              .agg(F.count(F.lit(1)).alias("flights"),
                   F.count_if(is_delayed()).alias("delayed"),
                   F.count_if(cancelled).alias("cancelled")))
    return (counts.withColumns({"delayed_share": F.col("delayed") / F.col("flights"),
                                "cancelled_share": F.col("cancelled") / F.col("flights")})
            .orderBy("UniqueCarrier", "Origin", "Dest", "Year"))


def active_carriers(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Lookup rows whose code occurs in the flights (exact, case-sensitive)."""
    seen = flights.select(F.col("UniqueCarrier").alias("Code")).distinct()
    return carriers.join(seen, "Code", "left_semi").select("Code", "Description")


def cancellation_summary(flights: DataFrame) -> DataFrame:
    """Counts of all, cancelled, coded-cancelled and weather-cancelled flights, in one pass."""
    cancelled = is_cancelled()
    return flights.agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(cancelled).alias("cancelled"),
        F.count_if(cancelled & F.col("CancellationCode").isNotNull()).alias("coded_cancelled"),
        F.count_if(cancelled & (F.col("CancellationCode") == "B")).alias("weather_cancelled"))


def cancelled_delay_audit(flights: DataFrame) -> DataFrame:
    """Delay minutes carried by cancelled flights in four causes (security is not examined)."""
    causes = [("CarrierDelay", "carrier_delay"), ("WeatherDelay", "weather_delay"),
              ("NASDelay", "nas_delay"), ("LateAircraftDelay", "late_aircraft_delay")]
    filled = [F.coalesce(F.col(c), F.lit(0.0)) for c, _ in causes]
    return flights.filter(is_cancelled()).agg(
        *[F.coalesce(F.sum(f), F.lit(0.0)).alias(a) for f, (_, a) in zip(filled, causes)],
        F.coalesce(F.bool_or(F.greatest(*filled) > 0), F.lit(False)).alias("any_positive"))


def null_profile(df: DataFrame, columns=None) -> DataFrame:
    """Rows, NULLs and non-NULLs per column, from one aggregation pass."""
    columns = list(columns or df.columns)
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(columns)])
    stacked = ", ".join(f"'{c}', _nn{i}" for i, c in enumerate(columns))
    return (counts.selectExpr("_rows", f"stack({len(columns)}, {stacked}) as (column_name, non_nulls)")
            .select("column_name", F.col("_rows").alias("rows"),
                    (F.col("_rows") - F.col("non_nulls")).alias("nulls"), "non_nulls"))


def distinct_flight_values(flights: DataFrame) -> DataFrame:
    """Distinct non-NULL carriers, origins, destinations and years."""
    counts = flights.agg(
        F.count_distinct("UniqueCarrier").alias("UniqueCarrier"),
        F.count_distinct("Origin").alias("Origin"),
        F.count_distinct("Dest").alias("Dest"),
        F.count_distinct(F.year("Date")).alias("Year"))
    return counts.selectExpr(
        "stack(4, 'UniqueCarrier', UniqueCarrier, 'Origin', Origin, 'Dest', Dest, 'Year', Year) "
        "as (column_name, distinct_count)")


def value_counts(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Frequency of each non-NULL value, most frequent first, ties by value."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.desc(count_name), F.asc(column)))


def sample_rows(df: DataFrame, fraction: float = 0.08, seed: int = 213,
                key: str = "_row_id") -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The decision hashes the seed with a per-row key, so the same input and
    seed keep the same rows whatever the partitioning.
    """
    return df.filter(uniform_hash(seed, F.col(key)) < fraction)


def pending_flight_years(flights: DataFrame, first_year: int = 1987,
                         last_year: int = 2023) -> DataFrame:
    """The next year to load: the latest stored year plus one, or ``first_year``."""
    nxt = flights.agg(F.coalesce(F.max(F.year("Date")) + 1, F.lit(first_year)).cast("int")
                      .alias("next_year"))
    return nxt.select("next_year", (F.col("next_year") > last_year).alias("nothing_pending"))


def missing_origins(flights: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Distinct non-NULL origins with no coordinates row of exactly that code."""
    origins = flights.filter(F.col("Origin").isNotNull()).select("Origin").distinct()
    return origins.join(coordinates.select("Origin"), "Origin", "left_anti")



def delay_minutes_by_cause(flights: DataFrame) -> DataFrame:
    """Per (carrier, year, cause): delay minutes, flights with that cause, mean minutes.

    Weighs causes by minutes rather than by delayed-flight counts. A NULL
    minute value counts as 0; ``mean_minutes`` averages over flights whose
    cause is above 0 (NULL when none is). Rows with a NULL carrier or date are
    left out. One aggregation pass over the flights; the five causes are
    unpivoted after it, on the small aggregate.
    """
    keep = F.col("UniqueCarrier").isNotNull() & F.col("Date").isNotNull()
    aggs = []
    for c in DELAY_CAUSES:
        aggs += [F.coalesce(F.sum(F.coalesce(F.col(c), F.lit(0.0))), F.lit(0.0)).alias(f"{c}_minutes"),
                 F.count_if(F.coalesce(F.col(c) > 0, F.lit(False))).alias(f"{c}_flights")]
    wide = (flights.filter(keep)
            .groupBy("UniqueCarrier", F.year("Date").alias("Year"))
            .agg(F.count(F.lit(1)).alias("flights"), *aggs))
    long = wide.select("UniqueCarrier", "Year", "flights", F.inline(F.array(*[
        F.struct(F.lit(c).alias("cause"), F.col(f"{c}_minutes").alias("minutes"),
                 F.col(f"{c}_flights").alias("cause_flights"))
        for c in DELAY_CAUSES])))
    mean = F.when(F.col("cause_flights") > 0, F.col("minutes") / F.col("cause_flights"))
    return (long.withColumn("mean_minutes", mean)
            .select("UniqueCarrier", "Year", "cause", "flights", "cause_flights", "minutes",
                    "mean_minutes")
            .orderBy("UniqueCarrier", "Year", "cause"))
