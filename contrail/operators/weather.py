"""Airport coordinates, hourly weather, and the flight-to-weather join.

Flights meet weather by equality on (year, month, day, departure hour) and
on coordinates rounded to four decimals; both sides are reduced to one row
per join key before the join, so it never multiplies flights.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import departure_hour
from contrail.operators.flights import missing_origins
from contrail.schemas import FLIGHT_WEATHER, WEATHER_MEASURES
from contrail.session import small_side

# Given coordinates, as (latitude, longitude), for origins absent from the gazetteer.
COORDINATE_OVERRIDES = {
    "EAR": (40.7270, -99.0068),
    "IFP": (35.1574, -114.5593),
    "XWA": (48.2598, -103.7506),
    "TKI": (33.1771, -96.5888),
}

COORDINATE_DIGITS = 4


def airports_with_elevation(airports: DataFrame) -> DataFrame:
    """Airports whose elevation is known (NaN counts as unknown); other gaps are kept."""
    return airports.filter(F.col("elevation_ft").isNotNull() & ~F.isnan("elevation_ft"))


def gazetteer_by_code(airports: DataFrame) -> DataFrame:
    """One (lat, lon) per IATA code; blank codes are ignored and the largest id wins."""
    coded = airports.filter(F.col("iata_code").isNotNull() & (F.trim("iata_code") != ""))
    return (coded.groupBy(F.col("iata_code").alias("Origin"))
            .agg(F.max_by(F.struct("latitude_deg", "longitude_deg"), F.col("id")).alias("g"))
            .select("Origin", F.col("g.latitude_deg").alias("g_lat"),
                    F.col("g.longitude_deg").alias("g_lon")))


def resolve_coordinates(origins: DataFrame, airports: DataFrame,
                        overrides: dict[str, tuple[float, float]] = COORDINATE_OVERRIDES) -> DataFrame:
    """Coordinates for origins that have none: gazetteer first, then manual overrides."""
    spark = origins.sparkSession
    manual = spark.createDataFrame([(k, v[0], v[1]) for k, v in overrides.items()],
                                   "Origin string, o_lat double, o_lon double")
    joined = (origins.join(small_side(gazetteer_by_code(airports)), "Origin", "left")
              .join(F.broadcast(manual), "Origin", "left"))
    found = F.col("g_lat").isNotNull() & F.col("g_lon").isNotNull()
    manual_hit = F.col("o_lat").isNotNull()
    return joined.select(
        "Origin",
        F.when(found, F.col("g_lat")).when(manual_hit, F.col("o_lat")).otherwise(F.col("g_lat"))
        .alias("latitude_deg"),
        F.when(found, F.col("g_lon")).when(manual_hit, F.col("o_lon")).otherwise(F.col("g_lon"))
        .alias("longitude_deg"),
        F.when(found, "gazetteer").when(manual_hit, "override").otherwise("none").alias("source"))


def build_coordinates(flights: DataFrame, coordinates: DataFrame, airports: DataFrame) -> DataFrame:
    """Known coordinates unchanged (repeats kept), plus one resolved row per missing origin."""
    known = coordinates.select("Origin", "latitude_deg", "longitude_deg",
                               F.lit("known").alias("source"))
    resolved = resolve_coordinates(missing_origins(flights, coordinates), airports)
    return known.unionByName(resolved)


def origin_lookup(coordinates: DataFrame, airports: DataFrame,
                  overrides: dict[str, tuple[float, float]] = COORDINATE_OVERRIDES) -> DataFrame:
    """One (latitude, longitude) per airport code, as the flight join sees ``build_coordinates``.

    Known codes take their smallest known (latitude, longitude); other codes
    resolve through the gazetteer and the overrides. It is built from the
    dimension tables alone, so the join needs no extra pass over the flights
    to find which origins are missing; its size is bounded by the airports.
    """
    spark = coordinates.sparkSession
    known = origin_coordinates(coordinates)
    codes = (airports.filter(F.col("iata_code").isNotNull() & (F.trim("iata_code") != ""))
             .select(F.col("iata_code").alias("Origin"))
             .unionByName(spark.createDataFrame([(k,) for k in overrides], "Origin string"))
             .distinct().join(known.select("Origin"), "Origin", "left_anti"))
    resolved = resolve_coordinates(codes, airports, overrides).select(
        "Origin", F.col("latitude_deg").alias("latitude"), F.col("longitude_deg").alias("longitude"))
    return known.unionByName(resolved)


def month_grid(locations: DataFrame, first_month: str = "2022-01",
               last_month: str = "2023-12") -> DataFrame:
    """One row per distinct (lat, lon) and calendar month, with first and last day.

    The months come from a generator on each location row, not a join.
    """
    first = date.fromisoformat(first_month + "-01")
    last = date.fromisoformat(last_month + "-01")
    locs = locations.select("latitude_deg", "longitude_deg").distinct()
    months = F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))
    grid = locs.select("latitude_deg", "longitude_deg", F.explode(months).alias("start_date"))
    return grid.select("latitude_deg", "longitude_deg",
                       F.year("start_date").alias("year"), F.month("start_date").alias("month"),
                       "start_date", F.last_day("start_date").alias("end_date"))


def pending_months(grid: DataFrame, payloads: DataFrame) -> DataFrame:
    """Grid location-months that no stored payload with hourly data covers yet."""
    start = F.to_date(F.try_to_timestamp(F.col("start_date"), F.lit("yyyy-MM-dd")))
    loaded = (payloads.filter(F.col("hourly").isNotNull())
              .select("latitude_deg", "longitude_deg", F.year(start).alias("year"),
                      F.month(start).alias("month")))
    keys = ["latitude_deg", "longitude_deg", "year", "month"]
    return grid.select(*keys).join(loaded, keys, "left_anti")


def path_year_month(path: F.Column) -> tuple[F.Column, F.Column]:
    """Year and month from a landed path such as ``weather/2023/7.json`` or ``.../07.json``."""
    pattern = r"(\d{4})/(\d{1,2})\.json$"
    return (F.regexp_extract(path, pattern, 1).try_cast("int"),
            F.regexp_extract(path, pattern, 2).try_cast("int"))


def hourly_rows(payloads: DataFrame) -> DataFrame:
    """One row per hour of every payload: parallel arrays zipped, padded with NULL.

    Payloads without ``hourly`` and hours without a readable time are dropped;
    repeated payloads still repeat here.
    """
    year, month = path_year_month(F.col("source_path"))
    h = "hourly"
    # A missing measure is an empty array: a NULL one would take the whole payload with it.
    measures = [F.coalesce(F.col(f"{h}.{c}"), F.array().cast("array<double>")).alias(c) for c in WEATHER_MEASURES]
    zipped = F.arrays_zip(F.col(f"{h}.time").alias("time"), *measures)
    rows = (payloads.filter(F.col(h).isNotNull())
            .select("latitude_deg", "longitude_deg", "start_date", "end_date",
                    year.alias("year"), month.alias("month"), F.explode(zipped).alias("z")))
    rows = rows.select(F.col("z.time").try_cast("timestamp_ntz").alias("time"),
                       *[F.col(f"z.{m}").alias(m) for m in WEATHER_MEASURES],
                       "latitude_deg", "longitude_deg", "start_date", "end_date", "year", "month")
    return rows.filter(F.col("time").isNotNull())


def flatten_hourly(payloads: DataFrame) -> DataFrame:
    """The hourly weather table: one row per (latitude_deg, longitude_deg, time).

    Repeated payloads count once; min over the struct of the other columns
    makes the pick among copies repeatable across reruns.
    """
    rows = hourly_rows(payloads)
    keys = ["latitude_deg", "longitude_deg", "time"]
    rest = [c for c in rows.columns if c not in keys]
    return (rows.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("r"))
            .select("time", *[F.col(f"r.{c}").alias(c) for c in WEATHER_MEASURES],
                    "latitude_deg", "longitude_deg",
                    *[F.col(f"r.{c}").alias(c) for c in ("start_date", "end_date", "year", "month")]))


def origin_coordinates(coordinates: DataFrame) -> DataFrame:
    """One (latitude, longitude) per origin: the smallest latitude, then longitude."""
    return (coordinates.groupBy("Origin")
            .agg(F.min(F.struct("latitude_deg", "longitude_deg")).alias("c"))
            .select("Origin", F.col("c.latitude_deg").alias("latitude"),
                    F.col("c.longitude_deg").alias("longitude")))


def weather_by_key(hourly: DataFrame, digits: int = COORDINATE_DIGITS) -> DataFrame:
    """Hourly weather keyed for the flight join, one row per key (smallest lat, then lon).

    Accepts raw hourly rows with repeats: the lexicographic minimum over
    (lat, lon, measures) picks the same values as de-duplicating per
    (lat, lon, time) first, so one aggregation does both.
    """
    keyed = hourly.select(
        F.year("time").alias("w_year"), F.month("time").alias("w_month"),
        F.dayofmonth("time").alias("w_day"), F.hour("time").alias("w_hour"),
        F.round("latitude_deg", digits).alias("w_rlat"),
        F.round("longitude_deg", digits).alias("w_rlon"),
        F.struct(F.col("latitude_deg").alias("wlatitude_deg"),
                 F.col("longitude_deg").alias("wlongitude_deg"),
                 *[F.col(m) for m in WEATHER_MEASURES if m != "visibility"]).alias("w"))
    keys = ["w_year", "w_month", "w_day", "w_hour", "w_rlat", "w_rlon"]
    keyed = keyed.filter(" AND ".join(f"{k} IS NOT NULL" for k in keys))
    return keyed.groupBy(*keys).agg(F.min("w").alias("w"))


def join_flight_weather(flights: DataFrame, origins: DataFrame, hourly: DataFrame,
                        digits: int = COORDINATE_DIGITS) -> DataFrame:
    """Every flight with its origin coordinates and the weather at its departure hour.

    ``origins`` holds one (latitude, longitude) per Origin (``origin_lookup``).
    Keeps one row per flight. Departures from hh:30 round up, so 23:30 gives
    hour 24, which matches no weather row. Four NULL delay causes become 0;
    ``SecurityDelay`` stays NULL.
    """
    coords = small_side(origins)
    f = (flights.join(coords, "Origin", "left")
         .withColumns({"Year": F.year("Date"), "Month": F.month("Date"),
                       "DayofMonth": F.dayofmonth("Date"),
                       "CRSDepHour": departure_hour(F.col("CRSDepTime")),
                       "_rlat": F.round("latitude", digits), "_rlon": F.round("longitude", digits)}))
    w = weather_by_key(hourly, digits)
    # Flights that cannot match (a NULL key, or hour 24) can be a large share, and
    # equal keys would send them all to one task: a hash of the row spreads them.
    keys = {"Year": "w_year", "Month": "w_month", "DayofMonth": "w_day", "CRSDepHour": "w_hour",
            "_rlat": "w_rlat", "_rlon": "w_rlon"}
    matchable = F.col("CRSDepHour") < 24
    for k in keys:
        matchable = matchable & F.col(k).isNotNull()
    f = f.withColumn("_spread", F.when(matchable, F.lit(0).cast("long")).otherwise(
        F.xxhash64(*flights.columns).bitwiseOR(F.lit(1))))
    w = w.withColumn("w_spread", F.lit(0).cast("long"))
    cond = f["_spread"] == w["w_spread"]
    for k, other in keys.items():
        cond = cond & (f[k] == w[other])
    joined = f.join(w, cond, "left")
    fills = {c: F.coalesce(F.col(c), F.lit(0.0))
             for c in ("CarrierDelay", "WeatherDelay", "NASDelay", "LateAircraftDelay")}
    joined = joined.withColumns(fills)
    out = []
    for field in FLIGHT_WEATHER.fields:
        n = field.name
        if n in ("temperature_2m", "wind_speed_10m", "precipitation", "rain", "snowfall",
                 "wlatitude_deg", "wlongitude_deg"):
            out.append(F.col(f"w.{n}").cast(field.dataType).alias(n))
        else:
            out.append(F.col(n).cast(field.dataType).alias(n))
    extras = [c for c in flights.columns if c.startswith("_")]
    return joined.select(*out, *extras)


DEPARTURE_COLUMNS = ("Date", "UniqueCarrier", "FlightNum", "Origin", "Dest", "CRSDepTime", "Cancelled",
                     "CancellationCode", "WeatherDelay")
DEPARTURE_MEASURES = ("temperature_2m", "wind_speed_10m", "precipitation", "rain", "snowfall")


def planned_departure(date: F.Column, hhmm: F.Column) -> F.Column:
    """The local moment of a date and a clock time HHMM (2400: the next midnight); NULL if there is no such time."""
    valid = hhmm.between(0, 2400) & (hhmm % 100 < 60)
    minutes = F.when(valid, F.floor(hhmm / 100) * 60 + hhmm % 100)
    return F.timestamp_add("MINUTE", minutes, date.cast("timestamp_ntz"))


def to_utc(local: F.Column, zone: F.Column) -> F.Column:
    """A local moment in UTC; without a zone it counts as UTC.

    A local time that a clock change skips or repeats uses the offset in force before the change.
    """
    return F.convert_timezone(F.coalesce(zone, F.lit("UTC")), F.lit("UTC"), local)


def nearest_hour(moment: F.Column) -> F.Column:
    """The nearest full hour, half hours rounded up: 23:45 gives the next day's 00:00."""
    later = F.timestamp_add("MINUTE", F.lit(30), moment)
    return F.timestamp_add("SECOND", -(F.minute(later) * 60 + F.second(later)), later)


def join_weather_at_departure(flights: DataFrame, origins: DataFrame, zones: DataFrame, hourly: DataFrame,
                              digits: int = COORDINATE_DIGITS) -> DataFrame:
    """Every flight with the weather of its real departure hour in UTC.

    ``zones`` holds one zone per Origin. ``matched`` says whether there is a weather
    row for the origin and hour; without one the measures are NULL.
    """
    places = origins.join(small_side(zones), "Origin", "full").select(
        "Origin", "zone", F.round("latitude", digits).alias("_rlat"), F.round("longitude", digits).alias("_rlon"))
    moment = to_utc(planned_departure(F.col("Date"), F.col("CRSDepTime")), F.col("zone"))
    f = (flights.select(*DEPARTURE_COLUMNS).join(small_side(places), "Origin", "left")
         .withColumn("departure_hour", nearest_hour(moment)))
    w = weather_by_key(hourly, digits).select(
        F.timestamp_add("HOUR", F.col("w_hour"), F.make_date("w_year", "w_month", "w_day").cast("timestamp_ntz")).alias("w_time"),
        "w_rlat", "w_rlon", "w", F.lit(0).cast("long").alias("w_spread"))
    # Flights without an hour or a place match nothing; a hash of the row spreads them over the tasks.
    matchable = F.col("departure_hour").isNotNull() & F.col("_rlat").isNotNull() & F.col("_rlon").isNotNull()
    f = f.withColumn("_spread", F.when(matchable, F.lit(0).cast("long")).otherwise(
        F.xxhash64(*DEPARTURE_COLUMNS).bitwiseOR(F.lit(1))))
    joined = f.join(w, (f["departure_hour"] == w["w_time"]) & (f["_rlat"] == w["w_rlat"])
                    & (f["_rlon"] == w["w_rlon"]) & (f["_spread"] == w["w_spread"]), "left")
    return joined.select(*DEPARTURE_COLUMNS, "departure_hour", F.col("w").isNotNull().alias("matched"),
                         *[F.col(f"w.{m}").alias(m) for m in DEPARTURE_MEASURES])


def match_rate(flight_weather: DataFrame) -> DataFrame:
    """Flights and weather-matched flights per (Year, Month), with the matched share."""
    return (flight_weather.filter(F.col("Year").isNotNull() & F.col("Month").isNotNull())
            .groupBy("Year", "Month")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count(F.col("wlatitude_deg")).alias("matched"))
            .withColumn("match_share", F.col("matched") / F.col("flights"))
            .orderBy("Year", "Month"))


# Weather at departure, checked in this order; wind in km/h.
WINDY_KMH = 40.0


def weather_condition() -> F.Column:
    """'snow', 'precipitation', 'wind' or 'calm' for a matched flight's departure hour."""
    return (F.when(F.col("snowfall") > 0, "snow")
            .when(F.col("precipitation") > 0, "precipitation")
            .when(F.col("wind_speed_10m") >= WINDY_KMH, "wind")
            .otherwise("calm"))


def disruption_by_condition(flight_weather: DataFrame) -> DataFrame:
    """Cancellations and weather delays per weather condition, over weather-matched flights."""
    cancelled = F.coalesce(F.col("Cancelled") == 1, F.lit(False))
    counts = (flight_weather.filter(F.col("wlatitude_deg").isNotNull())
              .groupBy(weather_condition().alias("condition"))
              .agg(F.count(F.lit(1)).alias("flights"),
                   F.count_if(cancelled).alias("cancelled"),
                   F.count_if(cancelled & (F.col("CancellationCode") == "B")).alias("weather_cancelled"),
                   F.count_if(F.coalesce(F.col("WeatherDelay") > 15, F.lit(False))).alias("weather_delayed")))
    return (counts.withColumns({"cancelled_share": F.col("cancelled") / F.col("flights"),
                                "weather_delayed_share": F.col("weather_delayed") / F.col("flights")})
            .orderBy("condition"))
