"""Declared schemas of the landed input tables and of the canonical outputs.

Inputs are read with these schemas instead of inferring types, so a scan
never needs an extra pass and a drifting file fails loudly.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

_TYPES = {"string": StringType(), "double": DoubleType(), "int": IntegerType(),
          "bigint": LongType(), "date": DateType(), "boolean": BooleanType(),
          "timestamp_ntz": TimestampNTZType(), "array<string>": ArrayType(StringType()),
          "array<double>": ArrayType(DoubleType())}


def _schema(ddl: str) -> StructType:
    """``'a string, b double'`` -> StructType, without needing a running session.

    One level of ``struct<...>`` nesting is understood.
    """
    fields, depth, start = [], 0, 0
    parts = []
    for i, ch in enumerate(ddl):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            parts.append(ddl[start:i])
            start = i + 1
    parts.append(ddl[start:])
    for part in parts:
        name, typ = part.strip().split(None, 1)
        typ = typ.strip()
        if typ.startswith("struct<"):
            inner = typ[len("struct<"):-1].replace(":", " ")
            fields.append(StructField(name, _schema(inner)))
        else:
            fields.append(StructField(name, _TYPES[typ.replace(" ", "")]))
    return StructType(fields)


_DELAY_CAUSES_LEGACY = ("CarrierDelay double, WeatherDelay double, NASDelay double, "
                        "SecurityDelay double, LateAircraftDelay double")

_MODERN_TAIL = (
    "CRS_DEP_TIME bigint, DEP_TIME double, DEP_DELAY double, TAXI_OUT double, WHEELS_OFF double, "
    "WHEELS_ON double, TAXI_IN double, CRS_ARR_TIME bigint, ARR_TIME double, ARR_DELAY double, "
    "CANCELLED double, CANCELLATION_CODE string, DIVERTED double, CRS_ELAPSED_TIME double, "
    "ACTUAL_ELAPSED_TIME double, AIR_TIME double, DISTANCE double, CARRIER_DELAY double, "
    "WEATHER_DELAY double, NAS_DELAY double, SECURITY_DELAY double, LATE_AIRCRAFT_DELAY double")

INPUT_SCHEMAS: dict[str, StructType] = {
    "flights_legacy": _schema(
        "Year double, Month double, DayofMonth double, DayOfWeek double, DepTime double, "
        "CRSDepTime bigint, ArrTime double, CRSArrTime bigint, UniqueCarrier string, "
        "FlightNum bigint, TailNum string, ActualElapsedTime double, CRSElapsedTime double, "
        "AirTime double, ArrDelay double, DepDelay double, Origin string, Dest string, "
        "Distance double, TaxiIn double, TaxiOut double, Cancelled bigint, "
        "CancellationCode string, Diverted bigint, " + _DELAY_CAUSES_LEGACY),
    "flights_modern": _schema(
        "FL_DATE string, OP_CARRIER string, OP_CARRIER_FL_NUM bigint, ORIGIN string, DEST string, "
        + _MODERN_TAIL + ", Unnamed_27 string"),
    "flights_sample": _schema(
        "FL_DATE string, AIRLINE string, AIRLINE_CODE string, FL_NUMBER bigint, ORIGIN string, "
        "ORIGIN_CITY string, DEST string, DEST_CITY string, " + _MODERN_TAIL),
    "airlines": _schema("Code string, Description string"),
    "airline_names": _schema("name string, code string"),
    "airports": _schema(
        "id bigint, ident string, type string, name string, latitude_deg double, "
        "longitude_deg double, elevation_ft double, continent string, country_name string, "
        "iso_country string, region_name string, iso_region string, local_region string, "
        "municipality string, scheduled_service bigint, gps_code string, iata_code string, "
        "local_code string, home_link string, wikipedia_link string, keywords string, "
        "score bigint, last_updated string"),
    "coordinates": _schema("Origin string, longitude_deg double, latitude_deg double"),
    "weather_payloads": _schema(
        "source_path string, latitude_deg double, longitude_deg double, start_date string, "
        "end_date string, hourly struct<time: array<string>, temperature_2m: array<double>, "
        "wind_speed_10m: array<double>, precipitation: array<double>, rain: array<double>, "
        "snowfall: array<double>, visibility: array<double>>"),
    "posts": _schema(
        "run_date date, id string, date string, title string, content string, username string, "
        "commentCount int, score int, subreddit string"),
    "comments": _schema(
        "run_date date, id string, date string, content string, username string, score int, "
        "post_id string, parent_id string"),
    "reviews": _schema(
        "airline string, username string, rating int, title string, publishedDate string, "
        "verified boolean, review string, recommend string"),
    "web_pages": _schema("page_id bigint, url string, fetched_at timestamp_ntz, html string"),
}

FLIGHT_TABLES = ("flights_legacy", "flights_modern", "flights_sample")

# The canonical flight table: 25 columns in this order.
CANONICAL_FLIGHTS = _schema(
    "Date date, FlightNum int, CRSDepTime bigint, CRSArrTime bigint, UniqueCarrier string, "
    "Origin string, Dest string, CancellationCode string, DepTime double, ArrTime double, "
    "DepDelay double, ArrDelay double, ActualElapsedTime double, CRSElapsedTime double, "
    "AirTime double, TaxiIn double, TaxiOut double, Distance double, Cancelled double, "
    "Diverted double, CarrierDelay double, WeatherDelay double, NASDelay double, "
    "SecurityDelay double, LateAircraftDelay double")

CANONICAL_COLUMNS = tuple(f.name for f in CANONICAL_FLIGHTS.fields)

DELAY_CAUSES = ("CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay")

WEATHER_MEASURES = ("temperature_2m", "wind_speed_10m", "precipitation", "rain", "snowfall",
                    "visibility")

# The flight table joined to origin weather: 38 columns in this order.
FLIGHT_WEATHER = _schema(
    "Date date, FlightNum int, CRSDepTime int, CRSArrTime bigint, UniqueCarrier string, "
    "Origin string, Dest string, CancellationCode string, DepTime double, ArrTime double, "
    "DepDelay double, ArrDelay double, ActualElapsedTime double, CRSElapsedTime double, "
    "AirTime double, TaxiIn double, TaxiOut double, Distance double, Cancelled double, "
    "Diverted double, CarrierDelay double, WeatherDelay double, NASDelay double, "
    "SecurityDelay double, LateAircraftDelay double, Year int, Month int, DayofMonth int, "
    "CRSDepHour int, temperature_2m double, wind_speed_10m double, precipitation double, "
    "rain double, snowfall double, longitude double, latitude double, wlatitude_deg double, "
    "wlongitude_deg double")
