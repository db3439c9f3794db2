"""Checking SQL for the flight reports, written for DuckDB over the landed tables.

Each constant states what one report returns, independently of the Spark
plan; the tests run both and compare. Tables are views named after the
landed tables (``flights_legacy``, ``flights_modern``, ``flights_sample``,
``airlines``, ``coordinates``, ``airports``).
"""

from __future__ import annotations

_DOUBLES = ("DepTime", "ArrTime", "DepDelay", "ArrDelay", "ActualElapsedTime", "CRSElapsedTime",
            "AirTime", "TaxiIn", "TaxiOut", "Distance", "Cancelled", "Diverted", "CarrierDelay",
            "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay")

_MODERN = {"DepTime": "DEP_TIME", "ArrTime": "ARR_TIME", "DepDelay": "DEP_DELAY",
           "ArrDelay": "ARR_DELAY", "ActualElapsedTime": "ACTUAL_ELAPSED_TIME",
           "CRSElapsedTime": "CRS_ELAPSED_TIME", "AirTime": "AIR_TIME", "TaxiIn": "TAXI_IN",
           "TaxiOut": "TAXI_OUT", "Distance": "DISTANCE", "Cancelled": "CANCELLED",
           "Diverted": "DIVERTED", "CarrierDelay": "CARRIER_DELAY",
           "WeatherDelay": "WEATHER_DELAY", "NASDelay": "NAS_DELAY",
           "SecurityDelay": "SECURITY_DELAY", "LateAircraftDelay": "LATE_AIRCRAFT_DELAY"}


def _double(src: str, name: str) -> str:
    return (f"CASE WHEN isnan(CAST({src} AS DOUBLE)) THEN NULL "
            f"ELSE CAST({src} AS DOUBLE) END AS {name}")


def _part(c: str) -> str:
    return (f"(CASE WHEN {c} IS NULL OR isnan({c}) OR isinf({c}) THEN 0 "
            f"ELSE CAST(trunc({c}) AS BIGINT) END)")


def _modern_select(table: str, carrier: str, flight_num: str) -> str:
    doubles = ",\n    ".join(_double(_MODERN[d], d) for d in _DOUBLES)
    return f"""SELECT
    CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE) AS Date,
    try_cast({flight_num} AS INTEGER) AS FlightNum,
    CAST(CRS_DEP_TIME AS BIGINT) AS CRSDepTime,
    CAST(CRS_ARR_TIME AS BIGINT) AS CRSArrTime,
    {carrier} AS UniqueCarrier, ORIGIN AS Origin, DEST AS Dest,
    CANCELLATION_CODE AS CancellationCode,
    {doubles}
  FROM {table}"""


def _legacy_select() -> str:
    doubles = ",\n    ".join(_double(d, d) for d in _DOUBLES)
    y, m, d = _part("Year"), _part("Month"), _part("DayofMonth")
    return f"""SELECT
    CASE WHEN {y} >= 1 THEN try_cast(CAST({y} AS VARCHAR) || '-' || lpad(CAST({m} AS VARCHAR), 2, '0')
         || '-' || lpad(CAST({d} AS VARCHAR), 2, '0') AS DATE) END AS Date,
    try_cast(FlightNum AS INTEGER) AS FlightNum,
    CAST(CRSDepTime AS BIGINT) AS CRSDepTime,
    CAST(CRSArrTime AS BIGINT) AS CRSArrTime,
    UniqueCarrier, Origin, Dest, CancellationCode,
    {doubles}
  FROM flights_legacy"""


# The canonical flight table: bag union of the three layouts, 25 columns.
CANONICAL_FLIGHTS_SQL = (
    _legacy_select()
    + "\nUNION ALL\n" + _modern_select("flights_modern", "OP_CARRIER", "OP_CARRIER_FL_NUM")
    + "\nUNION ALL\n" + _modern_select("flights_sample", "AIRLINE_CODE", "FL_NUMBER"))

_WITH = f"WITH flights AS (\n{CANONICAL_FLIGHTS_SQL}\n)\n"

_DELAYED = ("(coalesce(CarrierDelay > 0, false) OR coalesce(WeatherDelay > 0, false) "
            "OR coalesce(NASDelay > 0, false) OR coalesce(SecurityDelay > 0, false) "
            "OR coalesce(LateAircraftDelay > 0, false))")

BUILD_FLIGHTS_SQL = _WITH + "SELECT * FROM flights"

DELAYED_FLIGHTS_SQL = _WITH + f"SELECT * FROM flights WHERE {_DELAYED}"

WEATHER_CANCELLED_FLIGHTS_SQL = _WITH + (
    "SELECT * FROM flights WHERE Cancelled = 1 AND CancellationCode = 'B'")

CARRIER_DELAY_RANKING_SQL = _WITH + f"""
SELECT UniqueCarrier, CAST(count(*) FILTER (WHERE {_DELAYED}) AS BIGINT) AS total_delay
FROM flights GROUP BY UniqueCarrier
ORDER BY total_delay DESC, UniqueCarrier ASC"""

TOP_DELAY_CARRIERS_SQL = _WITH + f"""
SELECT CAST(row_number() OVER (ORDER BY total_delay DESC, UniqueCarrier ASC) AS INTEGER) AS rank,
       UniqueCarrier, total_delay
FROM (SELECT UniqueCarrier, CAST(count(*) FILTER (WHERE {_DELAYED}) AS BIGINT) AS total_delay
      FROM flights GROUP BY UniqueCarrier)
QUALIFY rank <= 3
ORDER BY rank"""

CARRIER_CANCELLATION_RANKING_SQL = _WITH + """
SELECT f.UniqueCarrier, a.Description, f.cancellations
FROM (SELECT UniqueCarrier, CAST(count(*) AS BIGINT) AS cancellations FROM flights
      WHERE Cancelled = 1 AND CancellationCode IS NOT NULL GROUP BY UniqueCarrier) f
LEFT JOIN airlines a ON a.Code = f.UniqueCarrier
ORDER BY f.cancellations DESC, f.UniqueCarrier"""

CARRIER_DIVERSION_RANKING_SQL = _WITH + """
SELECT f.UniqueCarrier, a.Description, f.diversions
FROM (SELECT UniqueCarrier, CAST(count(*) AS BIGINT) AS diversions FROM flights
      WHERE Diverted = 1 GROUP BY UniqueCarrier) f
LEFT JOIN airlines a ON a.Code = f.UniqueCarrier
ORDER BY f.diversions DESC, f.UniqueCarrier"""

CARRIER_DELAYS_BY_YEAR_SQL = _WITH + f"""
SELECT CAST(year(Date) AS INTEGER) AS Year, CAST(count(*) AS BIGINT) AS delayed_flights
FROM flights WHERE UniqueCarrier = 'AA' AND Date IS NOT NULL AND {_DELAYED}
GROUP BY 1 ORDER BY 1"""

CARRIER_DISRUPTION_SCORECARD_SQL = _WITH + f"""
SELECT f.UniqueCarrier, a.Description, f.flights, f.delayed, f.cancelled, f.coded_cancelled,
       f.weather_cancelled, f.diverted
FROM (SELECT UniqueCarrier,
             CAST(count(*) AS BIGINT) AS flights,
             CAST(count(*) FILTER (WHERE {_DELAYED}) AS BIGINT) AS delayed,
             CAST(count(*) FILTER (WHERE Cancelled = 1) AS BIGINT) AS cancelled,
             CAST(count(*) FILTER (WHERE Cancelled = 1 AND CancellationCode IS NOT NULL) AS BIGINT)
               AS coded_cancelled,
             CAST(count(*) FILTER (WHERE Cancelled = 1 AND CancellationCode = 'B') AS BIGINT)
               AS weather_cancelled,
             CAST(count(*) FILTER (WHERE Diverted = 1) AS BIGINT) AS diverted
      FROM flights GROUP BY UniqueCarrier) f
LEFT JOIN airlines a ON a.Code = f.UniqueCarrier
ORDER BY f.flights DESC, f.UniqueCarrier"""

ACTIVE_CARRIERS_SQL = _WITH + """
SELECT Code, Description FROM airlines
WHERE Code IN (SELECT UniqueCarrier FROM flights WHERE UniqueCarrier IS NOT NULL)"""

CANCELLATION_SUMMARY_SQL = _WITH + """
SELECT CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE Cancelled = 1) AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE Cancelled = 1 AND CancellationCode IS NOT NULL) AS BIGINT)
         AS coded_cancelled,
       CAST(count(*) FILTER (WHERE Cancelled = 1 AND CancellationCode = 'B') AS BIGINT)
         AS weather_cancelled
FROM flights"""

CANCELLED_DELAY_AUDIT_SQL = _WITH + """
SELECT coalesce(sum(coalesce(CarrierDelay, 0)), 0.0) AS carrier_delay,
       coalesce(sum(coalesce(WeatherDelay, 0)), 0.0) AS weather_delay,
       coalesce(sum(coalesce(NASDelay, 0)), 0.0) AS nas_delay,
       coalesce(sum(coalesce(LateAircraftDelay, 0)), 0.0) AS late_aircraft_delay,
       coalesce(bool_or(coalesce(CarrierDelay, 0) > 0 OR coalesce(WeatherDelay, 0) > 0
                        OR coalesce(NASDelay, 0) > 0 OR coalesce(LateAircraftDelay, 0) > 0), false)
         AS any_positive
FROM flights WHERE Cancelled = 1"""

FLIGHT_NULL_PROFILE_SQL = _WITH + """
SELECT column_name, CAST(rows AS BIGINT) AS rows, CAST(rows - non_nulls AS BIGINT) AS nulls,
       CAST(non_nulls AS BIGINT) AS non_nulls
FROM (SELECT (SELECT count(*) FROM flights) AS rows, * FROM
      (UNPIVOT (SELECT count(Date) AS "Date", count(FlightNum) AS "FlightNum",
                       count(CRSDepTime) AS "CRSDepTime", count(CRSArrTime) AS "CRSArrTime",
                       count(UniqueCarrier) AS "UniqueCarrier", count(Origin) AS "Origin",
                       count(Dest) AS "Dest", count(CancellationCode) AS "CancellationCode",
                       count(DepTime) AS "DepTime", count(ArrTime) AS "ArrTime",
                       count(DepDelay) AS "DepDelay", count(ArrDelay) AS "ArrDelay",
                       count(ActualElapsedTime) AS "ActualElapsedTime",
                       count(CRSElapsedTime) AS "CRSElapsedTime", count(AirTime) AS "AirTime",
                       count(TaxiIn) AS "TaxiIn", count(TaxiOut) AS "TaxiOut",
                       count(Distance) AS "Distance", count(Cancelled) AS "Cancelled",
                       count(Diverted) AS "Diverted", count(CarrierDelay) AS "CarrierDelay",
                       count(WeatherDelay) AS "WeatherDelay", count(NASDelay) AS "NASDelay",
                       count(SecurityDelay) AS "SecurityDelay",
                       count(LateAircraftDelay) AS "LateAircraftDelay"
                FROM flights)
       ON COLUMNS(*) INTO NAME column_name VALUE non_nulls))"""

DISTINCT_FLIGHT_VALUES_SQL = _WITH + """
SELECT 'UniqueCarrier' AS column_name, CAST(count(DISTINCT UniqueCarrier) AS BIGINT) AS distinct_count FROM flights
UNION ALL SELECT 'Origin', CAST(count(DISTINCT Origin) AS BIGINT) FROM flights
UNION ALL SELECT 'Dest', CAST(count(DISTINCT Dest) AS BIGINT) FROM flights
UNION ALL SELECT 'Year', CAST(count(DISTINCT year(Date)) AS BIGINT) FROM flights"""

ORIGIN_VALUE_COUNTS_SQL = _WITH + """
SELECT Origin, CAST(count(*) AS BIGINT) AS flights FROM flights WHERE Origin IS NOT NULL
GROUP BY Origin ORDER BY flights DESC, Origin"""

PENDING_FLIGHT_YEARS_SQL = _WITH + """
SELECT next_year, next_year > 2023 AS nothing_pending
FROM (SELECT CAST(coalesce(max(year(Date)) + 1, 1987) AS INTEGER) AS next_year FROM flights)"""

MISSING_ORIGINS_SQL = _WITH + """
SELECT DISTINCT Origin FROM flights
WHERE Origin IS NOT NULL AND Origin NOT IN (SELECT Origin FROM coordinates WHERE Origin IS NOT NULL)"""

ROUTE_DISRUPTION_RANKING_SQL = _WITH + f"""
SELECT Origin, Dest, flights, delayed, cancelled, diverted,
       delayed / flights AS delayed_share, cancelled / flights AS cancelled_share
FROM (SELECT Origin, Dest, CAST(count(*) AS BIGINT) AS flights,
             CAST(count(*) FILTER (WHERE {_DELAYED}) AS BIGINT) AS delayed,
             CAST(count(*) FILTER (WHERE Cancelled = 1) AS BIGINT) AS cancelled,
             CAST(count(*) FILTER (WHERE Diverted = 1) AS BIGINT) AS diverted
      FROM flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY Origin, Dest)
ORDER BY flights DESC, Origin, Dest"""

CARRIER_ROUTE_TREND_SQL = _WITH + f"""
SELECT UniqueCarrier, Origin, Dest, Year, flights, delayed, cancelled,
       delayed / flights AS delayed_share, cancelled / flights AS cancelled_share
FROM (SELECT UniqueCarrier, Origin, Dest, CAST(year(Date) AS INTEGER) AS Year,
             CAST(count(*) AS BIGINT) AS flights,
             CAST(count(*) FILTER (WHERE {_DELAYED}) AS BIGINT) AS delayed,
             CAST(count(*) FILTER (WHERE Cancelled = 1) AS BIGINT) AS cancelled
      FROM flights
      WHERE UniqueCarrier IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL
        AND Date IS NOT NULL
      GROUP BY 1, 2, 3, 4)
ORDER BY UniqueCarrier, Origin, Dest, Year"""

CARRIER_RATING_VS_DELAYS_SQL = _WITH + f""",
dedup AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY airline, username, title, publishedDate
                             ORDER BY review, rating NULLS FIRST, verified NULLS FIRST,
                                      recommend NULLS FIRST) = 1),
slugs AS (SELECT * FROM (VALUES ('southwest-airlines', 'WN'), ('american-airlines', 'AA'),
  ('delta-air-lines', 'DL'), ('hawaiian-airlines', 'HA'), ('frontier-airlines', 'F9'))
  t(airline, Code)),
ratings AS (
  SELECT s.Code, CAST(year(ts) AS INTEGER) AS Year, CAST(count(*) AS BIGINT) AS reviews,
         avg(rating) AS mean_rating,
         count(*) FILTER (WHERE recommend = 'yes') / count(*) AS recommend_share
  FROM (SELECT *, try_strptime(regexp_replace(publishedDate, '(\\d)(st|nd|rd|th)', '\\1', 'g'),
                               '%d %B %Y') AS ts FROM dedup) d
  JOIN slugs s USING (airline)
  WHERE ts IS NOT NULL
  GROUP BY 1, 2),
ops AS (
  SELECT UniqueCarrier AS Code, CAST(year(Date) AS INTEGER) AS Year,
         CAST(count(*) AS BIGINT) AS flights,
         count(*) FILTER (WHERE {_DELAYED}) / count(*) AS delayed_share,
         count(*) FILTER (WHERE Cancelled = 1) / count(*) AS cancelled_share
  FROM flights
  WHERE UniqueCarrier IS NOT NULL AND Date IS NOT NULL
  GROUP BY 1, 2)
SELECT Code, Year, reviews, mean_rating, recommend_share, flights, delayed_share, cancelled_share
FROM ratings FULL JOIN ops USING (Code, Year)
ORDER BY Code, Year"""

_CAUSES = ("CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay")

CARRIER_DELAY_MINUTES_BY_CAUSE_SQL = _WITH + """,
kept AS (SELECT * FROM flights WHERE UniqueCarrier IS NOT NULL AND Date IS NOT NULL),
by_cause AS (""" + "\nUNION ALL\n".join(f"""
  SELECT UniqueCarrier, CAST(year(Date) AS INTEGER) AS Year, '{c}' AS cause,
         CAST(count(*) AS BIGINT) AS flights,
         CAST(count(*) FILTER (WHERE {c} > 0) AS BIGINT) AS cause_flights,
         CAST(coalesce(sum(coalesce({c}, 0)), 0) AS DOUBLE) AS minutes
  FROM kept GROUP BY 1, 2""" for c in _CAUSES) + """)
SELECT UniqueCarrier, Year, cause, flights, cause_flights, minutes,
       CASE WHEN cause_flights > 0 THEN minutes / cause_flights END AS mean_minutes
FROM by_cause
ORDER BY UniqueCarrier, Year, cause"""
