"""Checking SQL for the coordinate and weather jobs, written for DuckDB.

Coordinates are rounded half-up on their shortest decimal text, as in the
Spark plan, so values exactly halfway in the fifth decimal round away from zero.
"""

from __future__ import annotations

from contrail.plans.flight_reports_sql import CANONICAL_FLIGHTS_SQL

_MISSING = """SELECT DISTINCT Origin FROM flights
  WHERE Origin IS NOT NULL
    AND Origin NOT IN (SELECT Origin FROM coordinates WHERE Origin IS NOT NULL)"""

_COORDS = f"""
missing AS ({_MISSING}),
gaz AS (SELECT iata_code AS Origin, arg_max(latitude_deg, id) AS g_lat,
               arg_max(longitude_deg, id) AS g_lon
        FROM airports WHERE iata_code IS NOT NULL AND trim(iata_code) <> ''
        GROUP BY iata_code),
manual AS (SELECT * FROM (VALUES ('EAR', 40.7270::DOUBLE, -99.0068::DOUBLE),
                                 ('IFP', 35.1574::DOUBLE, -114.5593::DOUBLE),
                                 ('XWA', 48.2598::DOUBLE, -103.7506::DOUBLE),
                                 ('TKI', 33.1771::DOUBLE, -96.5888::DOUBLE)) t(Origin, o_lat, o_lon)),
coords AS (
  SELECT Origin, latitude_deg, longitude_deg, 'known' AS source FROM coordinates
  UNION ALL
  SELECT m.Origin,
         CASE WHEN g.g_lat IS NOT NULL AND g.g_lon IS NOT NULL THEN g.g_lat
              WHEN o.o_lat IS NOT NULL THEN o.o_lat ELSE g.g_lat END,
         CASE WHEN g.g_lat IS NOT NULL AND g.g_lon IS NOT NULL THEN g.g_lon
              WHEN o.o_lat IS NOT NULL THEN o.o_lon ELSE g.g_lon END,
         CASE WHEN g.g_lat IS NOT NULL AND g.g_lon IS NOT NULL THEN 'gazetteer'
              WHEN o.o_lat IS NOT NULL THEN 'override' ELSE 'none' END
  FROM missing m LEFT JOIN gaz g USING (Origin) LEFT JOIN manual o USING (Origin))"""

BUILD_COORDINATES_SQL = f"""WITH flights AS ({CANONICAL_FLIGHTS_SQL}),{_COORDS}
SELECT * FROM coords"""

AIRPORTS_WITH_ELEVATION_SQL = """
SELECT * FROM airports WHERE elevation_ft IS NOT NULL AND NOT isnan(elevation_ft)"""

WEATHER_REQUEST_GRID_SQL = """
SELECT l.latitude_deg, l.longitude_deg, CAST(year(m) AS INTEGER) AS year,
       CAST(month(m) AS INTEGER) AS month, CAST(m AS DATE) AS start_date,
       CAST(last_day(m) AS DATE) AS end_date
FROM (SELECT DISTINCT latitude_deg, longitude_deg FROM coordinates) l,
     (SELECT unnest(generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2023-12-01',
                                    INTERVAL 1 MONTH)) AS m) g"""

PENDING_WEATHER_MONTHS_SQL = f"""
WITH grid AS ({WEATHER_REQUEST_GRID_SQL}),
loaded AS (SELECT latitude_deg, longitude_deg,
                  year(try_strptime(start_date, '%Y-%m-%d')) AS year,
                  month(try_strptime(start_date, '%Y-%m-%d')) AS month
           FROM weather_payloads WHERE hourly IS NOT NULL)
SELECT g.latitude_deg, g.longitude_deg, g.year, g.month FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.latitude_deg = g.latitude_deg
                  AND l.longitude_deg = g.longitude_deg AND l.year = g.year AND l.month = g.month)"""

_MEASURES = ("temperature_2m", "wind_speed_10m", "precipitation", "rain", "snowfall", "visibility")
_ORDER = ", ".join(f"{c} NULLS FIRST" for c in _MEASURES + ("start_date", "end_date", "year", "month"))

_HOURLY = f"""
hours AS (
  SELECT latitude_deg, longitude_deg, start_date, end_date,
         CAST(regexp_extract(source_path, '(\\d{{4}})/(\\d{{1,2}})\\.json$', 1) AS INTEGER) AS year,
         CAST(regexp_extract(source_path, '(\\d{{4}})/(\\d{{1,2}})\\.json$', 2) AS INTEGER) AS month,
         hourly, unnest(generate_series(1, len(hourly.time))) AS i
  FROM weather_payloads WHERE hourly IS NOT NULL),
flat AS (
  SELECT try_cast(hourly.time[i] AS TIMESTAMP) AS time,
         {", ".join(f"hourly.{c}[i] AS {c}" for c in _MEASURES)},
         latitude_deg, longitude_deg, start_date, end_date, year, month
  FROM hours),
hourly AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY latitude_deg, longitude_deg, time
                                 ORDER BY {_ORDER}) AS rn
    FROM flat WHERE time IS NOT NULL) WHERE rn = 1)"""

WEATHER_HOURLY_LOAD_SQL = f"WITH {_HOURLY}\nSELECT * FROM hourly"


def _round4(c: str) -> str:
    return f"CAST(round(CAST(CAST({c} AS VARCHAR) AS DECIMAL(20, 10)), 4) AS DOUBLE)"


_FLIGHT_WEATHER = f"""WITH flights AS ({CANONICAL_FLIGHTS_SQL}),{_COORDS},
oc AS (SELECT Origin, latitude_deg AS latitude, longitude_deg AS longitude FROM (
         SELECT *, row_number() OVER (PARTITION BY Origin ORDER BY latitude_deg NULLS FIRST,
                                      longitude_deg NULLS FIRST) AS rn FROM coords) WHERE rn = 1),
{_HOURLY},
wk AS (SELECT * EXCLUDE (rn) FROM (
         SELECT year(time) AS w_year, month(time) AS w_month, day(time) AS w_day,
                hour(time) AS w_hour, {_round4('latitude_deg')} AS w_rlat,
                {_round4('longitude_deg')} AS w_rlon,
                latitude_deg AS wlatitude_deg, longitude_deg AS wlongitude_deg,
                temperature_2m, wind_speed_10m, precipitation, rain, snowfall,
                row_number() OVER (PARTITION BY year(time), month(time), day(time), hour(time),
                                   {_round4('latitude_deg')}, {_round4('longitude_deg')}
                                   ORDER BY latitude_deg NULLS FIRST, longitude_deg NULLS FIRST,
                                   temperature_2m NULLS FIRST, wind_speed_10m NULLS FIRST,
                                   precipitation NULLS FIRST, rain NULLS FIRST,
                                   snowfall NULLS FIRST) AS rn
         FROM hourly) WHERE rn = 1),
f AS (SELECT flights.*, oc.latitude, oc.longitude,
             CAST(year(Date) AS INTEGER) AS Year, CAST(month(Date) AS INTEGER) AS Month,
             CAST(day(Date) AS INTEGER) AS DayofMonth,
             CAST(floor(CRSDepTime / 100) + CASE WHEN CRSDepTime % 100 >= 30 THEN 1 ELSE 0 END
                  AS INTEGER) AS CRSDepHour,
             {_round4('oc.latitude')} AS f_rlat, {_round4('oc.longitude')} AS f_rlon
      FROM flights LEFT JOIN oc USING (Origin)),
fw AS (
SELECT Date, FlightNum, CAST(CRSDepTime AS INTEGER) AS CRSDepTime, CRSArrTime, UniqueCarrier,
       Origin, Dest, CancellationCode, DepTime, ArrTime, DepDelay, ArrDelay, ActualElapsedTime,
       CRSElapsedTime, AirTime, TaxiIn, TaxiOut, Distance, Cancelled, Diverted,
       coalesce(CarrierDelay, 0.0) AS CarrierDelay, coalesce(WeatherDelay, 0.0) AS WeatherDelay,
       coalesce(NASDelay, 0.0) AS NASDelay, SecurityDelay,
       coalesce(LateAircraftDelay, 0.0) AS LateAircraftDelay,
       Year, Month, DayofMonth, CRSDepHour, temperature_2m, wind_speed_10m, precipitation, rain,
       snowfall, longitude, latitude, wlatitude_deg, wlongitude_deg
FROM f LEFT JOIN wk ON f.Year = wk.w_year AND f.Month = wk.w_month AND f.DayofMonth = wk.w_day
                   AND f.CRSDepHour = wk.w_hour AND f.f_rlat = wk.w_rlat AND f.f_rlon = wk.w_rlon)
"""

BUILD_FLIGHT_WEATHER_SQL = _FLIGHT_WEATHER + "SELECT * FROM fw"

WEATHER_MATCH_RATE_SQL = _FLIGHT_WEATHER + """
SELECT Year, Month, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(wlatitude_deg) AS BIGINT) AS matched,
       count(wlatitude_deg) / count(*) AS match_share
FROM fw WHERE Year IS NOT NULL AND Month IS NOT NULL
GROUP BY Year, Month ORDER BY Year, Month"""

WEATHER_DISRUPTION_BY_CONDITION_SQL = _FLIGHT_WEATHER + """
SELECT condition, flights, cancelled, weather_cancelled, weather_delayed,
       cancelled / flights AS cancelled_share, weather_delayed / flights AS weather_delayed_share
FROM (SELECT CASE WHEN snowfall > 0 THEN 'snow' WHEN precipitation > 0 THEN 'precipitation'
                  WHEN wind_speed_10m >= 40.0 THEN 'wind' ELSE 'calm' END AS condition,
             CAST(count(*) AS BIGINT) AS flights,
             CAST(count(*) FILTER (WHERE Cancelled = 1) AS BIGINT) AS cancelled,
             CAST(count(*) FILTER (WHERE Cancelled = 1 AND CancellationCode = 'B') AS BIGINT)
               AS weather_cancelled,
             CAST(count(*) FILTER (WHERE WeatherDelay > 15) AS BIGINT) AS weather_delayed
      FROM fw WHERE wlatitude_deg IS NOT NULL GROUP BY 1)
ORDER BY condition"""
