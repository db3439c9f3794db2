"""Checking SQL for the deterministic modelling tables, written for DuckDB."""

from __future__ import annotations

from contrail.plans.weather_jobs_sql import _FLIGHT_WEATHER

_FEATURES = ("temperature_2m", "wind_speed_10m", "CRSDepTime", "DayofMonth", "Distance", "Month",
             "Year", "CRSArrTime", "CRSElapsedTime", "precipitation", "rain", "snowfall")

_TRAINING = _FLIGHT_WEATHER.rstrip() + """,
training AS (
  SELECT UniqueCarrier, """ + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _FEATURES) + """,
         CAST(coalesce(Cancelled = 1, false) AS INTEGER) AS cancelled,
         CAST(coalesce(CancellationCode = 'B', false) AS INTEGER) AS weather_cancelled,
         CAST(coalesce(WeatherDelay > 15, false) AS INTEGER) AS weather_delayed
  FROM fw
  WHERE Year > 2008 AND wlatitude_deg IS NOT NULL AND wlongitude_deg IS NOT NULL
    AND UniqueCarrier IS NOT NULL AND """ + " AND ".join(f"{c} IS NOT NULL" for c in _FEATURES) + """)
"""

DISRUPTION_TRAINING_SET_SQL = _TRAINING + "SELECT * FROM training"

CARRIER_INDICATORS_SQL = _TRAINING + """
SELECT UniqueCarrier,
       CASE WHEN row_number() OVER (ORDER BY UniqueCarrier) = 1 THEN NULL
            ELSE 'Carrier_' || UniqueCarrier END AS indicator,
       CAST(count(*) AS BIGINT) AS flights
FROM training GROUP BY UniqueCarrier"""

CLASS_WEIGHTS_SQL = _TRAINING + """
SELECT weather_delayed AS label, CAST(count(*) AS BIGINT) AS rows,
       (SELECT count(*) FROM training) / ((SELECT count(DISTINCT weather_delayed) FROM training)
                                          * count(*)) AS weight
FROM training GROUP BY weather_delayed"""
