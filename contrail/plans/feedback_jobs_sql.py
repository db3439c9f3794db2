"""Checking SQL (DuckDB) of the feedback jobs."""

from contrail.plans.flight_reports_sql import BUILD_FLIGHTS_SQL
from contrail.plans.text_jobs_sql import FORUM_DOCUMENTS_SQL

COMMENT_THREADS_SQL = """
WITH RECURSIVE latest AS (
  SELECT id, arg_max(post_id, run_date) AS post_id, arg_max(parent_id, run_date) AS parent_id
  FROM comments GROUP BY id),
tree AS (
  SELECT id, id AS root_id, 1 AS depth, [id] AS path FROM latest
  WHERE parent_id = 'na' OR starts_with(parent_id, 't3_')
  UNION ALL
  SELECT l.id, t.root_id, t.depth + 1, list_append(t.path, l.id)
  FROM latest l JOIN tree t ON l.parent_id = 't1_' || t.id),
below AS (SELECT member AS id, count(*) - 1 AS n FROM (SELECT unnest(path) AS member FROM tree) GROUP BY 1),
answers AS (SELECT parent_id, count(*) AS n FROM latest GROUP BY 1)
SELECT l.id, l.post_id, t.depth, t.root_id, coalesce(a.n, 0) AS replies, b.n AS descendants
FROM latest l LEFT JOIN tree t ON t.id = l.id LEFT JOIN below b ON b.id = l.id
LEFT JOIN answers a ON a.parent_id = 't1_' || l.id
"""

DAILY_DISRUPTION_VS_FEEDBACK_SQL = f"""
WITH f AS (
  SELECT UniqueCarrier AS Code, "Date" AS day, coalesce(Cancelled = 1, false) AS gone,
    coalesce(CarrierDelay > 0, false) OR coalesce(WeatherDelay > 0, false) OR coalesce(NASDelay > 0, false)
    OR coalesce(SecurityDelay > 0, false) OR coalesce(LateAircraftDelay > 0, false) AS late
  FROM ({BUILD_FLIGHTS_SQL}) WHERE "Date" IS NOT NULL AND UniqueCarrier IN ('WN', 'AA', 'DL', 'HA', 'F9')),
d AS (SELECT Code, CAST("date" AS DATE) AS day, kind FROM ({FORUM_DOCUMENTS_SQL}) WHERE "date" IS NOT NULL),
days AS (SELECT Code, day FROM f UNION SELECT Code, day FROM d),
fc AS (SELECT Code, day, count(*) AS n, count_if(gone) AS gone, count_if(late) AS late,
  count_if(gone OR late) AS bad FROM f GROUP BY ALL),
dc AS (SELECT Code, day, count_if(kind = 'post') AS posts, count_if(kind = 'comment') AS comments FROM d GROUP BY ALL),
week AS (SELECT x.Code, x.day, count(*) AS n FROM days x JOIN d ON d.Code = x.Code
  AND d.day BETWEEN x.day AND x.day + 6 GROUP BY ALL)
SELECT days.Code, days.day, coalesce(fc.n, 0) AS flights, coalesce(fc.gone, 0) AS cancelled,
  coalesce(fc.late, 0) AS delayed, fc.bad / fc.n AS disrupted_share, coalesce(posts, 0) AS posts,
  coalesce(comments, 0) AS comments, coalesce(week.n, 0) AS documents_7d
FROM days LEFT JOIN fc USING (Code, day) LEFT JOIN dc USING (Code, day) LEFT JOIN week USING (Code, day)
"""
