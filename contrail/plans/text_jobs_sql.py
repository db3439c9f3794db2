"""Checking SQL for the forum, review and token jobs, written for DuckDB."""

from __future__ import annotations

from contrail.functions.text import STOP_WORDS

_LATEST_POSTS = """latest_posts AS (
  SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date DESC) = 1)"""

_FORUMS = """forums AS (SELECT * FROM (VALUES ('SouthwestAirlines', 'WN'), ('Southwest_Airlines', 'WN'),
  ('AmericanAir', 'AA'), ('DeltaAirlines', 'DL'), ('delta', 'DL'), ('HawaiianAirlines', 'HA'),
  ('frontierairlines', 'F9')) t(subreddit, Code))"""

_CODED_POSTS = f"""{_LATEST_POSTS},
{_FORUMS},
clean_posts AS (
  SELECT nullif(id, '') AS id, run_date, nullif(date, '') AS date, nullif(title, '') AS title,
         nullif(content, '') AS content, nullif(username, '') AS username, commentCount, score,
         nullif(subreddit, '') AS subreddit
  FROM latest_posts),
coded_posts AS (
  SELECT p.id, p.run_date, try_cast(p.date AS TIMESTAMP) AS date, p.title, p.content, p.username,
         p.commentCount, p.score, p.subreddit, f.Code
  FROM clean_posts p JOIN forums f USING (subreddit)
  WHERE p.id IS NOT NULL AND p.run_date IS NOT NULL AND p.date IS NOT NULL AND p.title IS NOT NULL
    AND p.content IS NOT NULL AND p.username IS NOT NULL AND p.commentCount IS NOT NULL
    AND p.score IS NOT NULL)"""

_CODED_COMMENTS = f"""{_CODED_POSTS},
latest_comments AS (
  SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date DESC) = 1),
clean_comments AS (
  SELECT nullif(id, '') AS id, run_date, nullif(date, '') AS date, nullif(content, '') AS content,
         nullif(username, '') AS username, score, nullif(post_id, '') AS post_id,
         nullif(parent_id, '') AS parent_id
  FROM latest_comments),
coded_comments AS (
  SELECT c.id, c.run_date, try_cast(c.date AS TIMESTAMP) AS date, c.content, c.username, c.score,
         c.post_id, c.parent_id, p.Code
  FROM clean_comments c JOIN coded_posts p ON p.id = c.post_id
  WHERE c.id IS NOT NULL AND c.run_date IS NOT NULL AND c.date IS NOT NULL
    AND c.content IS NOT NULL AND c.username IS NOT NULL AND c.score IS NOT NULL
    AND c.parent_id IS NOT NULL AND c.username <> 'AutoModerator')"""

CODED_POSTS_SQL = f"WITH {_CODED_POSTS}\nSELECT * FROM coded_posts"

CODED_COMMENTS_SQL = f"WITH {_CODED_COMMENTS}\nSELECT * FROM coded_comments"

_FORUM_DOCUMENTS = f"""{_CODED_COMMENTS},
forum_documents AS (
  SELECT 'post' AS kind, id, date, title || ' ' || content AS content, Code FROM coded_posts
  WHERE title <> '[deleted]' AND content <> '[deleted]'
  UNION ALL
  SELECT 'comment', id, date, content, Code FROM coded_comments WHERE content <> '[deleted]')"""

FORUM_DOCUMENTS_SQL = f"WITH {_FORUM_DOCUMENTS}\nSELECT * FROM forum_documents"

_REVIEW_DOCUMENTS = """slugs AS (SELECT * FROM (VALUES ('southwest-airlines', 'WN'),
  ('american-airlines', 'AA'), ('delta-air-lines', 'DL'), ('hawaiian-airlines', 'HA'),
  ('frontier-airlines', 'F9')) t(airline, Code)),
dedup AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY airline, username, title, publishedDate
                             ORDER BY review, rating NULLS FIRST, verified NULLS FIRST,
                                      recommend NULLS FIRST) = 1),
cleaned AS (
  SELECT d.airline, d.username, d.rating,
         CASE WHEN d.title IN ('', '[deleted]') THEN NULL ELSE d.title END AS title,
         d.publishedDate, d.verified,
         CASE WHEN d.review IN ('', '[deleted]') THEN NULL ELSE d.review END AS review,
         d.recommend, s.Code,
         try_strptime(regexp_replace(d.publishedDate, '(\\d)(st|nd|rd|th)', '\\1', 'g'),
                      '%d %B %Y') AS ts
  FROM dedup d LEFT JOIN slugs s USING (airline)),
review_documents AS (
  SELECT md5(airline || '|' || username || '|' || title || '|' || publishedDate) AS id,
         strftime(ts, '%Y-%m-%d %H:%M:%S') AS date, title || ' ' || review AS content, Code
  FROM cleaned
  WHERE airline IS NOT NULL AND username IS NOT NULL AND rating IS NOT NULL AND title IS NOT NULL
    AND publishedDate IS NOT NULL AND verified IS NOT NULL AND review IS NOT NULL
    AND recommend IS NOT NULL AND Code IS NOT NULL AND ts IS NOT NULL)"""

REVIEW_DOCUMENTS_SQL = f"WITH {_REVIEW_DOCUMENTS}\nSELECT * FROM review_documents"

RECENT_POSTS_SQL = f"""WITH {_LATEST_POSTS}
SELECT id, try_cast(date AS TIMESTAMP) AS date, title, subreddit, score FROM latest_posts
WHERE try_cast(date AS TIMESTAMP) BETWEEN TIMESTAMP '2023-12-31 23:59:59'
                                      AND TIMESTAMP '2024-01-07 23:59:59'"""

OLDEST_POSTS_SQL = f"""WITH {_LATEST_POSTS}
SELECT CAST(row_number() OVER (ORDER BY d, id) AS INTEGER) AS rank, id, d AS date, title, subreddit
FROM (SELECT id, try_cast(date AS TIMESTAMP) AS d, title, subreddit FROM latest_posts
      WHERE try_cast(date AS TIMESTAMP) IS NOT NULL)
ORDER BY d, id LIMIT 5"""

KEYWORD_SEARCH_SQL = f"""WITH {_LATEST_POSTS}
SELECT id, title, subreddit FROM latest_posts
WHERE contains(lower(title), 'usa') OR contains(lower(title), 'us')
   OR contains(lower(title), 'america')"""

FORUM_TEXT_CORPUS_SQL = """
SELECT DISTINCT content FROM (
  SELECT content FROM comments
  UNION ALL
  SELECT CASE WHEN content IS NULL OR content = '' THEN title
              ELSE concat_ws(' ', title, content) END FROM posts)
WHERE content IS NOT NULL"""

_STOPS = ", ".join("'" + w.replace("'", "''") + "'" for w in STOP_WORDS)
# Unicode white space (plus U+001C..U+001F) spelled out for an engine whose \s is ASCII.
_WS = "\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}\\x{1c}-\\x{1f}"

NORMALIZE_TOKENS_SQL = f"""WITH {_FORUM_DOCUMENTS},
{_REVIEW_DOCUMENTS},
docs AS (SELECT kind, id, content FROM forum_documents
         UNION ALL SELECT 'review', id, content FROM review_documents),
cleaned_text AS (
  SELECT kind, id,
         regexp_replace(regexp_replace(lower(content), '\\p{{Nd}}', '', 'g'),
                        '[^\\p{{L}}\\p{{N}}_{_WS}]', '', 'g') AS t
  FROM docs)
SELECT kind, id,
       list_filter(regexp_split_to_array(t, '[{_WS}]+'),
                   lambda x: x <> '' AND NOT list_contains([{_STOPS}], x)) AS tokens
FROM cleaned_text"""

REVIEW_RATING_BY_CARRIER_SQL = """
WITH dedup AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY airline, username, title, publishedDate
                             ORDER BY review, rating NULLS FIRST, verified NULLS FIRST,
                                      recommend NULLS FIRST) = 1),
dated AS (
  SELECT *, try_strptime(regexp_replace(publishedDate, '(\\d)(st|nd|rd|th)', '\\1', 'g'),
                         '%d %B %Y') AS ts
  FROM dedup),
slugs AS (SELECT * FROM (VALUES ('southwest-airlines', 'WN'), ('american-airlines', 'AA'),
  ('delta-air-lines', 'DL'), ('hawaiian-airlines', 'HA'), ('frontier-airlines', 'F9'))
  t(airline, Code))
SELECT d.airline, s.Code, CAST(year(d.ts) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS reviews,
       avg(d.rating) AS mean_rating, median(CAST(d.rating AS DOUBLE)) AS median_rating,
       count(*) FILTER (WHERE coalesce(d.verified, false)) / count(*) AS verified_share,
       count(*) FILTER (WHERE d.recommend = 'yes') / count(*) AS recommend_share
FROM dated d LEFT JOIN slugs s USING (airline)
WHERE d.ts IS NOT NULL
GROUP BY d.airline, s.Code, year(d.ts)
ORDER BY d.airline, year"""
