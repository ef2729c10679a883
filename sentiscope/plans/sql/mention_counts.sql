-- Mentioned handles: mentions, posts and distinct authors.
WITH s AS (SELECT DISTINCT id, "user".id AS author_id, coalesce(text, '') AS text FROM statuses),
m AS (SELECT id, author_id, lower(unnest(regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1))) AS handle FROM s)
SELECT handle, count(*) AS mentions, count(DISTINCT id) AS posts, count(DISTINCT author_id) AS authors FROM m GROUP BY handle
