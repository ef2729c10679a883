-- Normalised texts shared by two or more statuses.
WITH posts AS (
  SELECT DISTINCT id AS post_id, "user".id AS author_id, created_at, regexp_replace(replace(coalesce(CASE WHEN retweeted_status IS NOT NULL THEN coalesce(retweeted_status.extended_tweet.full_text, retweeted_status.text) ELSE coalesce(extended_tweet.full_text, text) END, ''), chr(10), ' '), '[^\x00-\x7F]', '', 'g') AS text
  FROM statuses
)
SELECT text, count(*) AS posts, count(DISTINCT author_id) AS authors, timezone('UTC', min(created_at)) AS first_created_at,
       timezone('UTC', max(created_at)) AS last_created_at
FROM posts GROUP BY text HAVING count(*) >= 2
