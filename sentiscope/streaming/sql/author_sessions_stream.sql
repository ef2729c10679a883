-- Per-author sessions split by 30 idle minutes; posts arriving over an hour late left out.
WITH lex AS (
  SELECT token, arg_max(weight, line_no) AS weight FROM lexicon
  WHERE token IS NOT NULL AND weight IS NOT NULL GROUP BY token
),
posts AS (
  SELECT DISTINCT id AS post_id, "user".id AS author_id, created_at, received_at, regexp_replace(replace(coalesce(CASE WHEN retweeted_status IS NOT NULL THEN coalesce(retweeted_status.extended_tweet.full_text, retweeted_status.text) ELSE coalesce(extended_tweet.full_text, text) END, ''), chr(10), ' '), '[^\x00-\x7F]', '', 'g') AS text
  FROM statuses
),
tf AS (
  SELECT post_id, token, count(*) AS tf
  FROM (SELECT post_id, unnest(regexp_split_to_array(text, '[\t\n\x0B\f\r\x1C-\x1F ]+')) AS token FROM posts)
  WHERE token <> '' GROUP BY post_id, token
),
scored AS (
  SELECT p.*, CAST(coalesce(s.s, 0) AS DOUBLE) AS score FROM posts p LEFT JOIN (
    SELECT post_id, sum(l.weight * tf.tf * tf.tf) AS s FROM tf JOIN lex l USING (token) GROUP BY post_id
  ) s USING (post_id)
),
o AS (SELECT * FROM scored WHERE epoch_us(received_at) <= epoch_us(created_at) + 3600000000),
g AS (SELECT *, CASE WHEN epoch_us(created_at) - lag(epoch_us(created_at)) OVER (PARTITION BY author_id ORDER BY created_at) < 1800000000
                     THEN 0 ELSE 1 END AS starts FROM o),
s AS (SELECT *, sum(starts) OVER (PARTITION BY author_id ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT author_id, timezone('UTC', min(created_at)) AS session_start, timezone('UTC', max(created_at)) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS posts, sum(score) AS score_sum
FROM s GROUP BY author_id, sid
