-- Proposed weights for unknown tokens in 20+ posts.
WITH lex AS (
  SELECT token, arg_max(weight, line_no) AS weight FROM lexicon
  WHERE token IS NOT NULL AND weight IS NOT NULL GROUP BY token
),
posts AS (
  SELECT DISTINCT id AS post_id, regexp_replace(replace(coalesce(CASE WHEN retweeted_status IS NOT NULL THEN coalesce(retweeted_status.extended_tweet.full_text, retweeted_status.text) ELSE coalesce(extended_tweet.full_text, text) END, ''), chr(10), ' '), '[^\x00-\x7F]', '', 'g') AS text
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
)
,
known AS (SELECT DISTINCT token FROM lexicon WHERE token IS NOT NULL AND weight IS NOT NULL),
u AS (SELECT tf.token, count(*) AS posts, avg(s.score) AS mean_score FROM tf JOIN scored s USING (post_id)
      WHERE tf.token NOT IN (SELECT token FROM known) GROUP BY tf.token HAVING count(*) >= 20)
SELECT token, posts, mean_score, CAST(least(5, greatest(-5, round(mean_score))) AS INTEGER) AS proposed_weight FROM u
