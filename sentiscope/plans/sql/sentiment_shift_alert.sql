-- Topic-days whose mean score moved by at least 2.0 from the previous active day (20+ posts).
WITH lex AS (
  SELECT token, arg_max(weight, line_no) AS weight FROM lexicon
  WHERE token IS NOT NULL AND weight IS NOT NULL GROUP BY token
),
posts AS (
  SELECT DISTINCT id AS post_id, created_at, regexp_replace(replace(coalesce(CASE WHEN retweeted_status IS NOT NULL THEN coalesce(retweeted_status.extended_tweet.full_text, retweeted_status.text) ELSE coalesce(extended_tweet.full_text, text) END, ''), chr(10), ' '), '[^\x00-\x7F]', '', 'g') AS text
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
, t AS (
  SELECT DISTINCT regexp_replace(trim(topic, ' '), '[^\x00-\x7F]', '', 'g') AS topic FROM topics
  WHERE regexp_replace(trim(topic, ' '), '[^\x00-\x7F]', '', 'g') <> ''
),
d AS (SELECT t.topic, CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS posts, avg(score) AS score_mean
      FROM scored JOIN t ON contains(scored.text, t.topic) GROUP BY ALL HAVING count(*) >= 20),
l AS (SELECT topic, day, score_mean, lag(day) OVER w AS prev_day, lag(score_mean) OVER w AS prev_mean FROM d
      WINDOW w AS (PARTITION BY topic ORDER BY day))
SELECT topic, day, prev_day, score_mean, prev_mean, score_mean - prev_mean AS change FROM l
WHERE prev_day IS NOT NULL AND abs(score_mean - prev_mean) >= 2.0
