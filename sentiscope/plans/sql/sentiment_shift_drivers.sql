-- What each token adds to a topic's daily mean score, next to the topic's active day before.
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
)
, t AS (
  SELECT DISTINCT regexp_replace(trim(topic, ' '), '[^\x00-\x7F]', '', 'g') AS topic FROM topics
  WHERE regexp_replace(trim(topic, ' '), '[^\x00-\x7F]', '', 'g') <> ''
),
tp AS (SELECT t.topic, CAST(timezone('UTC', created_at) AS DATE) AS day, post_id FROM posts JOIN t ON contains(posts.text, t.topic)),
d AS (SELECT topic, day, count(*) AS n, lag(day) OVER (PARTITION BY topic ORDER BY day) AS prev_day FROM tp GROUP BY topic, day),
s AS (SELECT topic, day, token, sum(weight * tf * tf) / any_value(n) AS share
      FROM tp JOIN d USING (topic, day) JOIN tf USING (post_id) JOIN lex USING (token) WHERE weight <> 0 GROUP BY topic, day, token),
k AS (SELECT d.topic, d.day, d.prev_day, s.token FROM d JOIN s ON s.topic = d.topic AND s.day IN (d.day, d.prev_day)
      WHERE d.prev_day IS NOT NULL GROUP BY ALL)
SELECT k.topic, k.day, k.token, k.prev_day, coalesce(b.share, 0) AS prev_share, coalesce(a.share, 0) AS share,
       coalesce(a.share, 0) - coalesce(b.share, 0) AS change
FROM k LEFT JOIN s a ON a.topic = k.topic AND a.day = k.day AND a.token = k.token
LEFT JOIN s b ON b.topic = k.topic AND b.day = k.prev_day AND b.token = k.token
