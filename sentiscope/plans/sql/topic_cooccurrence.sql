-- Pairs of topics mentioned by the same post.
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
, t AS (
  SELECT DISTINCT regexp_replace(trim(topic, ' '), '[^\x00-\x7F]', '', 'g') AS topic FROM topics
  WHERE regexp_replace(trim(topic, ' '), '[^\x00-\x7F]', '', 'g') <> ''
),
m AS (SELECT post_id, score, t.topic FROM scored JOIN t ON contains(scored.text, t.topic))
SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS posts, avg(a.score) AS score_mean
FROM m a JOIN m b ON a.post_id = b.post_id AND a.topic < b.topic GROUP BY ALL
