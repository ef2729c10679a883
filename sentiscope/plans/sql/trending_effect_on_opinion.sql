-- Posts per topic, apart for those written while the topic was on the trend list of place 1.
WITH lex AS (
  SELECT token, arg_max(weight, line_no) AS weight FROM lexicon
  WHERE token IS NOT NULL AND weight IS NOT NULL GROUP BY token
),
posts AS (
  SELECT DISTINCT id AS post_id, "user".id AS author_id, created_at, regexp_replace(replace(coalesce(CASE WHEN retweeted_status IS NOT NULL THEN coalesce(retweeted_status.extended_tweet.full_text, retweeted_status.text) ELSE coalesce(extended_tweet.full_text, text) END, ''), chr(10), ' '), '[^\x00-\x7F]', '', 'g') AS text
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
t AS (
  SELECT DISTINCT regexp_replace(trim(topic, ' '), '[^\x00-\x7F]', '', 'g') AS topic FROM topics
  WHERE regexp_replace(trim(topic, ' '), '[^\x00-\x7F]', '', 'g') <> ''
),
lists AS (
  SELECT fetched_at, arg_max(coalesce(trends, []), response_id) AS trends FROM trend_responses WHERE place_id = 1 GROUP BY fetched_at
),
in_force AS (SELECT post_id, lists.trends FROM scored ASOF LEFT JOIN lists ON scored.created_at >= lists.fetched_at)
SELECT t.topic, coalesce(list_contains(list_transform(in_force.trends,
    lambda x: regexp_replace(trim(x.name, ' '), '[^\x00-\x7F]', '', 'g')), t.topic), false) AS trending,
  count(*) AS posts, avg(score) AS score_mean
FROM scored JOIN in_force USING (post_id) JOIN t ON contains(scored.text, t.topic) GROUP BY ALL
