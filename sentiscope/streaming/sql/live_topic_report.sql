-- Polarity counts of English posts for the latest trending topics of place 1.
WITH lex AS (
  SELECT token, arg_max(weight, line_no) AS weight FROM lexicon
  WHERE token IS NOT NULL AND weight IS NOT NULL GROUP BY token
),
posts AS (
  SELECT DISTINCT id AS post_id, "user".id AS author_id, lang, regexp_replace(replace(coalesce(CASE WHEN retweeted_status IS NOT NULL THEN coalesce(retweeted_status.extended_tweet.full_text, retweeted_status.text) ELSE coalesce(extended_tweet.full_text, text) END, ''), chr(10), ' '), '[^\x00-\x7F]', '', 'g') AS text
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
latest AS (SELECT * FROM trend_responses WHERE place_id = 1 ORDER BY fetched_at DESC, response_id DESC LIMIT 1),
e AS (SELECT unnest(range(1, len(trends) + 1)) AS pos, unnest(trends) AS t FROM latest WHERE trends IS NOT NULL),
n AS (SELECT pos, regexp_replace(t.name, '[^\x00-\x7F]', '', 'g') AS name FROM e),
f AS (SELECT name, min(pos) AS p FROM n WHERE name IS NOT NULL AND name <> '' GROUP BY name),
r AS (SELECT CAST(row_number() OVER (ORDER BY p) AS INTEGER) AS rank, name FROM f),
t AS (SELECT min(rank) AS rank, trim(name, ' ') AS topic FROM r WHERE rank <= 9 AND trim(name, ' ') <> '' GROUP BY ALL)
SELECT t.rank, t.topic, count(*) FILTER (WHERE score > 0) AS positive, count(*) FILTER (WHERE score < 0) AS negative,
       count(*) FILTER (WHERE score = 0) AS neutral
FROM t LEFT JOIN (SELECT * FROM scored WHERE lang = 'en') s ON contains(s.text, t.topic)
GROUP BY t.rank, t.topic
