-- English posts that mention a name of the trend list that held at place 1 when they were written.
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
raw AS (SELECT DISTINCT id AS post_id, created_at, coalesce(CASE WHEN retweeted_status IS NOT NULL THEN coalesce(retweeted_status.extended_tweet.full_text, retweeted_status.text) ELSE coalesce(extended_tweet.full_text, text) END, '') AS resolved
        FROM statuses WHERE lang = 'en'),
held AS (SELECT raw.*, r.trends FROM raw JOIN trend_responses r
         ON r.place_id = 1 AND r.fetched_at <= raw.created_at
         QUALIFY row_number() OVER (PARTITION BY raw.post_id ORDER BY r.fetched_at DESC, r.response_id DESC) = 1),
e AS (SELECT post_id, created_at, resolved, unnest(range(1, len(trends) + 1)) AS pos, unnest(trends) AS t FROM held WHERE trends IS NOT NULL),
n AS (SELECT post_id, created_at, resolved, trim(t.name, ' ') AS name, min(pos) AS pos FROM e WHERE trim(t.name, ' ') <> '' GROUP BY ALL),
f AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY pos) <= 9),
m AS (SELECT post_id, created_at, list(name ORDER BY pos) AS topics FROM f WHERE contains(lower(resolved), lower(name)) GROUP BY ALL)
SELECT m.post_id, s.author_id, m.created_at, m.topics, s.score, s.text FROM m JOIN scored s USING (post_id)
