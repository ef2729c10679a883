-- English statuses on the top nine topics (ignoring case), scored, in two-second arrival batches.
WITH lex AS (
  SELECT token, arg_max(weight, line_no) AS weight FROM lexicon
  WHERE token IS NOT NULL AND weight IS NOT NULL GROUP BY token
),
tt AS (SELECT DISTINCT lower(trim(topic, ' ')) AS topic FROM topics WHERE rank BETWEEN 1 AND 9 AND trim(topic, ' ') <> ''),
s AS (SELECT DISTINCT id, "user".id AS author_id, received_at, CASE WHEN retweeted_status IS NOT NULL THEN coalesce(retweeted_status.extended_tweet.full_text, retweeted_status.text) ELSE coalesce(extended_tweet.full_text, text) END AS rtext FROM statuses WHERE lang = 'en'),
posts AS (SELECT id AS post_id, author_id, received_at, regexp_replace(replace(rtext, chr(10), ' '), '[^\x00-\x7F]', '', 'g') AS text FROM s
          WHERE rtext IS NOT NULL AND EXISTS (SELECT 1 FROM tt WHERE contains(lower(s.rtext), tt.topic))),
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
SELECT post_id, author_id, score, replace(text, ',', ' ') AS text, make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 2000000 + 2000000) AS batch_time,
       strftime(make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 2000000 + 2000000), '%Y-%m-%d_%H_%M_%S') AS batch_key
FROM scored
