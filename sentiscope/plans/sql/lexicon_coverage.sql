-- Per effective lexicon entry: posts, occurrences and contribution.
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
)
SELECT l.token, l.weight, count(tf.post_id) AS posts, CAST(coalesce(sum(tf.tf), 0) AS BIGINT) AS occurrences,
       CAST(coalesce(sum(l.weight * tf.tf * tf.tf), 0) AS BIGINT) AS contribution
FROM lex l LEFT JOIN tf USING (token) GROUP BY l.token, l.weight
