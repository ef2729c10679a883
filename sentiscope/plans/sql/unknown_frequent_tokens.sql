-- The 100 most widespread tokens the lexicon lacks.
WITH posts AS (
  SELECT DISTINCT id AS post_id, regexp_replace(replace(coalesce(CASE WHEN retweeted_status IS NOT NULL THEN coalesce(retweeted_status.extended_tweet.full_text, retweeted_status.text) ELSE coalesce(extended_tweet.full_text, text) END, ''), chr(10), ' '), '[^\x00-\x7F]', '', 'g') AS text
  FROM statuses
),
tf AS (
  SELECT post_id, token, count(*) AS tf
  FROM (SELECT post_id, unnest(regexp_split_to_array(text, '[\t\n\x0B\f\r\x1C-\x1F ]+')) AS token FROM posts)
  WHERE token <> '' GROUP BY post_id, token
),
known AS (SELECT DISTINCT token FROM lexicon WHERE token IS NOT NULL AND weight IS NOT NULL),
u AS (SELECT token, count(*) AS posts, CAST(sum(tf) AS BIGINT) AS occurrences FROM tf WHERE token NOT IN (SELECT token FROM known) GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, occurrences DESC, token ASC) AS INTEGER) AS rank, token, posts, occurrences
FROM u ORDER BY posts DESC, occurrences DESC, token ASC LIMIT 100
