-- The 100 most reposted original texts.
WITH lex AS (
  SELECT token, arg_max(weight, line_no) AS weight FROM lexicon
  WHERE token IS NOT NULL AND weight IS NOT NULL GROUP BY token
),
r AS (SELECT DISTINCT id, "user".id AS author_id, regexp_replace(replace(coalesce(retweeted_status.extended_tweet.full_text, retweeted_status.text, ''), chr(10), ' '), '[^\x00-\x7F]', '', 'g') AS text
      FROM statuses WHERE retweeted_status IS NOT NULL),
g AS (SELECT text, count(*) AS reposts, count(DISTINCT author_id) AS authors FROM r GROUP BY text),
top AS (SELECT CAST(row_number() OVER (ORDER BY reposts DESC, authors DESC, text ASC) AS INTEGER) AS rank, text AS post_id, text, reposts, authors
        FROM g ORDER BY reposts DESC, authors DESC, text ASC LIMIT 100),
tf AS (SELECT post_id, token, count(*) AS tf FROM (SELECT post_id, unnest(regexp_split_to_array(text, '[\t\n\x0B\f\r\x1C-\x1F ]+')) AS token FROM top)
       WHERE token <> '' GROUP BY ALL),
s AS (SELECT post_id, sum(l.weight * tf.tf * tf.tf) AS s FROM tf JOIN lex l USING (token) GROUP BY post_id)
SELECT rank, text, reposts, authors, CAST(coalesce(s.s, 0) AS DOUBLE) AS score FROM top LEFT JOIN s USING (post_id)
