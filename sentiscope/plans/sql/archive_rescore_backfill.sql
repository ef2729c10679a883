-- The compact archive rescored with today's date.
WITH lex AS (
  SELECT token, arg_max(weight, line_no) AS weight FROM lexicon
  WHERE token IS NOT NULL AND weight IS NOT NULL GROUP BY token
),
posts AS (SELECT row_number() OVER () AS post_id, strptime(regexp_extract(batch_dir, '^Tweets\.(.*)\.csv$', 1), '%Y-%m-%d_%H_%M_%S') AS batch_time,
          regexp_replace(replace(coalesce(text, ''), chr(10), ' '), '[^\x00-\x7F]', '', 'g') AS text FROM compact_archive),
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
SELECT batch_time, text, score, current_date AS ingest_date FROM scored
