-- Valid envelope lines scored, wide layout.
WITH lex AS (
  SELECT token, arg_max(weight, line_no) AS weight FROM lexicon
  WHERE token IS NOT NULL AND weight IS NOT NULL GROUP BY token
),
v AS (SELECT row_number() OVER () AS post_id, string_split(value, chr(9)) AS f FROM feed_lines),
posts AS (SELECT post_id, f[1] AS tag, f[2] AS text,
          CASE WHEN regexp_full_match(trim(f[3], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)), '\d{4}-\d{1,2}-\d{1,2}')
               THEN try_strptime(trim(f[3], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)), '%Y-%m-%d')::DATE END AS ingest_date
          FROM v WHERE len(f) = 3),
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
SELECT tag, text, score, ingest_date FROM scored
