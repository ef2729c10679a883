-- Per day of both archives: how scores move from the lexicon to its revision.
WITH lex AS (
  SELECT token, coalesce(o.weight, 0) AS old_weight, coalesce(n.weight, 0) AS new_weight
  FROM (SELECT token, arg_max(weight, line_no) AS weight FROM lexicon WHERE token IS NOT NULL AND weight IS NOT NULL GROUP BY token) o
  FULL JOIN (SELECT token, arg_max(weight, line_no) AS weight FROM lexicon_revision WHERE token IS NOT NULL AND weight IS NOT NULL GROUP BY token) n
  USING (token)
),
texts AS (SELECT batch_dir, text FROM compact_archive UNION ALL SELECT batch_dir, text FROM wide_archive),
posts AS (SELECT row_number() OVER () AS post, CAST(strptime(regexp_extract(batch_dir, '^Tweets\.(.*)\.csv$', 1), '%Y-%m-%d_%H_%M_%S') AS DATE) AS day,
          regexp_replace(replace(coalesce(text, ''), chr(10), ' '), '[^\x00-\x7F]', '', 'g') AS text FROM texts),
tf AS (
  SELECT post, day, token, count(*) AS tf
  FROM (SELECT post, day, unnest(regexp_split_to_array(text, '[\t\n\x0B\f\r\x1C-\x1F ]+')) AS token FROM posts) GROUP BY ALL
),
scored AS (
  SELECT post, day, coalesce(sum(old_weight * tf * tf) FILTER (WHERE token <> ''), 0) AS old, coalesce(sum(new_weight * tf * tf) FILTER (WHERE token <> ''), 0) AS new
  FROM tf LEFT JOIN lex USING (token) GROUP BY post, day
)
SELECT day, count(*) AS posts, count(*) FILTER (WHERE old <> new) AS changed, count(*) FILTER (WHERE sign(old) <> sign(new)) AS flipped,
       avg(old) AS old_mean, avg(new) AS new_mean
FROM scored GROUP BY day
