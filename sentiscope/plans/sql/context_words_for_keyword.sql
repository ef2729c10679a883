-- The 50 tokens in most compact-archive rows containing 'Night Market', with their mean score.
WITH posts AS (
  SELECT row_number() OVER () AS rid, score, coalesce(text, '') AS text FROM compact_archive
  WHERE score IS NOT NULL AND contains(coalesce(text, ''), 'Night Market')
), toks AS (
  SELECT DISTINCT rid, score, token
  FROM (SELECT rid, score, unnest(regexp_split_to_array(text, '[\t\n\x0B\f\r\x1C-\x1F ]+')) AS token FROM posts)
  WHERE token <> '' AND token <> 'Night Market'
), agg AS (SELECT token, count(*) AS posts, avg(score) AS mean_score FROM toks GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, token ASC) AS INTEGER) AS rank, token, posts, mean_score
FROM agg ORDER BY posts DESC, token ASC LIMIT 50
