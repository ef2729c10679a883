-- Search report for pattern 'night market' (case-insensitive) over the compact archive.
WITH m AS (
  SELECT score, coalesce(text, '') AS text FROM compact_archive
  WHERE score IS NOT NULL AND regexp_matches(coalesce(text, ''), 'night market', 'i')
), top AS (SELECT score, text FROM m ORDER BY score DESC, text DESC LIMIT 5),
bottom AS (SELECT score, text FROM m ORDER BY score ASC, text ASC LIMIT 5)
SELECT
  (SELECT coalesce(list({'score': score, 'text': text} ORDER BY score DESC, text DESC), []) FROM top) AS top,
  (SELECT coalesce(list({'score': score, 'text': text} ORDER BY score DESC, text DESC), []) FROM bottom) AS bottom,
  (SELECT {'score_sum': coalesce(sum(score), 0.0), 'post_count': count(*), 'score_mean': avg(score)} FROM m) AS stats
