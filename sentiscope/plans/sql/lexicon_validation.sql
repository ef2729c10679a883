-- Each lexicon line with the reason scoring uses or sets it aside.
WITH l AS (SELECT *, max(line_no) OVER (PARTITION BY token) AS last_line FROM lexicon)
SELECT line_no, token, weight,
  CASE WHEN token IS NULL OR weight IS NULL THEN 'null' WHEN token = '' THEN 'empty'
       WHEN line_no < last_line THEN 'shadowed' WHEN regexp_matches(token, '[\t\n\x0B\f\r\x1C-\x1F ]') THEN 'phrase'
       WHEN regexp_matches(token, '[^\x00-\x7F]') THEN 'non_ascii' ELSE 'ok' END AS status,
  token IS NOT NULL AND weight IS NOT NULL AND line_no = last_line AS effective
FROM l
