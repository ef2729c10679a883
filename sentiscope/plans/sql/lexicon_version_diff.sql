-- Entries that differ between two lexicon versions, with the archived posts whose score each one moves.
WITH old AS (
  SELECT token, arg_max(weight, line_no) AS old_weight FROM lexicon WHERE token IS NOT NULL AND weight IS NOT NULL GROUP BY token
),
new AS (
  SELECT token, arg_max(weight, line_no) AS new_weight FROM lexicon_revision
  WHERE token IS NOT NULL AND weight IS NOT NULL GROUP BY token
),
texts AS (
  SELECT row_number() OVER () AS n, regexp_replace(replace(coalesce(text, ''), chr(10), ' '), '[^\x00-\x7F]', '', 'g') AS text
  FROM (SELECT text FROM compact_archive UNION ALL SELECT text FROM wide_archive)
),
held AS (SELECT DISTINCT n, unnest(regexp_split_to_array(text, '[\t\n\x0B\f\r\x1C-\x1F ]+')) AS token FROM texts),
counts AS (SELECT token, count(*) AS posts FROM held WHERE token <> '' GROUP BY token)
SELECT token, CASE WHEN old_weight IS NULL THEN 'added' WHEN new_weight IS NULL THEN 'removed' ELSE 'reweighted' END AS change,
  old_weight, new_weight, CASE WHEN coalesce(old_weight, 0) = coalesce(new_weight, 0) THEN 0 ELSE coalesce(posts, 0) END AS posts
FROM old FULL JOIN new USING (token) LEFT JOIN counts USING (token)
WHERE old_weight IS DISTINCT FROM new_weight
