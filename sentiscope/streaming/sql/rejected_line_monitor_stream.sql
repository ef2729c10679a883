-- Rejected feed lines per arrival hour and reason.
WITH r AS (SELECT date_trunc('hour', timezone('UTC', arrived_at)) AS hour,
  CASE WHEN value = '' THEN 'empty' WHEN len(string_split(value, chr(9))) < 3 THEN 'too_few_fields'
       WHEN len(string_split(value, chr(9))) > 3 THEN 'too_many_fields' END AS reason FROM feed_lines)
SELECT hour, reason, count(*) AS lines FROM r WHERE reason IS NOT NULL GROUP BY ALL
