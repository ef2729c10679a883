-- Requests and wide-archive polarity counts per distinct trimmed search term.
WITH terms AS (
  SELECT trim(query_str, ' ') AS term, count(*) AS requests FROM search_requests
  WHERE query_str IS NOT NULL AND trim(query_str, ' ') <> '' GROUP BY 1
), rows AS (SELECT score, coalesce(text, '') AS text FROM wide_archive WHERE score IS NOT NULL)
SELECT t.term, t.requests,
       count(r.score) FILTER (WHERE r.score > 0) AS positive, count(r.score) FILTER (WHERE r.score < 0) AS negative,
       count(r.score) FILTER (WHERE r.score = 0) AS neutral
FROM terms t LEFT JOIN rows r ON contains(r.text, t.term)
GROUP BY t.term, t.requests
