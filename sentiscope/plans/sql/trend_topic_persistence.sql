-- How long and how high each trend stayed on each place's lists.
WITH e AS (SELECT response_id, place_id, fetched_at, unnest(range(1, len(trends) + 1)) AS pos, unnest(trends) AS t
           FROM trend_responses WHERE trends IS NOT NULL),
n AS (SELECT response_id, place_id, fetched_at, pos, regexp_replace(t.name, '[^\x00-\x7F]', '', 'g') AS name FROM e)
SELECT place_id, name, count(DISTINCT response_id) AS responses, timezone('UTC', min(fetched_at)) AS first_seen, timezone('UTC', max(fetched_at)) AS last_seen,
       CAST(min(pos) AS INTEGER) AS best_position
FROM n WHERE name IS NOT NULL AND name <> '' GROUP BY place_id, name
