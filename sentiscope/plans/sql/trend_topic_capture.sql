-- Per place, the first nine distinct usable names of its latest trend response.
WITH latest AS (SELECT * FROM trend_responses QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY fetched_at DESC, response_id DESC) = 1),
e AS (SELECT place_id, unnest(range(1, len(trends) + 1)) AS pos, unnest(trends) AS t FROM latest WHERE trends IS NOT NULL),
n AS (SELECT place_id, pos, regexp_replace(t.name, '[^\x00-\x7F]', '', 'g') AS name FROM e),
f AS (SELECT place_id, name, min(pos) AS p FROM n WHERE name IS NOT NULL AND name <> '' GROUP BY ALL),
r AS (SELECT place_id, CAST(row_number() OVER (PARTITION BY place_id ORDER BY p) AS INTEGER) AS rank, name AS topic FROM f)
SELECT * FROM r WHERE rank <= 9
