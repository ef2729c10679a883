-- Polarity counts and extreme posts of the wide archive for each place's latest trending topics.
WITH latest AS (SELECT * FROM trend_responses QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY fetched_at DESC, response_id DESC) = 1),
e AS (SELECT place_id, unnest(range(1, len(trends) + 1)) AS pos, unnest(trends) AS t FROM latest WHERE trends IS NOT NULL),
n AS (SELECT place_id, pos, regexp_replace(t.name, '[^\x00-\x7F]', '', 'g') AS name FROM e),
f AS (SELECT place_id, name, min(pos) AS p FROM n WHERE name IS NOT NULL AND name <> '' GROUP BY ALL),
r AS (SELECT place_id, CAST(row_number() OVER (PARTITION BY place_id ORDER BY p) AS INTEGER) AS rank, name FROM f),
t AS (SELECT place_id, min(rank) AS rank, trim(name, ' ') AS topic FROM r WHERE rank <= 9 AND trim(name, ' ') <> '' GROUP BY ALL),
w AS (SELECT score, coalesce(text, '') AS text FROM wide_archive WHERE score IS NOT NULL),
h AS (SELECT t.place_id, t.rank, t.topic, w.score, w.text FROM t LEFT JOIN w ON contains(w.text, t.topic))
SELECT place_id, rank, topic, count(*) FILTER (WHERE score > 0) AS positive, count(*) FILTER (WHERE score < 0) AS negative,
       count(*) FILTER (WHERE score = 0) AS neutral,
       (max({'s': score, 't': text}) FILTER (WHERE score > 0)).t AS most_positive,
       (min({'s': score, 't': text}) FILTER (WHERE score < 0)).t AS most_negative
FROM h GROUP BY place_id, rank, topic
