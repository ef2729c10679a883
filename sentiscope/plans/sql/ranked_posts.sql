-- All scored compact-archive rows numbered by score desc, then text desc.
SELECT row_number() OVER (ORDER BY score + 0.0 DESC, coalesce(text, '') DESC) AS position,
       score + 0.0 AS score, coalesce(text, '') AS text
FROM compact_archive WHERE score IS NOT NULL
