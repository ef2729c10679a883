-- Occurrences of each whitespace token over all compact-archive rows.
SELECT token, count(*) AS total
FROM (SELECT unnest(regexp_split_to_array(coalesce(text, ''), '[\t\n\x0B\f\r\x1C-\x1F ]+')) AS token FROM compact_archive)
WHERE token <> ''
GROUP BY token
