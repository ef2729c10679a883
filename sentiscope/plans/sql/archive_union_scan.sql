-- Both archive layouts as one typed table.
SELECT 'compact' AS layout,
       strptime(regexp_extract(batch_dir, '^Tweets\.(.*)\.csv$', 1), '%Y-%m-%d_%H_%M_%S') AS batch_time,
       regexp_extract(batch_dir, '^Tweets\.(.*)\.csv$', 1) AS batch_key,
       CAST(NULL AS VARCHAR) AS tag, coalesce(text, '') AS text, score, CAST(NULL AS DATE) AS ingest_date
FROM compact_archive
UNION ALL
SELECT 'wide', strptime(regexp_extract(batch_dir, '^Tweets\.(.*)\.csv$', 1), '%Y-%m-%d_%H_%M_%S'),
       regexp_extract(batch_dir, '^Tweets\.(.*)\.csv$', 1), tag, coalesce(text, ''), score,
       CASE WHEN regexp_full_match(ingest_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(ingest_date, '%Y-%m-%d')::DATE END
FROM wide_archive
