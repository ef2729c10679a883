-- Every archived post of both layouts that matches 'night market', ignoring case.
SELECT 'compact' AS layout, strptime(batch_dir, 'Tweets.%Y-%m-%d_%H_%M_%S.csv') AS batch_time, score, coalesce(text, '') AS text
FROM compact_archive WHERE regexp_matches(coalesce(text, ''), 'night market', 'i')
UNION ALL
SELECT 'wide', strptime(batch_dir, 'Tweets.%Y-%m-%d_%H_%M_%S.csv'), score, coalesce(text, '')
FROM wide_archive WHERE regexp_matches(coalesce(text, ''), 'night market', 'i')
