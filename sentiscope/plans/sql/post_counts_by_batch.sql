-- Rows per batch time in each archive layout.
SELECT layout, strptime(regexp_extract(batch_dir, '^Tweets\.(.*)\.csv$', 1), '%Y-%m-%d_%H_%M_%S') AS batch_time,
       count(*) AS post_count
FROM (SELECT 'compact' AS layout, batch_dir FROM compact_archive
      UNION ALL SELECT 'wide' AS layout, batch_dir FROM wide_archive)
GROUP BY ALL
