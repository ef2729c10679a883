-- Daily polarity counts, sum and mean of wide-archive rows containing 'Night Market'.
SELECT CAST(strptime(regexp_extract(batch_dir, '^Tweets\.(.*)\.csv$', 1), '%Y-%m-%d_%H_%M_%S') AS DATE) AS day,
       count(*) FILTER (WHERE score > 0) AS positive, count(*) FILTER (WHERE score < 0) AS negative,
       count(*) FILTER (WHERE score = 0) AS neutral, sum(score) AS score_sum, avg(score) AS score_mean
FROM wide_archive
WHERE score IS NOT NULL AND contains(coalesce(text, ''), 'Night Market')
GROUP BY 1
