-- Every compact-archive row with its three-way polarity and two-way flag.
SELECT batch_dir, score, text,
       CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' WHEN score = 0 THEN 'neutral' END AS polarity,
       score > 0 AS is_positive
FROM compact_archive
