-- Polarity counts of wide-archive rows per tracked topic that some row mentions.
WITH topics_clean AS (
  SELECT DISTINCT regexp_replace(trim(topic, ' '), '[^\x00-\x7F]', '', 'g') AS topic FROM topics
), t AS (SELECT topic FROM topics_clean WHERE topic <> '')
SELECT t.topic, count(*) FILTER (WHERE score > 0) AS positive, count(*) FILTER (WHERE score < 0) AS negative,
       count(*) FILTER (WHERE score = 0) AS neutral
FROM wide_archive w JOIN t ON contains(coalesce(w.text, ''), t.topic)
WHERE w.score IS NOT NULL
GROUP BY t.topic
