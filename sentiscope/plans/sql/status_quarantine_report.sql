-- Deliveries to set aside, by reason.
WITH s AS (SELECT id, CASE WHEN retweeted_status IS NOT NULL THEN coalesce(retweeted_status.extended_tweet.full_text, retweeted_status.text) ELSE coalesce(extended_tweet.full_text, text) END IS NULL AS no_text, lang IS NULL AS no_lang,
                  (epoch_us(received_at) - epoch_us(created_at)) / 1e6 > 600 AS late FROM statuses)
SELECT 'no_text' AS reason, count(*) FILTER (WHERE no_text) AS rows FROM s
UNION ALL SELECT 'no_lang', count(*) FILTER (WHERE no_lang) FROM s
UNION ALL SELECT 'duplicate', count(*) - count(DISTINCT id) FROM s
UNION ALL SELECT 'late', count(*) FILTER (WHERE late) FROM s
