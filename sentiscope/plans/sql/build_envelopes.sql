-- English statuses as envelope lines.
SELECT DISTINCT id AS post_id, 'tw' || chr(9) || regexp_replace(regexp_replace(coalesce(CASE WHEN retweeted_status IS NOT NULL THEN coalesce(retweeted_status.extended_tweet.full_text, retweeted_status.text) ELSE coalesce(extended_tweet.full_text, text) END, ''), '[\n\r\t]', ' ', 'g'), '[^\x00-\x7F]', '', 'g')
       || chr(9) || strftime(timezone('UTC', received_at), '%Y-%m-%d') AS value
FROM statuses WHERE lang = 'en'
