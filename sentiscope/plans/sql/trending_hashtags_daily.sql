-- Per day, the 10 hashtags used by most posts.
WITH s AS (SELECT DISTINCT id, CAST(timezone('UTC', created_at) AS DATE) AS day, coalesce(CASE WHEN retweeted_status IS NOT NULL THEN coalesce(retweeted_status.extended_tweet.full_text, retweeted_status.text) ELSE coalesce(extended_tweet.full_text, text) END, '') AS text FROM statuses),
h AS (SELECT DISTINCT id, day, lower(unnest(regexp_extract_all(text, '#[A-Za-z0-9_]+'))) AS hashtag FROM s),
c AS (SELECT day, hashtag, count(*) AS posts FROM h GROUP BY ALL),
r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY posts DESC, hashtag ASC) AS INTEGER) AS rank, hashtag, posts FROM c)
SELECT * FROM r WHERE rank <= 10
