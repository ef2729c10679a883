-- Posts per topic in one-hour windows sliding every ten minutes.
WITH posts AS (
  SELECT DISTINCT id AS post_id, "user".id AS author_id, created_at, received_at, regexp_replace(replace(coalesce(CASE WHEN retweeted_status IS NOT NULL THEN coalesce(retweeted_status.extended_tweet.full_text, retweeted_status.text) ELSE coalesce(extended_tweet.full_text, text) END, ''), chr(10), ' '), '[^\x00-\x7F]', '', 'g') AS text
  FROM statuses
),
t AS (
  SELECT DISTINCT regexp_replace(trim(topic, ' '), '[^\x00-\x7F]', '', 'g') AS topic FROM topics
  WHERE regexp_replace(trim(topic, ' '), '[^\x00-\x7F]', '', 'g') <> ''
),
m AS (SELECT p.created_at, p.received_at, t.topic, unnest(range(0, 6)) AS k FROM posts p JOIN t ON contains(p.text, t.topic)),
w AS (SELECT topic, received_at, epoch_us(created_at) - epoch_us(created_at) % 600000000 - k * 600000000 AS ws FROM m)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 3600000000) AS window_end, topic, count(*) AS posts
FROM w WHERE epoch_us(received_at) <= ws + 7200000000 GROUP BY ALL
