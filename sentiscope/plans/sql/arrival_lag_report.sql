-- Lateness of deliveries per hour of posting.
WITH s AS (SELECT date_trunc('hour', timezone('UTC', created_at)) AS hour, (epoch_us(received_at) - epoch_us(created_at)) / 1e6 AS lag FROM statuses)
SELECT hour, count(*) AS deliveries, count(*) FILTER (WHERE lag > 600) AS late, max(lag) AS max_lag_seconds, avg(lag) AS mean_lag_seconds
FROM s GROUP BY hour
