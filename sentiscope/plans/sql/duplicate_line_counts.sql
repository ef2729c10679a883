-- Identical raw lines per two-second arrival batch.
SELECT make_timestamp((epoch_us(arrived_at) - epoch_us(arrived_at) % 2000000) + 2000000) AS batch_time, value, count(*) AS total
FROM feed_lines GROUP BY ALL
