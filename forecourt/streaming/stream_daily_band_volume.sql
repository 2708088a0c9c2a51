SELECT make_timestamp(epoch_us(updated_at))::DATE AS day, band, count(*) FILTER (op = 'add') AS add_count,
       count(*) FILTER (op = 'change') AS change_count, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS avg_price
FROM tidy_updates
WHERE op IN ('add', 'change') AND price IS NOT NULL AND epoch_us(received_at) - epoch_us(updated_at) <= 48 * 3600000000
GROUP BY ALL
