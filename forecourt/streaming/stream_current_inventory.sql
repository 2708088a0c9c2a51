SELECT city, year, band, count(*) AS num_cars, avg(price) AS avg_price
FROM (FROM tidy_updates
      QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY updated_at DESC, update_id DESC) = 1)
WHERE op <> 'remove' AND city IS NOT NULL AND year IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
