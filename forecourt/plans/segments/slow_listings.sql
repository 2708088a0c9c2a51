SELECT listing_id, city, year, band, daysonmarket, count(*) OVER segment AS segment_cars,
       avg(daysonmarket) OVER segment AS segment_avg_days
FROM latest_listings WHERE city IS NOT NULL AND year IS NOT NULL AND price IS NOT NULL AND daysonmarket >= 0
WINDOW segment AS (PARTITION BY city, year, band)
QUALIFY daysonmarket * segment_cars > 2 * sum(daysonmarket) OVER segment
