WITH offers AS (
    SELECT DISTINCT listing_id, scraped_at, make_name, model_name,
                    year::BIGINT AS year, floor(price) AS price, daysonmarket
    FROM price_cars
)
SELECT a.listing_id, a.scraped_at, count(b.listing_id) AS comparable_count, avg(b.daysonmarket) AS comparable_avg_days
FROM offers AS a LEFT JOIN offers AS b
  ON a.make_name = b.make_name AND a.model_name = b.model_name AND abs(a.year - b.year) <= 1
 AND abs(a.price - b.price) <= 1000 AND (a.listing_id <> b.listing_id OR a.scraped_at <> b.scraped_at)
GROUP BY ALL
