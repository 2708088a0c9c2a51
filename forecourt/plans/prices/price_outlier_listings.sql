WITH offers AS (SELECT DISTINCT listing_id, scraped_at, make_name, model_name, year, price FROM price_cars),
peers AS (
    SELECT make_name, model_name, year, quantile_cont(price, 0.25) AS q1_price, quantile_cont(price, 0.75) AS q3_price
    FROM offers GROUP BY ALL HAVING count(*) >= 8
)
SELECT offers.*, q1_price, q3_price,
       CASE WHEN price < q1_price - 1.5 * (q3_price - q1_price) THEN 'low'
            WHEN price > q3_price + 1.5 * (q3_price - q1_price) THEN 'high' END AS side
FROM offers JOIN peers USING (make_name, model_name, year) WHERE side IS NOT NULL
