SELECT listing_id, scraped_at, price, count(*) OVER peers AS peer_count, rank() OVER by_price AS price_rank,
       percent_rank() OVER by_price AS cheaper_share, avg(price) OVER peers AS peer_avg_price
FROM (SELECT DISTINCT listing_id, scraped_at, make_name, model_name, year, price FROM price_cars)
WINDOW peers AS (PARTITION BY make_name, model_name, year),
       by_price AS (PARTITION BY make_name, model_name, year ORDER BY price)
