SELECT make_name, model_name, min(year) AS first_year, max(year) AS last_year, count(*) AS car_count,
       min(price) AS min_price, max(price) AS max_price
FROM (SELECT *, year - dense_rank() OVER (PARTITION BY make_name, model_name ORDER BY year) AS run FROM price_cars)
GROUP BY make_name, model_name, run
