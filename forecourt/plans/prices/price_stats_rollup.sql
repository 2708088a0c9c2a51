SELECT ['year', 'model', 'make', 'total'][1 + bit_count(grouping(make_name, model_name, year))] AS level,
       make_name, model_name, year, count(*) AS car_count, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS avg_price, count(DISTINCT year) AS num_years
FROM price_cars GROUP BY ROLLUP (make_name, model_name, year) HAVING count(*) > 0
