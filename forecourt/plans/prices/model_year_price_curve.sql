SELECT *, lag(year) OVER by_year AS previous_year,
       (avg_price - lag(avg_price) OVER by_year) / (year::BIGINT - lag(year) OVER by_year) AS change_per_year,
       if(arg_max(avg_price, year) OVER model > 0, avg_price / arg_max(avg_price, year) OVER model, NULL)
           AS share_of_newest
FROM (SELECT make_name, model_name, year, count(*) AS car_count, avg(price) AS avg_price FROM price_cars GROUP BY ALL)
WINDOW model AS (PARTITION BY make_name, model_name), by_year AS (PARTITION BY make_name, model_name ORDER BY year)
