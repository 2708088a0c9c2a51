SELECT make_name, model_name, count(*) AS car_count, quantile_cont(price, 0.25) AS q1_price,
       median(price) AS median_price, quantile_cont(price, 0.75) AS q3_price, mad(price) AS median_deviation
FROM price_cars GROUP BY ALL
