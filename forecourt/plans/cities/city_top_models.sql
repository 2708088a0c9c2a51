SELECT city, band,
       (row_number() OVER (PARTITION BY city, band ORDER BY car_count DESC, make_name, model_name))::INT AS rank,
       make_name, model_name, car_count, car_count / sum(car_count) OVER (PARTITION BY city, band) AS local_share,
       sum(car_count) OVER (PARTITION BY band, make_name, model_name) / sum(car_count) OVER (PARTITION BY band)
           AS market_share
FROM (SELECT city, band, make_name, model_name, count(*) AS car_count FROM tidy_listings
      WHERE city IS NOT NULL AND make_name IS NOT NULL AND model_name IS NOT NULL AND price IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 3
