WITH given AS (
    SELECT DISTINCT listing_id, scraped_at, nullif(make_name, '') AS make_name, nullif(model_name, '') AS model_name,
           nullif(city, '') AS city, year, price, daysonmarket, dealer_id
    FROM tidy_listings
),
guessed AS (
    FROM given
    LEFT JOIN (SELECT model_name, first(make_name ORDER BY cars DESC, make_name) AS usual_make
               FROM (SELECT model_name, make_name, count(make_name) AS cars FROM given GROUP BY ALL)
               GROUP BY ALL) USING (model_name)
    LEFT JOIN (SELECT dealer_id, first(city ORDER BY cars DESC, city) AS usual_city
               FROM (SELECT dealer_id, city, count(city) AS cars FROM given GROUP BY ALL)
               GROUP BY ALL) USING (dealer_id)
    LEFT JOIN (SELECT make_name, model_name, quantile_disc(year, 0.5) AS usual_year,
                      quantile_disc(price, 0.5) AS model_price
               FROM given GROUP BY ALL) USING (make_name, model_name)
    LEFT JOIN (SELECT make_name, model_name, year, quantile_disc(price, 0.5) AS year_price
               FROM given GROUP BY ALL) USING (make_name, model_name, year)
    LEFT JOIN (SELECT city, quantile_disc(daysonmarket, 0.5) AS usual_days FROM given GROUP BY ALL) USING (city)
)
SELECT listing_id, scraped_at, coalesce(make_name, usual_make) AS make_name, model_name,
       coalesce(city, usual_city) AS city, coalesce(year, usual_year) AS year,
       coalesce(price, year_price, model_price) AS price, coalesce(daysonmarket, usual_days) AS daysonmarket,
       [name FOR name IN [if(city IS NULL AND usual_city IS NOT NULL, 'city', NULL),
                          if(daysonmarket IS NULL AND usual_days IS NOT NULL, 'daysonmarket', NULL),
                          if(make_name IS NULL AND usual_make IS NOT NULL, 'make_name', NULL),
                          if(price IS NULL AND model_price IS NOT NULL, 'price', NULL),
                          if(year IS NULL AND usual_year IS NOT NULL, 'year', NULL)]
        IF name IS NOT NULL] AS filled_columns
FROM guessed
