SELECT make_name, model_name, side, price,
       count(*) OVER (PARTITION BY make_name, model_name, side, price) AS tied_rows, listing_id, year, city
FROM (SELECT *, unnest(['min', 'max']) AS side FROM price_cars)
QUALIFY row_number() OVER (PARTITION BY make_name, model_name, side
                           ORDER BY if(side = 'min', price, -price), listing_id, scraped_at) = 1
