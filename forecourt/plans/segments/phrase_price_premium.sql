SELECT phrase, count(*) AS car_count, count(DISTINCT (make_name, model_name)) AS num_models,
       avg(ratio) AS avg_price_ratio
FROM (SELECT *, unnest(list_distinct(phrases)) AS phrase
      FROM (SELECT *, price / avg(price) OVER (PARTITION BY make_name, model_name, year) AS ratio
            FROM price_cars WHERE price > 0))
GROUP BY phrase HAVING count(*) >= 20
