WITH cars AS (
    FROM (SELECT make_name.name AS make_name, model_name.name AS model_name, year.as_int AS year,
                 price.as_decimal AS price
          FROM extract_records)
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT make_name, model_name, car_count, min_price, max_price,
       sign(units) * ((2 * abs(units) + car_count * 10000000) // (2 * car_count * 10000000)) / 100 AS avg_price,
       years_present
FROM (SELECT make_name, model_name, count(*) AS car_count, min(price) AS min_price, max(price) AS max_price,
             sum((price::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT) AS units,
             list_sort(list(DISTINCT year)) AS years_present
      FROM cars GROUP BY ALL)
