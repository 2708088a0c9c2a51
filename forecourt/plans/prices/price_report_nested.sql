WITH cars AS (
    SELECT nullif(fields[1], '') AS make_name, nullif(fields[2], '') AS model_name,
           decimals[3] AS price, ints[4] AS year
    FROM data_records WHERE input = 'price'
),
models AS (
    SELECT make_name, model_name, count(*) AS car_count, count(price) AS priced, min(price) AS min_price,
           max(price) AS max_price, sum((price::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT) AS units,
           list_sort(list_distinct(list(year))) AS years_present
    FROM cars GROUP BY ALL
)
SELECT make_name,
       list(struct_pack(model_name, car_count, min_price, max_price,
                        avg_price := sign(units)
                                     * ((2 * abs(units) + priced * 10000000) // (2 * priced * 10000000)) / 100,
                        years_present)
            ORDER BY model_name NULLS FIRST) AS models
FROM models GROUP BY ALL
