WITH cars AS (
    SELECT trimmed[1] AS make_name, trimmed[2] AS model_name, trimmed[4] AS year,
           decimals[3]::VARCHAR::DECIMAL(28, 9) AS price
    FROM typed_rows WHERE input = 'price' AND reading = 'split' AND decimals[3] IS NOT NULL AND len(fields) >= 4
),
models AS (
    SELECT make_name, model_name, count(*) AS car_count, min(price) AS lowest, max(price) AS highest,
           sum((price * 1000000000)::HUGEINT) AS units, count(*) * 10000000 AS per_cent,
           string_agg(DISTINCT year, ',' ORDER BY year) AS years
    FROM cars GROUP BY ALL
)
SELECT make_name, model_name,
       concat_ws(chr(9), make_name, model_name, car_count,
                 regexp_replace(lowest::VARCHAR, '(\.[0-9]+?)0*$', '\1'),
                 regexp_replace(highest::VARCHAR, '(\.[0-9]+?)0*$', '\1'),
                 printf('%.2f', sign(units) * ((2 * abs(units) + per_cent - 1 + abs(units) // per_cent % 2)
                                               // (2 * per_cent)) / 100),
                 years) AS line
FROM models
