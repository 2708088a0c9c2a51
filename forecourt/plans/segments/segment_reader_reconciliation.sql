WITH cars AS (
    SELECT 'header' AS reader, nullif(fields[1], '') AS city, ints[2]::VARCHAR AS year, decimals[3] AS price
    FROM data_records WHERE input = 'segment'
    UNION ALL
    SELECT 'position', trimmed[1], trimmed[2], decimals[3]
    FROM typed_rows
    WHERE input = 'segment' AND reading = 'record' AND decimals[3] IS NOT NULL
      AND (trimmed[5] = '' OR ints[5] IS NOT NULL)
    UNION ALL
    SELECT 'line', trimmed[1], ints[2]::VARCHAR, decimals[3]
    FROM typed_rows
    WHERE input = 'segment' AND reading = 'line' AND len(fields) >= 6
      AND ints[2] IS NOT NULL AND decimals[3] IS NOT NULL AND ints[5] IS NOT NULL
)
SELECT city, year, CASE WHEN price > 50000 THEN 'alta' WHEN price >= 20000 THEN 'media' ELSE 'bassa' END AS band,
       count(*) FILTER (reader = 'header') AS header_cars,
       count(*) FILTER (reader = 'position') AS position_cars,
       count(*) FILTER (reader = 'line') AS line_cars
FROM cars GROUP BY ALL
HAVING header_cars <> position_cars OR position_cars <> line_cars
