SELECT trimmed[1] AS make_name, trimmed[2] AS model_name,
       count(*) FILTER (reading = 'split') AS split_count, count(*) FILTER (reading = 'line') AS csv_count,
       avg(decimals[3]) FILTER (reading = 'split') AS split_avg_price,
       avg(decimals[3]) FILTER (reading = 'line') AS csv_avg_price,
       CASE WHEN split_count = 0 THEN 'only_csv' WHEN csv_count = 0 THEN 'only_split'
            WHEN split_count = csv_count THEN 'same_count' ELSE 'other_count' END AS status
FROM typed_rows WHERE input = 'price' AND reading <> 'record' AND decimals[3] IS NOT NULL AND ints[4] IS NOT NULL
GROUP BY 1, 2
