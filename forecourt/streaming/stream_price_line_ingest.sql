SELECT file_id, line_no, trimmed[1] AS make_name, trimmed[2] AS model_name, decimals[3] AS price, ints[4] AS year
FROM typed_rows WHERE input = 'price' AND reading = 'split' AND decimals[3] IS NOT NULL AND ints[4] IS NOT NULL
