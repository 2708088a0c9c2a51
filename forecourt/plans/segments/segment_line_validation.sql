SELECT file_id, line_no,
       CASE WHEN len(fields) < 6 THEN 'too_few_fields' WHEN ints[2] IS NULL THEN 'bad_year'
            WHEN decimals[3] IS NULL THEN 'bad_price' WHEN ints[5] IS NULL THEN 'bad_days' ELSE 'ok' END AS status,
       if(status = 'ok', trimmed[1], NULL) AS city, if(status = 'ok', ints[2], NULL) AS year,
       if(status = 'ok', decimals[3], NULL) AS price, if(status = 'ok', trimmed[4], NULL) AS model_name,
       if(status = 'ok', ints[5], NULL) AS daysonmarket, if(status = 'ok', trim(trimmed[6], '"'), NULL) AS description
FROM typed_rows WHERE input = 'segment' AND reading = 'line' AND NOT is_header
