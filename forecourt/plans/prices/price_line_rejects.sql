SELECT file_id, line_no, text AS line,
       CASE WHEN is_header THEN 'header' WHEN is_blank THEN 'blank' WHEN len(fields) < 4 THEN 'too_few_fields'
            WHEN decimals[3] IS NULL THEN 'bad_price' WHEN ints[4] IS NULL THEN 'bad_year' END AS reason
FROM typed_rows WHERE input = 'price' AND reading = 'split' AND reason IS NOT NULL
