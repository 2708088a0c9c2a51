WITH declared AS (
    SELECT file_id, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS column_name
    FROM csv_rows WHERE input = 'extract' AND reading = 'record' AND line_no = 1
)
SELECT file_id, position, column_name,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN count(as_int) = count(value) THEN 'int'
            WHEN count(as_long) = count(value) THEN 'bigint'
            WHEN bool_and(regexp_full_match(lower(name),
                                            '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)'))
                THEN 'double'
            WHEN bool_and(lower(name) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(value) AS value_count
FROM declared LEFT JOIN extract_cells USING (file_id, position, column_name)
GROUP BY ALL
