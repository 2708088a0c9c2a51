WITH declared AS (
    SELECT DISTINCT unnest(fields) AS column_name
    FROM csv_rows WHERE input = 'extract' AND reading = 'record' AND line_no = 1
),
cells AS (SELECT *, count(value) OVER (PARTITION BY column_name, value) AS copies FROM extract_cells)
SELECT column_name, count(line_no) AS record_count, count(line_no) - count(value) AS missing_count,
       count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length,
       first(value ORDER BY copies DESC, value) AS top_value, coalesce(max(copies), 0) AS top_count
FROM declared LEFT JOIN cells USING (column_name)
GROUP BY ALL
