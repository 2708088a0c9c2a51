SELECT file_id, count(*) FILTER (NOT is_header) AS raw_rows, count(*) FILTER (parsed) AS parsed_rows,
       count(DISTINCT (trimmed[1], ints[2], decimals[3] > 50000, decimals[3] >= 20000)) FILTER (parsed) AS group_count
FROM (SELECT *, NOT is_header AND len(fields) >= 6
                AND ints[2] IS NOT NULL AND decimals[3] IS NOT NULL AND ints[5] IS NOT NULL AS parsed
      FROM typed_rows WHERE input = 'segment' AND reading = 'line')
GROUP BY ROLLUP (file_id)
