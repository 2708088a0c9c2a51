SELECT source, file_id, report,
       CASE WHEN len(missing_columns) > 0 THEN 'missing' WHEN len(misplaced_columns) > 0 THEN 'reordered' ELSE 'ok'
       END AS status,
       missing_columns, misplaced_columns, line_count
FROM (SELECT *,
             [name FOR name IN needed IF NOT list_contains(header, name)] AS missing_columns,
             [name FOR name, place IN needed IF list_contains(header, name) AND header[place] IS DISTINCT FROM name]
                 AS misplaced_columns
      FROM (SELECT input || '_lines' AS source, file_id, count(*) AS line_count,
                   coalesce(arg_min(fields, line_no) FILTER (trim(text, (FROM white_space)) <> ''), []) AS header
            FROM csv_rows WHERE reading = 'line' GROUP BY input, file_id),
           (VALUES ('price', ['make_name', 'model_name', 'price', 'year']),
                   ('segment', ['city', 'year', 'price', 'model_name', 'daysonmarket', 'description'])
           ) AS needs(report, needed))
