SELECT missing_columns, count(*) AS record_count,
       NOT regexp_matches(missing_columns, 'make_name|model_name|price|year') AS in_price_input,
       missing_columns IN ('', 'make_name') AS in_segment_input
FROM (SELECT concat_ws(',', if(city.value IS NULL, 'city', NULL), if(daysonmarket.value IS NULL, 'daysonmarket', NULL),
                       if(description.value IS NULL, 'description', NULL),
                       if(make_name.value IS NULL, 'make_name', NULL),
                       if(model_name.value IS NULL, 'model_name', NULL), if(price.value IS NULL, 'price', NULL),
                       if(year.value IS NULL, 'year', NULL)) AS missing_columns
      FROM extract_records)
GROUP BY missing_columns
