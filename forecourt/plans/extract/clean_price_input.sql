FROM (SELECT model_name.value AS model_name, make_name.value AS make_name, year.value AS year, price.value AS price
      FROM extract_records)
WHERE COLUMNS(*) IS NOT NULL
