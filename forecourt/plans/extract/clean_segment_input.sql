FROM (SELECT city.value AS city, year.value AS year, price.value AS price, daysonmarket.value AS daysonmarket,
             description.value AS description, model_name.value AS model_name
      FROM extract_records)
WHERE COLUMNS(*) IS NOT NULL
