SELECT file_id, listing_id.as_long AS listing_id, make_name.name AS make_name, model_name.name AS model_name,
       city.name AS city, year.as_int AS year, price.as_decimal AS price, daysonmarket.as_int AS daysonmarket,
       description.value AS description,
       CASE WHEN price.as_decimal > 50000 THEN 'alta' WHEN price.as_decimal >= 20000 THEN 'media'
            WHEN price.as_decimal < 20000 THEN 'bassa' END AS band,
       [name FOR name IN [
           if(daysonmarket.value IS NOT NULL AND daysonmarket.as_int IS NULL, 'daysonmarket', NULL),
           if(listing_id.value IS NOT NULL AND listing_id.as_long IS NULL, 'listing_id', NULL),
           if(price.value IS NOT NULL AND price.as_decimal IS NULL, 'price', NULL),
           if(year.value IS NOT NULL AND year.as_int IS NULL, 'year', NULL)
       ] IF name IS NOT NULL] AS bad_columns
FROM extract_records
