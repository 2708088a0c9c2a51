WITH states AS (
    FROM (SELECT *, unnest(if(update_id IS NULL, [true, false], [false])) AS is_old FROM listing_versions)
    QUALIFY row_number() OVER (PARTITION BY is_old, listing_id ORDER BY as_of DESC, update_id DESC NULLS LAST) = 1
),
figures AS (
    SELECT trim(city, (FROM white_space)) AS city, year,
           CASE WHEN price > 50000 THEN 'alta' WHEN price >= 20000 THEN 'media' ELSE 'bassa' END AS band,
           count(*) FILTER (is_old) AS old_cars, count(*) FILTER (NOT is_old) AS new_cars,
           count(DISTINCT trim(model_name, (FROM white_space))) FILTER (is_old) AS old_models,
           count(DISTINCT trim(model_name, (FROM white_space))) FILTER (NOT is_old) AS new_models,
           coalesce(sum(daysonmarket) FILTER (is_old), 0)::BIGINT AS old_days_sum,
           coalesce(sum(daysonmarket) FILTER (NOT is_old), 0)::BIGINT AS new_days_sum
    FROM states
    WHERE NOT removed AND city IS NOT NULL AND model_name IS NOT NULL AND year IS NOT NULL AND isfinite(price)
    GROUP BY 1, 2, 3
)
SELECT city, year, band,
       CASE WHEN old_cars = 0 THEN 'insert' WHEN new_cars = 0 THEN 'delete' ELSE 'update' END AS action,
       * EXCLUDE (city, year, band)
FROM figures WHERE old_cars <> new_cars OR old_models <> new_models OR old_days_sum <> new_days_sum
