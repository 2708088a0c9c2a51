WITH known AS (
    SELECT * REPLACE (lower(trim(make_name, (FROM white_space))) AS make_name,
                      lower(trim(model_name, (FROM white_space))) AS model_name)
    FROM model_catalog
),
listed AS (SELECT make_name, model_name, year, count(*) AS car_count FROM tidy_listings GROUP BY ALL)
SELECT l.*,
       CASE WHEN l.make_name IS NULL OR l.model_name IS NULL OR l.year IS NULL THEN 'incomplete'
            WHEN lower(l.make_name) NOT IN (SELECT make_name FROM known) THEN 'unknown_make'
            WHEN [lower(l.make_name), lower(l.model_name)] NOT IN (SELECT [make_name, model_name] FROM known)
                THEN 'unknown_model'
            WHEN catalog_id IS NULL THEN 'unknown_year' ELSE 'ok' END AS status,
       catalog_id, body_type
FROM listed AS l LEFT JOIN known AS k
  ON lower(l.make_name) = k.make_name AND lower(l.model_name) = k.model_name
 AND l.year BETWEEN first_year AND coalesce(last_year, 2147483647)
QUALIFY row_number() OVER (PARTITION BY l.make_name, l.model_name, l.year ORDER BY first_year DESC, catalog_id DESC) = 1
