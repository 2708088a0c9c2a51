WITH RECURSIVE names AS (
    SELECT make_name, model_name, lower(model_name) AS form, count(*) AS car_count
    FROM tidy_listings WHERE make_name IS NOT NULL AND model_name IS NOT NULL GROUP BY ALL
),
forms AS (
    SELECT DISTINCT make_name, form, regexp_replace(form, '[^0-9]', '', 'g') AS digits
    FROM names WHERE length(form) >= 5
),
-- DuckDB's levenshtein counts bytes, so one edit is spelled out in code points.
links AS (
    SELECT make_name, unnest([a.form, b.form]) AS form, unnest([b.form, a.form]) AS other
    FROM forms AS a JOIN forms AS b USING (make_name, digits)
    WHERE length(a.form) - length(b.form) IN (0, 1)
      AND list_bool_or([left(a.form, i) = left(b.form, i)
                        AND right(a.form, length(a.form) - i - 1) = right(b.form, length(a.form) - i - 1)
                        FOR i IN range(length(a.form))])
),
reached AS (
    SELECT make_name, form, form AS origin FROM names
    UNION
    SELECT make_name, other, origin FROM reached JOIN links USING (make_name, form)
)
SELECT make_name, model_name, car_count,
       first(model_name) OVER (PARTITION BY make_name, origin ORDER BY car_count DESC, model_name) AS main_name,
       count(*) OVER spellings AS group_names, (sum(car_count) OVER spellings)::BIGINT AS group_cars
FROM names JOIN (SELECT make_name, form, min(origin) AS origin FROM reached GROUP BY ALL) USING (make_name, form)
WINDOW spellings AS (PARTITION BY make_name, origin)
