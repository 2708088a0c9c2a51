WITH ranges AS (
    SELECT *, count(*) OVER (PARTITION BY city) AS size
    FROM (SELECT DISTINCT city, make_name, model_name FROM tidy_listings) WHERE COLUMNS(*) IS NOT NULL
)
SELECT city, (row_number() OVER (PARTITION BY city ORDER BY similarity DESC, other_city))::INT AS rank,
       other_city, shared_models, similarity
FROM (SELECT a.city, b.city AS other_city, count(*) AS shared_models,
             count(*) / (a.size + b.size - count(*)) AS similarity
      FROM ranges AS a JOIN ranges AS b USING (make_name, model_name)
      WHERE a.city <> b.city GROUP BY a.city, b.city, a.size, b.size)
QUALIFY rank <= 3
