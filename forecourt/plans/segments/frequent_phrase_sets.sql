WITH RECURSIVE held AS MATERIALIZED (
    FROM (SELECT car, unnest(list_distinct(phrases)) AS phrase
          FROM (SELECT row_number() OVER () AS car, phrases FROM tidy_listings))
    QUALIFY 50 * count(*) OVER (PARTITION BY phrase) >= (SELECT count(*) FROM listings)
),
held_sets AS (
    SELECT car, [phrase] AS phrases FROM held
    UNION ALL
    FROM (SELECT car, phrases || [phrase] AS phrases FROM held_sets JOIN held USING (car) WHERE phrase > phrases[-1])
    QUALIFY 50 * count(*) OVER (PARTITION BY phrases) >= (SELECT count(*) FROM listings)
)
SELECT phrases, len(phrases)::INT AS set_size, count(*) AS car_count,
       count(*) / (SELECT count(*) FROM listings) AS support
FROM held_sets WHERE len(phrases) > 1 GROUP BY phrases
