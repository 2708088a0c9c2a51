WITH cars AS (
    SELECT *, CASE WHEN price > 50000 THEN 'alta' WHEN price >= 20000 THEN 'media' ELSE 'bassa' END AS band
    FROM (SELECT city.name AS city, year.as_int AS year, price.as_decimal AS price, model_name.name AS model_name,
                 daysonmarket.as_int AS daysonmarket, description.value AS description
          FROM extract_records)
    WHERE COLUMNS(*) IS NOT NULL
),
totals AS (
    SELECT city, year, band, count(DISTINCT model_name) AS num_models, count(*) AS num_cars,
           sum(daysonmarket) AS days, count(daysonmarket) AS known
    FROM cars GROUP BY ALL
),
words AS (
    SELECT city, year, band, word, count(*) AS occurrences
    FROM (SELECT *, unnest(regexp_extract_all(lower(description), '[\pL\pN_]{4,}')) AS word FROM cars)
    WHERE word NOT IN (FROM long_stop_list)
    GROUP BY ALL
),
segments AS (
    SELECT totals.*,
           coalesce((list(word ORDER BY occurrences DESC, word) FILTER (word IS NOT NULL))[:3], []) AS top_words
    FROM totals LEFT JOIN words
      ON totals.city IS NOT DISTINCT FROM words.city AND totals.year IS NOT DISTINCT FROM words.year
     AND totals.band = words.band
    GROUP BY ALL
)
SELECT city, year, band, num_models, num_cars,
       round(100 * days / known) / 100 AS avg_daysonmarket, top_words
FROM segments
