WITH cars AS (
    SELECT nullif(fields[1], '') AS city, ints[2] AS year, nullif(fields[4], '') AS model_name,
           CASE WHEN decimals[3] > 50000 THEN 'alta' WHEN decimals[3] >= 20000 THEN 'media' ELSE 'bassa' END AS band,
           ints[5] AS daysonmarket, fields[6] AS description
    FROM data_records WHERE input = 'segment'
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
SELECT city, year, band AS fascia, num_models AS num_modelli, num_cars AS num_auto,
       round(100 * days / known) / 100 AS avg_daysonmarket,
       coalesce(array_to_string(top_words, ','), '') AS top3_str
FROM segments
