WITH cars AS (
    SELECT trimmed[1] AS city, trimmed[2] AS year, trimmed[4] AS model_name,
           CASE WHEN decimals[3] > 50000 THEN 'Alta' WHEN decimals[3] >= 20000 THEN 'Media' ELSE 'Bassa' END AS band,
           coalesce(ints[5], 0) AS daysonmarket, fields[6] AS description
    FROM typed_rows
    WHERE input = 'segment' AND reading = 'record' AND decimals[3] IS NOT NULL
      AND (trimmed[5] = '' OR ints[5] IS NOT NULL)
),
totals AS (
    SELECT city, year, band, count(DISTINCT model_name) AS num_models, count(*) AS num_cars,
           sum(daysonmarket) AS days, count(daysonmarket) AS known
    FROM cars GROUP BY ALL
),
words AS (
    SELECT city, year, band, word, count(*) AS occurrences
    FROM (SELECT *, unnest(regexp_extract_all(lower(description), '[\pL\pN_]{4,}')) AS word FROM cars)
    WHERE word NOT IN (FROM short_stop_list)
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
SELECT city, year, band,
       concat_ws(',', city, year, band, num_models, num_cars,
                 round_even(100 * days / known, 0)::BIGINT / 100,
                 array_to_string((top_words || ['n/a', 'n/a', 'n/a'])[:3], ',')) AS line
FROM segments
