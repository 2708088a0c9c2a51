WITH offers AS (
    SELECT date_trunc('week', make_timestamp(epoch_us(updated_at)))::TIMESTAMP - to_days(unnest([0, 7])) AS monday,
           band, description
    FROM tidy_updates WHERE op = 'add' AND price IS NOT NULL
),
counts AS (
    SELECT monday, band, word, count(*) AS n
    FROM (SELECT *, unnest(regexp_extract_all(lower(description), '[\pL\pN_]{4,}')) AS word FROM offers)
    WHERE word NOT IN (FROM long_stop_list) GROUP BY ALL
)
SELECT to_timestamp(epoch(monday)) AS window_start, band, num_cars,
       coalesce(list(word ORDER BY n DESC, word) FILTER (n > 0), [])[:3] AS top_words
FROM (SELECT monday, band, count(*) AS num_cars FROM offers GROUP BY ALL) LEFT JOIN counts USING (monday, band)
GROUP BY ALL
