WITH counts AS (
    SELECT city, year, band, word, count(*) AS n, min((listing_id, scraped_at, position)) AS first_seen
    FROM (SELECT *, unnest(runs) AS word, generate_subscripts(runs, 1) AS position FROM segment_cars)
    WHERE word NOT IN (FROM long_stop_list) GROUP BY ALL
)
SELECT city, year, band, list(word ORDER BY n DESC, word)[:3] AS code_point_words,
       list(word ORDER BY n DESC, first_seen)[:3] AS first_seen_words
FROM counts GROUP BY city, year, band
HAVING code_point_words <> first_seen_words
