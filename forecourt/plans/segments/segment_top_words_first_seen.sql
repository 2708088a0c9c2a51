WITH counts AS (
    SELECT city, year, band, word, count(*) AS n, min((listing_id, scraped_at, position)) AS first_seen
    FROM (SELECT *, unnest(runs) AS word, generate_subscripts(runs, 1) AS position FROM segment_cars)
    WHERE word NOT IN (FROM long_stop_list) GROUP BY ALL
)
SELECT city, year, band, coalesce(list(word ORDER BY n DESC, first_seen) FILTER (n > 0), [])[:3] AS top_words,
       coalesce(list(n ORDER BY n DESC) FILTER (n > 0), [])[:3] AS top_counts
FROM (SELECT DISTINCT city, year, band FROM segment_cars) LEFT JOIN counts USING (city, year, band)
GROUP BY ALL
