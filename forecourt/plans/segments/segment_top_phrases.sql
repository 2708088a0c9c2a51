WITH counts AS (
    SELECT *, count(*) AS n FROM (SELECT city, year, band, unnest(phrases) AS phrase FROM segment_cars) GROUP BY ALL
)
SELECT city, year, band, coalesce(list(phrase ORDER BY n DESC, phrase) FILTER (n > 0), [])[:3] AS top_phrases,
       coalesce(list(n ORDER BY n DESC) FILTER (n > 0), [])[:3] AS top_counts
FROM (SELECT DISTINCT city, year, band FROM segment_cars) LEFT JOIN counts USING (city, year, band)
GROUP BY ALL
