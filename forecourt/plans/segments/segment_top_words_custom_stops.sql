WITH counts AS (
    SELECT city, year, band, word, count(*) AS n,
           word IN (SELECT lower(trim(word, (FROM white_space))) FROM stop_words WHERE word IS NOT NULL) AS stopped
    FROM (SELECT city, year, band, unnest(runs) AS word FROM segment_cars) GROUP BY city, year, band, word
)
SELECT city, year, band, coalesce(sum(n) FILTER (NOT stopped), 0)::BIGINT AS kept_count,
       coalesce(sum(n) FILTER (stopped), 0)::BIGINT AS removed_count,
       coalesce(list(word ORDER BY n DESC, word) FILTER (NOT stopped), [])[:3] AS top_words
FROM (SELECT DISTINCT city, year, band FROM segment_cars) LEFT JOIN counts USING (city, year, band)
GROUP BY ALL
