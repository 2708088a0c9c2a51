WITH counts AS (
    SELECT city, year, band, word, count(*) AS n, word NOT IN (FROM long_stop_list) AS standard
    FROM (SELECT city, year, band, unnest(runs) AS word FROM segment_cars)
    WHERE word NOT IN (FROM short_stop_list) GROUP BY city, year, band, word
)
SELECT city, year, band, list(word ORDER BY n DESC, word)[:3] AS short_list_words,
       coalesce(list(word ORDER BY n DESC, word) FILTER (standard), [])[:3] AS long_list_words,
       coalesce(list(word ORDER BY n DESC, word) FILTER (standard AND regexp_full_match(word, '[a-z]+')), [])[:3]
           AS ascii_words
FROM counts GROUP BY city, year, band
HAVING short_list_words <> long_list_words OR long_list_words <> ascii_words
