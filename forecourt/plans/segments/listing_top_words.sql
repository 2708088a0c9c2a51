WITH sightings AS (SELECT DISTINCT listing_id, scraped_at, runs FROM tidy_listings),
counts AS (
    SELECT listing_id, scraped_at, word, count(*) AS n FROM (SELECT *, unnest(runs) AS word FROM sightings)
    WHERE word NOT IN (FROM long_stop_list) GROUP BY ALL
)
SELECT listing_id, scraped_at, coalesce(sum(n), 0)::INT AS word_count, count(word)::INT AS distinct_words,
       coalesce(list(word ORDER BY n DESC, word) FILTER (n > 0), [])[:3] AS top_words
FROM sightings LEFT JOIN counts USING (listing_id, scraped_at) GROUP BY ALL
