WITH market AS (
    SELECT make_name, model_name, count(DISTINCT city) AS num_cities,
           sum(daysonmarket) AS days, count(daysonmarket) AS known
    FROM price_cars GROUP BY ALL
),
words AS (
    SELECT make_name, model_name, list(word ORDER BY n DESC, word)[:3] AS top_words
    FROM (SELECT make_name, model_name, word, count(*) AS n FROM (SELECT *, unnest(runs) AS word FROM price_cars)
          WHERE word NOT IN (FROM long_stop_list) GROUP BY ALL)
    GROUP BY ALL
)
SELECT model_prices.*, num_cities, round(100 * days / known) / 100 AS avg_daysonmarket,
       coalesce(top_words, []) AS top_words
FROM model_prices JOIN market USING (make_name, model_name) LEFT JOIN words USING (make_name, model_name)
