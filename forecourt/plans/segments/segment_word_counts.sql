SELECT city, year, band, word, count(*) AS occurrences, count(DISTINCT car) AS num_cars
FROM (SELECT city, year, band, car, unnest(runs) AS word FROM (SELECT *, row_number() OVER () AS car FROM segment_cars))
WHERE word NOT IN (FROM long_stop_list) GROUP BY ALL
