SELECT city, year, band, cars AS num_cars, known AS num_with_days,
       round(100 * days / known) / 100 AS avg_known,
       coalesce(round(100 * days / cars) / 100, 0) AS avg_zero_filled,
       round_even(100 * days / known, 0)::BIGINT / 100 AS avg_known_even,
       coalesce(round_even(100 * days / cars, 0)::BIGINT / 100, 0) AS avg_zero_filled_even
FROM (SELECT city, year, band, count(*) AS cars, count(daysonmarket) AS known, sum(daysonmarket) AS days
      FROM segment_cars GROUP BY ALL)
