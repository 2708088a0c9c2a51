SELECT city, year, band,
       (row_number() OVER (PARTITION BY city, year, band ORDER BY round(score, 9) DESC, word))::INT AS rank,
       word, occurrences, segment_count, score
FROM (SELECT *, count(*) OVER (PARTITION BY word) AS segment_count,
             occurrences * ln((SELECT count(DISTINCT (city, year, band)) FROM segment_cars) / segment_count) AS score
      FROM segment_words)
QUALIFY rank <= 3
