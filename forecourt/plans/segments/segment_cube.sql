SELECT city, year, band, num_models, num_cars,
       round(100 * days / known) / 100 AS avg_daysonmarket
FROM (SELECT city, year, band, count(DISTINCT model_name) AS num_models, count(*) AS num_cars,
             sum(daysonmarket) AS days, count(daysonmarket) AS known
      FROM segment_cars GROUP BY CUBE (city, year, band) HAVING count(*) > 0)
