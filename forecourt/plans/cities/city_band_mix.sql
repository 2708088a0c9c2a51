SELECT city, year, count(*) FILTER (band = 'bassa') AS bassa_cars, count(*) FILTER (band = 'media') AS media_cars,
       count(*) FILTER (band = 'alta') AS alta_cars, avg(daysonmarket) FILTER (band = 'bassa') AS bassa_days,
       avg(daysonmarket) FILTER (band = 'media') AS media_days, avg(daysonmarket) FILTER (band = 'alta') AS alta_days,
       CASE WHEN bassa_cars >= greatest(media_cars, alta_cars) THEN 'bassa'
            WHEN media_cars >= alta_cars THEN 'media' ELSE 'alta' END AS main_band,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share_of_year
FROM segment_cars GROUP BY city, year
