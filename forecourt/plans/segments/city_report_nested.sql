SELECT city, sum(num_cars)::BIGINT AS total_cars,
       list(struct_pack(year, band, num_models, num_cars, avg_daysonmarket, top_words) ORDER BY year, band) AS segments
FROM segment_summaries GROUP BY city
