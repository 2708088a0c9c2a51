WITH texts AS (
    SELECT city, year, band, description,
           row_number() OVER (PARTITION BY city, year, band ORDER BY listing_id, scraped_at) - 1 AS place
    FROM segment_cars WHERE description IS NOT NULL
)
SELECT city, year, band, coalesce(place // 1000, 0)::INT AS piece, count(place)::INT AS description_count,
       coalesce(string_agg(description, ' ' ORDER BY place), '') AS all_descriptions
FROM (SELECT DISTINCT city, year, band FROM segment_cars) LEFT JOIN texts USING (city, year, band)
GROUP BY ALL
