WITH crawl AS (SELECT make_timestamp(epoch_us(min(scraped_at)))::DATE FROM listings),
offers AS (
    SELECT city, daysonmarket, make_timestamp(epoch_us(scraped_at))::DATE AS seen
    FROM latest_listings WHERE city IS NOT NULL AND daysonmarket >= 0
)
SELECT city, seen - days_before::INT AS day, count(*) AS cars_on_offer,
       count(*) FILTER (days_before = daysonmarket) AS new_cars, avg(daysonmarket - days_before) AS avg_age_days
FROM (SELECT *, unnest(generate_series(0, least(daysonmarket, seen - (FROM crawl)))) AS days_before FROM offers)
GROUP BY ALL
