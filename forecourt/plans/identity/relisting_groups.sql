WITH RECURSIVE links AS (
    SELECT unnest([listing_id, relisted_from]) AS here, unnest([relisted_from, listing_id]) AS there
    FROM latest_listings WHERE relisted_from IN (SELECT listing_id FROM listings)
),
reached AS (
    SELECT listing_id, listing_id AS origin FROM latest_listings
    UNION
    SELECT there, origin FROM reached JOIN links ON listing_id = here WHERE origin < there
)
SELECT listing_id, car_id, count(*) OVER car AS listing_count,
       (sum(greatest(daysonmarket, 0)) OVER car)::BIGINT AS total_days
FROM latest_listings JOIN (SELECT listing_id, min(origin) AS car_id FROM reached GROUP BY ALL) USING (listing_id)
WINDOW car AS (PARTITION BY car_id)
