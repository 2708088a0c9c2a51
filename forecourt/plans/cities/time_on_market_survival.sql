WITH offers AS (
    SELECT city, band, updated_at,
           (SELECT min(r.updated_at) FROM listing_updates AS r
            WHERE r.listing_id = a.listing_id AND r.op = 'remove'
              AND (r.updated_at, r.update_id) > (a.updated_at, a.update_id)) AS removed_at,
           (SELECT max(updated_at) FROM listing_updates) AS feed_end
    FROM (FROM tidy_updates WHERE op = 'add'
          QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY updated_at, update_id) = 1) AS a
    WHERE city IS NOT NULL AND price IS NOT NULL
),
steps AS (
    SELECT city, band, days, sum(count(*)) OVER (PARTITION BY city, band ORDER BY days DESC)::BIGINT AS at_risk,
           count(removed_at) AS removed_count, count(*) - count(removed_at) AS open_count
    FROM (SELECT *, ((epoch_us(coalesce(removed_at, feed_end)) - epoch_us(updated_at)) // 86400000000)::INT AS days
          FROM offers)
    GROUP BY city, band, days
)
SELECT *, product(1 - removed_count / at_risk) OVER (PARTITION BY city, band ORDER BY days) AS share_remaining
FROM steps
