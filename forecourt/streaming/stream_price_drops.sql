SELECT update_id, listing_id, updated_at, lag(price) OVER history AS old_price, price AS new_price,
       lag(band) OVER history AS old_band, band AS new_band
FROM tidy_updates WHERE op <> 'remove' AND price > 0
WINDOW history AS (PARTITION BY listing_id ORDER BY updated_at, update_id)
QUALIFY new_price < old_price
