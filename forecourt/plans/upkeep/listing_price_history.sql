WITH prices AS (
    SELECT listing_id, as_of, if(NOT removed AND isfinite(price), price, NULL) AS price FROM listing_versions
    QUALIFY row_number() OVER (PARTITION BY listing_id, as_of ORDER BY update_id DESC NULLS LAST) = 1
),
changes AS (FROM prices QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY listing_id ORDER BY as_of))
SELECT listing_id, as_of AS valid_from, lead(as_of) OVER (PARTITION BY listing_id ORDER BY as_of) AS valid_to, price,
       CASE WHEN price > 50000 THEN 'alta' WHEN price >= 20000 THEN 'media' ELSE 'bassa' END AS band
FROM changes QUALIFY price IS NOT NULL
