WITH dated AS (SELECT *, date_trunc('month', make_timestamp(epoch_us(as_of)))::DATE AS since FROM listing_versions),
states AS (
    FROM (SELECT DISTINCT since AS month FROM dated) JOIN dated ON since <= month
    QUALIFY row_number() OVER (PARTITION BY month, listing_id ORDER BY as_of DESC, update_id DESC NULLS LAST) = 1
)
SELECT month, trim(make_name, (FROM white_space)) AS make_name, trim(model_name, (FROM white_space)) AS model_name,
       count(*) AS car_count, min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
FROM states
WHERE NOT removed AND make_name IS NOT NULL AND model_name IS NOT NULL AND year IS NOT NULL AND isfinite(price)
GROUP BY 1, 2, 3
