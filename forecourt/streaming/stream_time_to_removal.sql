SELECT a.update_id, a.listing_id, a.updated_at AS added_at, min(r.updated_at) AS removed_at,
       min(epoch_us(r.updated_at) - epoch_us(a.updated_at)) / 86400000000 AS days_to_removal
FROM tidy_updates AS a LEFT JOIN tidy_updates AS r
  ON a.listing_id = r.listing_id AND r.op = 'remove'
 AND epoch_us(r.updated_at) - epoch_us(a.updated_at) BETWEEN 0 AND 90 * 86400000000
WHERE a.op = 'add' GROUP BY ALL
