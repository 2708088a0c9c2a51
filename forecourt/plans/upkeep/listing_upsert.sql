SELECT * EXCLUDE (removed) FROM listing_versions
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY as_of DESC, update_id DESC NULLS LAST) = 1 AND NOT removed
