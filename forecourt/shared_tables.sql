-- Table expressions that the statements share. DuckDB evaluates only those that a statement uses.
WITH
white_space AS (
    SELECT list_aggregate([chr(c::INT) FOR c IN range(9, 14) || [32, 133, 160, 5760] || range(8192, 8203)
                                               || [8232, 8233, 8239, 8287, 12288]], 'string_agg', '')
),
short_stop_list AS (SELECT unnest(['with', 'that', 'this', 'your', 'from', 'have'])),
long_stop_list AS (SELECT unnest(['with', 'that', 'this', 'your', 'from', 'have', 'will', 'more', 'high'])),

-- Listings with trimmed names, finite prices only, the band, and the runs and phrases of the description.
tidy_listings AS (
    SELECT * REPLACE (trim(make_name, (FROM white_space)) AS make_name,
                      trim(model_name, (FROM white_space)) AS model_name,
                      trim(city, (FROM white_space)) AS city,
                      if(isfinite(price), price, NULL) AS price),
           CASE WHEN NOT isfinite(price) THEN NULL
                WHEN price > 50000 THEN 'alta' WHEN price >= 20000 THEN 'media' WHEN price < 20000 THEN 'bassa'
           END AS band,
           regexp_extract_all(lower(coalesce(description, '')), '[\pL\pN_]{4,}') AS runs,
           regexp_extract_all(lower(coalesce(description, '')),
                              '[^,\s\v\x85\pZ](?:[^,]*[^,\s\v\x85\pZ])?') AS phrases
    FROM listings
),
price_cars AS (
    FROM tidy_listings
    WHERE make_name IS NOT NULL AND model_name IS NOT NULL AND year IS NOT NULL AND price IS NOT NULL
),
segment_cars AS (
    FROM tidy_listings
    WHERE city IS NOT NULL AND model_name IS NOT NULL AND year IS NOT NULL AND price IS NOT NULL
),
latest_listings AS (
    FROM tidy_listings QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC) = 1
),

-- The two reports over the listings. Mean prices are rounded in integer arithmetic, from billionths.
model_prices AS (
    SELECT make_name, model_name, car_count, min_price, max_price,
           sign(units) * ((2 * abs(units) + car_count * 10000000) // (2 * car_count * 10000000)) / 100 AS avg_price,
           years_present
    FROM (SELECT make_name, model_name, count(*) AS car_count, min(price) AS min_price, max(price) AS max_price,
                 sum((price::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT) AS units,
                 list_sort(list(DISTINCT year)) AS years_present
          FROM price_cars GROUP BY ALL)
),
segment_words AS (
    SELECT city, year, band, word, count(*) AS occurrences
    FROM (SELECT city, year, band, unnest(runs) AS word FROM segment_cars)
    WHERE word NOT IN (FROM long_stop_list)
    GROUP BY ALL
),
segment_summaries AS (
    SELECT city, year, band, num_models, num_cars,
           round(100 * days / known) / 100 AS avg_daysonmarket,
           coalesce(top_words, []) AS top_words
    FROM (SELECT city, year, band, count(DISTINCT model_name) AS num_models, count(*) AS num_cars,
                 sum(daysonmarket) AS days, count(daysonmarket) AS known
          FROM segment_cars GROUP BY ALL)
    LEFT JOIN (SELECT city, year, band, list(word ORDER BY occurrences DESC, word)[:3] AS top_words
               FROM segment_words GROUP BY ALL) USING (city, year, band)
),

-- The feed without redeliveries, and all versions of all listings.
tidy_updates AS (
    SELECT DISTINCT * REPLACE (trim(city, (FROM white_space)) AS city, if(isfinite(price), price, NULL) AS price),
           CASE WHEN NOT isfinite(price) THEN NULL
                WHEN price > 50000 THEN 'alta' WHEN price >= 20000 THEN 'media' WHEN price < 20000 THEN 'bassa'
           END AS band
    FROM listing_updates
),
listing_versions AS (
    SELECT listing_id, make_name, model_name, city, year, price, daysonmarket, description,
           scraped_at AS as_of, NULL::BIGINT AS update_id, false AS removed
    FROM listings
    UNION ALL
    SELECT listing_id, make_name, model_name, city, year, price, daysonmarket, description,
           updated_at, update_id, op = 'remove'
    FROM listing_updates
),

-- The line tables as CSV. A record starts on a line with an even number of quotes before it.
file_lines AS (
    SELECT 'extract' AS input, * FROM extract_lines
    UNION ALL SELECT 'price', * FROM price_lines
    UNION ALL SELECT 'segment', * FROM segment_lines
),
csv_texts AS (
    SELECT input, 'record' AS reading, file_id, min(line_no) AS line_no,
           string_agg(line, chr(10) ORDER BY line_no) AS text
    FROM (SELECT *,
                 count(*) FILTER (quotes_before % 2 = 0) OVER (PARTITION BY input, file_id ORDER BY line_no) AS record
          FROM (SELECT *, sum(quotes) OVER (PARTITION BY input, file_id ORDER BY line_no) - quotes AS quotes_before
                FROM (SELECT *, length(line) - length(replace(line, '"', '')) AS quotes FROM file_lines)))
    GROUP BY input, file_id, record
    UNION ALL
    SELECT input, unnest(['line', 'split']), file_id, line_no, line FROM file_lines
),
-- Each record, each line decoded alone and each line split at its commas, with fields in several forms.
csv_rows AS (
    SELECT *,
           if(reading = 'split', string_split(text, ','),
              [if(f LIKE '"%', replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"')
                               || regexp_replace(f, '^"(?:[^"]|"")*"?', ''), f)
               FOR f IN regexp_extract_all(',' || text, ',((?:"(?:[^"]|"")*)?[^,]*)', 1)]) AS fields
    FROM csv_texts
),
typed_rows AS (
    SELECT *,
           [if(regexp_full_match(f, '[+-]?[0-9]+'), try_cast(f AS BIGINT), NULL) FOR f IN trimmed] AS longs,
           [if(regexp_full_match(f, '[+-]?[0-9]+'), try_cast(f AS INT), NULL) FOR f IN trimmed] AS ints,
           [if(regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(try_cast(f AS DOUBLE)), try_cast(f AS DOUBLE), NULL) FOR f IN trimmed] AS decimals,
           first(fields) OVER (PARTITION BY input, reading, file_id ORDER BY line_no) AS header,
           text = first(text) OVER (PARTITION BY input, reading, file_id ORDER BY line_no) AS is_header,
           len(trimmed) = 1 AND trimmed[1] = '' AS is_blank
    FROM (SELECT *, [regexp_replace(f, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') FOR f IN fields] AS trimmed
          FROM csv_rows)
),
data_records AS (FROM typed_rows WHERE reading = 'record' AND NOT is_blank AND fields[:len(header)] <> header),
-- One row per extract record and header position; missing values are null.
extract_cells AS (
    SELECT file_id, line_no, position::INT AS position, header[position] AS column_name,
           if(fields[position] IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None'),
              NULL, fields[position]) AS value,
           if(value IS NULL, NULL, trimmed[position]) AS name,
           ints[position] AS as_int, longs[position] AS as_long, decimals[position] AS as_decimal
    FROM (SELECT *, generate_subscripts(header, 1) AS position FROM data_records WHERE input = 'extract')
),
extract_records AS (
    SELECT file_id, line_no,
           first(cell) FILTER (column_name = 'listing_id') AS listing_id,
           first(cell) FILTER (column_name = 'make_name') AS make_name,
           first(cell) FILTER (column_name = 'model_name') AS model_name,
           first(cell) FILTER (column_name = 'city') AS city,
           first(cell) FILTER (column_name = 'year') AS year,
           first(cell) FILTER (column_name = 'price') AS price,
           first(cell) FILTER (column_name = 'daysonmarket') AS daysonmarket,
           first(cell) FILTER (column_name = 'description') AS description
    FROM extract_cells AS cell GROUP BY ALL
)
