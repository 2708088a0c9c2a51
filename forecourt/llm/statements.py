"""Independent DuckDB SQL reference implementations of the exact corpus reports.

The statements read the views ``documents`` and ``benchmark``. They materialise every window, so they are only
suitable for small corpora. The tests compare them with the corresponding functions in ``queries``.
"""

from __future__ import annotations

# One row per symbol of each text, flagged as ``removed`` if it is covered by a window that occurs more than once.
_REPEATED_SYMBOLS_CTE = """
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS number, doc_id, {symbols} AS symbols FROM documents),
placed AS (SELECT number, unnest(symbols) AS symbol, generate_subscripts(symbols, 1) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = {length} THEN sha256(string_agg(symbol, ' ') OVER ahead) END AS digest
    FROM placed
    WINDOW ahead AS (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND {length} - 1 FOLLOWING)
),
counted AS (SELECT number, place, symbol, count(digest) OVER (PARTITION BY digest) > 1 AS repeats FROM windows),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY number ORDER BY place ROWS {length} - 1 PRECEDING) AS removed
    FROM counted
)
"""

REPEATED_WORDS_SQL = (
    _REPEATED_SYMBOLS_CTE.format(
        symbols=r"regexp_extract_all(text, '[^\x20\x09-\x0D]+')", length=35
    )
    + """
SELECT doc_id, count(symbol) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(symbol, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (number)
GROUP BY number, doc_id
"""
)

REPEATED_BYTES_SQL = (
    _REPEATED_SYMBOLS_CTE.format(
        symbols="regexp_extract_all(hex(encode(text)), '..')", length=200
    )
    + """
SELECT doc_id, count(symbol) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND NOT follows_removed) AS n_spans,
    sha256(unhex(coalesce(string_agg(symbol, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN (
    SELECT *, lag(removed, 1, false) OVER (PARTITION BY number ORDER BY place) AS follows_removed FROM judged
) USING (number)
GROUP BY number, doc_id
"""
)

_NORMALISED_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
) AS words"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS number, doc_id, {_NORMALISED_WORDS_SQL} FROM documents),
items AS (SELECT CAST(item_id AS varchar) AS item, {_NORMALISED_WORDS_SQL}, least(len(words), 10) AS size FROM benchmark),
ngrams AS (
    SELECT DISTINCT item, size, array_to_string(words[place:place + size - 1], ' ') AS ngram
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM items WHERE size > 0)
),
placed AS (SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
onward AS (
    SELECT *, list(word) OVER (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM placed
),
windows AS (
    SELECT number, place, array_to_string(ahead[:size], ' ') AS ngram
    FROM (SELECT *, unnest(range(1, len(ahead) + 1)) AS size FROM onward)
    WHERE size IN (SELECT size FROM ngrams)
),
hits AS (SELECT number, item, unnest(range(place, place + size)) AS hit FROM windows JOIN ngrams USING (ngram))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT number, doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (number)
GROUP BY number, doc_id, n_words
"""
