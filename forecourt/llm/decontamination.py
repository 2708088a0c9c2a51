"""Finding and removing benchmark text in training documents.

The hashes of the benchmark's normalised n-grams are broadcast as a set. Tasks hash every window of their documents,
look it up, and verify each hit against the benchmark's own words. That takes one scan and no shuffle. A benchmark
too large for one broadcast is split into shards; each gets a scan, and their hits are joined to the documents once.
"""

from __future__ import annotations

from functools import partial, reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    octet_length,
    regexp_count,
)

from forecourt.limits import BROADCAST_BYTES
from forecourt.llm.arrays import explode_indices, window_hashes
from forecourt.llm.frames import (
    ROW_KEY,
    checkpoint,
    derive_columns,
    get_field_names,
    pack_row,
    row_key,
)
from forecourt.llm.texts import (
    SPANS_TYPE,
    Spans,
    TextBatch,
    WordBatch,
    to_list_array,
    valid_window_mask,
)
from forecourt.operators.ordered import OrderedGroups

_CONTAMINATION_SCHEMA = f"n_words bigint, n_hit bigint, hit_spans {SPANS_TYPE}, item_ids array<string>, clean_text string"
_HIT_COLUMN_TYPES = {"hit_spans": SPANS_TYPE, "item_ids": "array<string>"}

# The most that an index takes for each word, besides its text.
_INDEX_BYTES_PER_WORD = 72
_FILTER_SLOTS_PER_NGRAM = 16


def mark_contamination(
    documents: DataFrame, benchmark: DataFrame, n: int = 10
) -> DataFrame:
    """Mark the words of each document that lie in an n-gram of ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z in lower case. An item of fewer
    than ``n`` words is one n-gram. Adds, replacing columns of these names: ``n_words``, ``n_hit``, the ``hit_spans``
    of word positions, the distinct ``item_ids`` sorted as strings, and ``clean_text``, the text with those spans
    cut out. Null and wordless texts match nothing on either side. An item without an id marks words but is not
    listed. Repeated items count once; repeated documents each keep their row.
    """
    if n < 1:
        raise ValueError("An n-gram needs at least one word")
    context = documents.sparkSession.sparkContext
    *earlier_shards, last_shard = _shard_benchmark(benchmark)
    rows = documents.select(
        pack_row(documents, get_field_names(_CONTAMINATION_SCHEMA)),
        *row_key("doc_id", "text"),
        *_null_hit_columns(),
    )
    if earlier_shards:
        hits = reduce(
            DataFrame.union,
            (_checkpoint_shard_hits(rows, shard, n) for shard in earlier_shards),
        )
        gathered = hits.groupBy(*ROW_KEY).agg(
            *(flatten(collect_list(name)).alias(name) for name in _HIT_COLUMN_TYPES)
        )
        rows = rows.drop(*_HIT_COLUMN_TYPES).join(
            gathered.hint("merge"), ROW_KEY, "left"
        )
    index = context.broadcast(_build_index(last_shard.toArrow(), n))
    rows = rows.select(
        "row",
        derive_columns(
            partial(_scan, index), _CONTAMINATION_SCHEMA, "row.text", *_HIT_COLUMN_TYPES
        ),
    )
    return rows.withColumn("clean_text", coalesce("clean_text", "row.text")).select(
        "row.*", *get_field_names(_CONTAMINATION_SCHEMA)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, n: int = 10
) -> DataFrame:
    """The documents without any hit, unchanged."""
    return (
        _mark_packed_documents(documents, benchmark, n)
        .where("n_hit = 0")
        .select("whole.*")
    )


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, n: int = 10
) -> DataFrame:
    """All documents, with the hit spans cut out of their texts."""
    cleaned = col("whole").withField("text", col("clean_text"))
    return (
        _mark_packed_documents(documents, benchmark, n)
        .withColumn("whole", cleaned)
        .select("whole.*")
    )


def _mark_packed_documents(
    documents: DataFrame, benchmark: DataFrame, n: int
) -> DataFrame:
    return mark_contamination(
        documents.select(pack_row(documents).alias("whole"), "doc_id", "text"),
        benchmark,
        n,
    )


def _null_hit_columns() -> list[Column]:
    return [
        lit(None).cast(data_type).alias(name)
        for name, data_type in _HIT_COLUMN_TYPES.items()
    ]


def _checkpoint_shard_hits(rows: DataFrame, shard: DataFrame, n: int) -> DataFrame:
    """The hits of one shard by row key. Its index is freed before the next is built."""
    index = rows.sparkSession.sparkContext.broadcast(_build_index(shard.toArrow(), n))
    try:
        found = rows.select(
            *ROW_KEY,
            derive_columns(
                partial(_scan, index),
                _CONTAMINATION_SCHEMA,
                "row.text",
                *_HIT_COLUMN_TYPES,
            ),
        )
        return checkpoint(
            found.where("n_hit > 0").select(*ROW_KEY, *_HIT_COLUMN_TYPES).distinct()
        ).frame
    finally:
        index.destroy()


def _shard_benchmark(benchmark: DataFrame) -> list[DataFrame]:
    """At least one table of items. The index of each exceeds the broadcast limit by at most that of one item."""
    words = regexp_count("text", lit(r"[A-Za-z0-9\P{ASCII}]+")).cast("bigint")
    size = _INDEX_BYTES_PER_WORD * (words + 1) + octet_length(
        concat_ws("", "item_id", "text")
    )
    limit = max(BROADCAST_BYTES.of(benchmark.sparkSession), 1)
    items = checkpoint(
        benchmark.selectExpr("CAST(item_id AS string)", "text").dropna(subset="text"),
        bytes=F.sum(size),
    )
    if (items.figures["bytes"] or 0) <= limit:
        return [items.frame]
    in_order = OrderedGroups.of(
        items.frame.distinct().withColumn("all", lit(0)), ["all"], ["item_id", "text"]
    )
    placed = in_order.with_total(size, "total", "before").rows()
    sharded = checkpoint(
        placed.selectExpr("item_id", "text", f"before div {limit} AS shard")
    ).frame
    return [
        sharded.where(col("shard") == shard)
        for (shard,) in sharded.select("shard").distinct().collect()
    ]


def _extract_normalised_words(texts: TextBatch) -> WordBatch:
    lowered = texts.lowered()
    return lowered.words(
        (lowered.data - ord("a") < 26)
        | (lowered.data - ord("0") < 10)
        | (lowered.data >= 0x80)
    )


def _build_index(items: pa.Table, n: int) -> SimpleNamespace:
    """The items' words, and for each n-gram length a sorted set of hashes behind a table of their leading bits."""
    words = _extract_normalised_words(TextBatch.of(items["text"].combine_chunks()))
    hashes = words.hashes()
    word_counts = np.diff(words.offsets)
    lengths, sets = np.minimum(word_counts, n), {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        owners, places = explode_indices(
            np.where(lengths == length, word_counts - length + 1, 0)
        )
        firsts = words.offsets[owners] + places
        ngrams = window_hashes(hashes, length)[firsts]
        order = np.argsort(ngrams)
        bits = (_FILTER_SLOTS_PER_NGRAM * len(ngrams)).bit_length()
        leading = np.zeros(1 << bits, bool)
        leading[ngrams >> 64 - bits] = True

        # Equal n-grams become one entry, which lists the items that hold them.
        entries = (
            words.phrases(firsts[order], np.full(len(order), length))
            .dictionary_encode()
            .indices.to_numpy()
        )
        shown = order[np.unique(entries, return_index=True)[1]]
        entry, holders = np.unique(np.stack([entries, owners[order]]), axis=1)
        sets[length] = SimpleNamespace(
            shift=64 - bits,
            leading=leading,
            hashes=ngrams[shown],
            firsts=firsts[shown],
            holders=to_list_array(holders, np.bincount(entry)),
        )
    return SimpleNamespace(
        sets=sets,
        spellings=words.spellings(),
        item_ids=items["item_id"].combine_chunks(),
    )


def _scan(
    shard: Broadcast, texts: TextBatch, earlier_spans: pa.Array, earlier_items: pa.Array
) -> dict:
    index = shard.value
    words = _extract_normalised_words(texts)
    hashes = words.hashes()
    spans = [Spans.of(earlier_spans)]
    named = [_explode_items(np.arange(len(texts)), earlier_items)]
    for length, ngrams in index.sets.items():
        positions, entries = _find_verified_hits(
            words, window_hashes(hashes, length), length, ngrams, index.spellings
        )
        spans.append(Spans.at(positions, length, words.offsets))
        rows, entries = np.divmod(
            np.unique(spans[-1].rows * len(ngrams.hashes) + entries), len(ngrams.hashes)
        )
        held = _explode_items(rows, ngrams.holders.take(entries))
        named.append(held.set_column(1, "item", index.item_ids.take(held["item"])))

    hit = Spans(
        *map(np.concatenate, zip(*(vars(part).values() for part in spans)))
    ).merged()
    items = (
        pa.concat_tables(named)
        .drop_null()
        .group_by(["row", "item"], use_threads=False)
        .aggregate([])
    )
    items = items.sort_by([("row", "ascending"), ("item", "ascending")])
    hit_counts = hit.totals(len(texts))
    first_words = words.offsets[hit.rows]
    starts = words.starts[first_words + hit.starts]
    stops = words.stops[first_words + hit.stops - 1]
    cut = texts.without(Spans.at(starts, stops - starts, texts.offsets))
    return {
        "n_words": np.diff(words.offsets),
        "n_hit": hit_counts,
        "hit_spans": hit.column(len(texts)),
        "item_ids": to_list_array(
            items["item"].combine_chunks(),
            np.bincount(items["row"], minlength=len(texts)),
        ),
        # Unchanged texts need not travel back.
        "clean_text": pc.if_else(hit_counts > 0, cut, None),
    }


def _find_verified_hits(
    words: WordBatch,
    windows: np.ndarray,
    length: int,
    ngrams: SimpleNamespace,
    spellings: pa.Array,
) -> tuple[np.ndarray, np.ndarray]:
    """The positions of the windows that are in the set, and their entries in it."""
    maybe = ngrams.leading[(windows >> ngrams.shift).view(np.int64)]
    candidates = np.flatnonzero(maybe & valid_window_mask(words.offsets, length))
    first, end = (
        np.searchsorted(ngrams.hashes, windows[candidates], side)
        for side in ("left", "right")
    )
    found, places = explode_indices(end - first)
    positions, entries = candidates[found], first[found] + places
    if len(positions):
        own = words.spellings()
        for place in range(length):
            same = pc.equal(
                own.take(positions + place),
                spellings.take(ngrams.firsts[entries] + place),
            )
            positions, entries = (
                part[same.to_numpy(zero_copy_only=False)]
                for part in (positions, entries)
            )
    return positions, entries


def _explode_items(rows: np.ndarray, lists: pa.Array) -> pa.Table:
    return pa.table(
        {
            "row": np.repeat(rows, lists.value_lengths().fill_null(0)),
            "item": lists.flatten(),
        }
    )
