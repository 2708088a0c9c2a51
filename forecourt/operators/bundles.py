"""Word counts packed into bundles, a compact format that is cheap to store, shuffle and merge.

A word count table repeats the group keys on every word's row. A bundle is a single row holding the keys, a few dozen
space-separated ``words`` and their ``counts``, sorted by descending count with ties broken by code point. Car count
rows pass through unchanged, with null ``words``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    posexplode_outer,
    split,
    substring_index,
    xxhash64,
)

from forecourt.operators.skew import SkewProfile
from forecourt.operators.tallies import TALLY_FIGURES
from forecourt.operators.terms import TOP_WORDS
from forecourt.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Roughly the length of a description, so tasks sized for description rows also suit bundle rows.
_WORDS_PER_BUNDLE = 64


def pack_bundles(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack a word count table into bundles without a shuffle. A group with many words spans multiple bundles."""
    base_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in counts_df.drop("word").dtypes
    )
    return counts_df.mapInArrow(
        partial(_bundle_counts, list(keys)),
        f"{base_schema}, words string, counts array<bigint>",
    )


def explode_bundles(bundles_df: DataFrame) -> DataFrame:
    """Explode bundles back into a word count table."""
    exploded_df = bundles_df.select(
        "*", posexplode_outer(split("words", " ")).alias("place", "word")
    )
    occurrences = coalesce(get("counts", "place"), "occurrences")
    return exploded_df.withColumn("occurrences", occurrences).drop(
        "words", "counts", "place"
    )


def merge_bundles(bundles_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge materialized bundles from disjoint sets of cars so that each word appears once per group.

    A non-skewed group is merged in a single task. Bundles with a hot key are exploded and shuffled by word.
    """
    to_explode_df = bundles_df.where("words IS NULL")
    packed_df = bundles_df.where("words IS NOT NULL").select(*keys, "words", "counts")
    skew = SkewProfile.measure(packed_df, keys)
    if skew.hot is not None:
        packed_df, hot_df = skew.parted(packed_df)
        to_explode_df = to_explode_df.unionByName(hot_df, allowMissingColumns=True)

    counts_df = explode_bundles(to_explode_df)
    sums = (
        F.sum(name).alias(name) for name in counts_df.columns if name in TALLY_FIGURES
    )
    by_word_df = pack_bundles(
        counts_df.groupBy(*counts_df.drop(*TALLY_FIGURES).columns).agg(*sums), keys
    )
    sorted_df = packed_df.repartition(skew.tasks, *keys).sortWithinPartitions(
        xxhash64(*keys), *keys
    )
    by_group_df = sorted_df.mapInArrow(
        partial(_merge_adjacent_bundles, list(keys)), packed_df.schema
    )
    return by_word_df.unionByName(by_group_df, allowMissingColumns=True)


def get_top_k_candidates(bundles_df: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """Return the car counts and each merged bundle's top ``k`` word counts, a superset of each group's top ``k``."""
    return explode_bundles(
        bundles_df.withColumn("words", substring_index("words", " ", k))
    )


def _bundle_counts(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cars = batch.filter(batch["word"].is_null())
        words = batch.filter(batch["word"].is_valid())
        bundles = _aggregate_into_bundles(
            words.select(keys),
            np.arange(len(words)),
            words["word"],
            words["occurrences"],
        )
        outputs = cars.drop_columns(["word"]), bundles
        column_types = {
            field.name: field.type for output in outputs for field in output.schema
        }
        for output in outputs:
            null_columns = {
                name: pa.nulls(len(output), dtype)
                for name, dtype in column_types.items()
            }
            yield pa.record_batch(
                null_columns | dict(zip(output.column_names, output.columns))
            )


def _merge_adjacent_bundles(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge bundles sorted by group. Each batch's last group is buffered, as it may continue in the next batch."""

    def merge_batch(bundles: pa.RecordBatch) -> pa.RecordBatch:
        words = pc.split_pattern(bundles["words"], " ")
        row_indices = np.repeat(
            np.arange(len(bundles)), words.value_lengths().to_numpy()
        )
        return _aggregate_into_bundles(
            bundles.select(keys),
            row_indices,
            words.flatten(),
            bundles["counts"].flatten(),
        )

    buffered = []
    for batch in filter(len, batches):
        (bundles,) = (
            pa.Table.from_batches([*buffered, batch]).combine_chunks().to_batches()
        )
        last_group_start = int(_factorise_rows(bundles.select(keys)).argmax())
        yield merge_batch(bundles[:last_group_start])
        buffered = [bundles[last_group_start:]]
    yield from map(merge_batch, buffered)


def _aggregate_into_bundles(
    keys: pa.RecordBatch, row_indices: np.ndarray, words: pa.Array, counts: pa.Array
) -> pa.RecordBatch:
    """Sum ``counts`` by group and word, then bundle them. ``row_indices`` maps each word to its row in ``keys``."""
    key_codes = _factorise_rows(keys)
    vocabulary = words.unique().sort()
    pair_codes = (
        key_codes[row_indices] * len(vocabulary)
        + pc.index_in(words, vocabulary).to_numpy()
    )
    pair_codes, inverse_indices = np.unique(pair_codes, return_inverse=True)
    sums = np.zeros(len(pair_codes), np.int64)
    np.add.at(sums, inverse_indices, counts.to_numpy())

    group_ids, word_ids = np.divmod(pair_codes, len(vocabulary))
    order = np.lexsort((-sums, group_ids))
    offsets = np.flatnonzero(
        (np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids))
        % _WORDS_PER_BUNDLE
        == 0
    )
    to_lists = partial(
        pa.ListArray.from_arrays, pa.array(np.r_[offsets, len(group_ids)], pa.int32())
    )
    _, first_rows = np.unique(key_codes, return_index=True)
    return (
        keys.take(first_rows[group_ids[offsets]])
        .append_column(
            "words",
            pc.binary_join(
                to_lists(vocabulary.take(word_ids[order])), pa.scalar(" ", words.type)
            ),
        )
        .append_column("counts", to_lists(sums[order]))
    )


def _factorise_rows(batch: pa.RecordBatch) -> np.ndarray:
    """Assign each distinct row an integer code, in order of first appearance."""

    def encode(values: pa.Array) -> np.ndarray:
        return (
            values.dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
            .astype(np.int64)
        )

    codes = np.zeros(len(batch), np.int64)
    for column in batch.columns:
        codes = encode(pa.array(codes * len(batch) + encode(column)))
    return codes
