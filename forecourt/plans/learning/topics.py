"""Topic modelling of listing descriptions, giving a richer summary of a segment than its top three words.

Uses latent Dirichlet allocation (LDA), fitted by expectation-maximisation. Words are hashed into a fixed number of
buckets (slots), so model size is independent of vocabulary size. Each pass scans all descriptions:
tasks pre-aggregate the expected counts per topic and slot, and only those partial sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    transform,
    when,
)

from forecourt.functions.text import STANDARD_TOKENIZER
from forecourt.operators.listings import SEGMENT_KEY, filter_segment_report_rows
from forecourt.operators.ranking import first_row_per_group
from forecourt.scratch import materialize
from forecourt.session import register_pickle_by_value
from forecourt.sources.tables import read_listing_texts

register_pickle_by_value(__name__)

# Dirichlet priors, expressed as pseudocounts added to the document-topic and topic-slot counts.
_TOPIC_PRIOR = 0.05
_SLOT_PRIOR = 1e-4
_INFERENCE_ITERATIONS = 5
# Run inference on blocks of about this many words so that the working arrays fit in the CPU cache.
_BLOCK_WORDS = 1 << 13


def compute_topic_mix(
    cars: DataFrame,
    topics: int = 8,
    words_per_topic: int = 8,
    slots: int = 1 << 17,
    passes: int = 12,
    seed: int = 42,
) -> DataFrame:
    """Return one row per segment and topic, with the topic's top words and mean ``share`` across descriptions.

    A segment's shares sum to one. ``described_cars`` counts its descriptions with at least one word; if there are
    none, the shares are uniform. Each hash slot is represented by its most frequent word.
    """

    def hash_to_slot(word: Column) -> Column:
        return pmod(F.hash(word), slots)

    tokenized = cars.select(
        *SEGMENT_KEY, STANDARD_TOKENIZER.words("description").alias("words")
    )
    packed_slots = arrow_udf(_pack_slots, "binary")(transform("words", hash_to_slot))
    documents = materialize(tokenized.withColumn("slots", packed_slots))

    topic_cols = _topic_columns(topics)
    topic_ddl = ", ".join(f"{name} double" for name in topic_cols)
    topic_slot_counts = np.random.default_rng(seed).gamma(100, size=(topics, slots))
    for _ in range(passes):
        count_partition = partial(
            _count_topic_words, _compute_word_probabilities(topic_slot_counts)
        )
        partial_counts = documents.select("slots").mapInArrow(
            count_partition, f"slot bigint, {topic_ddl}"
        )
        totals = (
            partial_counts.groupBy("slot")
            .agg(*(F.sum(name).alias(name) for name in topic_cols))
            .toArrow()
        )
        topic_slot_counts = np.zeros_like(topic_slot_counts)
        topic_slot_counts[:, totals["slot"].to_numpy()] = [
            totals[name].to_numpy() for name in topic_cols
        ]

    segments = documents.select(*SEGMENT_KEY, "slots")
    schema = f"{segments.drop('slots').schema.toDDL()}, described boolean, {topic_ddl}"
    topic_words = _top_topic_words(
        documents, hash_to_slot(col("word")), topic_slot_counts, words_per_topic
    )
    shares = [
        coalesce(avg(when(col("described"), col(name))), lit(1 / topics))
        for name in topic_cols
    ]
    return (
        segments.mapInArrow(
            partial(_add_topic_shares, _compute_word_probabilities(topic_slot_counts)),
            schema,
        )
        .groupBy(*SEGMENT_KEY)
        .agg(
            count_if("described").alias("described_cars"), array(shares).alias("shares")
        )
        .select(
            *SEGMENT_KEY, "described_cars", posexplode("shares").alias("topic", "share")
        )
        .select(
            *SEGMENT_KEY,
            "topic",
            get(topic_words, "topic").alias("topic_words"),
            "described_cars",
            "share",
        )
    )


def _top_topic_words(
    documents: DataFrame, slot: Column, topic_slot_counts: np.ndarray, top_n: int
) -> Column:
    """Return each topic's top words, favouring those that are frequent in it and rare in other topics."""
    relevance = topic_slot_counts**2 / (topic_slot_counts.sum(axis=0) + 1)
    top_slots = (-relevance).argsort(axis=1, kind="stable")[:, :top_n]
    words = documents.select(explode("words").alias("word")).withColumn("slot", slot)
    counts = (
        words.where(col("slot").isin(np.unique(top_slots).tolist()))
        .groupBy("slot", "word")
        .count()
    )
    word_by_slot = dict(
        first_row_per_group(counts, ["slot"], [desc("count"), "word"])
        .select("slot", "word")
        .collect()
    )
    top_words = [
        [word_by_slot[idx] for idx in topic if idx in word_by_slot]
        for topic in top_slots.tolist()
    ]
    return lit(top_words).cast("array<array<string>>")


def _topic_columns(topics: int) -> list[str]:
    return [f"topic_{topic}" for topic in range(topics)]


def _compute_word_probabilities(topic_slot_counts: np.ndarray) -> np.ndarray:
    """Return P(word | topic) with one row per slot, so a single lookup fetches a word's values for all topics."""
    word_probs = (topic_slot_counts + _SLOT_PRIOR) / (
        topic_slot_counts + _SLOT_PRIOR
    ).sum(axis=1, keepdims=True)
    return np.ascontiguousarray(word_probs.T, np.float32)


def _pack_slots(lists: pa.Array) -> pa.Array:
    """Serialize each list of slots to binary, so each pass can read it in bulk instead of element by element."""
    slots = lists.flatten().to_numpy()
    offsets = np.r_[0, np.cumsum(lists.value_lengths().to_numpy(), dtype=np.int64)]
    buffers = [None, pa.py_buffer(offsets * slots.itemsize), pa.py_buffer(slots)]
    return pa.Array.from_buffers(pa.large_binary(), len(lists), buffers).cast(
        pa.binary()
    )


def _unpack_slots(packed_slots: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize packed documents into a flat array of slots and an array of document lengths."""
    doc_bytes = packed_slots.to_numpy(zero_copy_only=False)
    slots = np.frombuffer(b"".join(doc_bytes), np.int32)
    return slots, np.fromiter(map(len, doc_bytes), np.intp) // slots.itemsize


def _infer_topic_assignments(
    chances: np.ndarray, slots: np.ndarray, doc_lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the slots, per-word topic responsibilities and document offsets for each block of whole documents.

    Empty documents are skipped.
    """
    doc_lengths = doc_lengths[doc_lengths > 0]
    offsets = np.r_[0, np.cumsum(doc_lengths)]
    block_starts = np.flatnonzero(np.diff(offsets[:-1] // _BLOCK_WORDS, prepend=-1))
    for start, end in pairwise([*block_starts, len(doc_lengths)]):
        block = slots[offsets[start] : offsets[end]].astype(np.intp)
        doc_offsets = offsets[start:end] - offsets[start]
        likelihoods = np.ascontiguousarray(chances.take(block, axis=0).T)
        counts = np.full((len(likelihoods), end - start), _TOPIC_PRIOR)
        resp = _compute_responsibilities(likelihoods, counts, doc_lengths[start:end])
        for _ in range(_INFERENCE_ITERATIONS - 1):
            resp = _compute_responsibilities(
                likelihoods, _topic_counts(resp, doc_offsets), doc_lengths[start:end]
            )
        yield block, resp, doc_offsets


def _compute_responsibilities(
    likelihoods: np.ndarray, counts: np.ndarray, doc_lengths: np.ndarray
) -> np.ndarray:
    # Rational approximation of the exp(digamma(x)) term in variational inference.
    resp = np.repeat(
        (counts**2 / (counts + 0.5)).astype(np.float32), doc_lengths, axis=1
    )
    resp *= likelihoods
    resp /= resp.sum(axis=0)
    return resp


def _topic_counts(resp: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(resp, firsts, axis=1).astype(np.float64) + _TOPIC_PRIOR


def _count_topic_words(
    chances: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slot_topic_counts = np.zeros(chances.shape)
    topics = chances.shape[1]
    for batch in batches:
        for slots, resp, _ in _infer_topic_assignments(
            chances, *_unpack_slots(batch["slots"])
        ):
            row_offsets = slots * topics
            for topic, weights in enumerate(resp):
                np.add.at(
                    slot_topic_counts.ravel()[topic:],
                    row_offsets,
                    weights.astype(np.float64),
                )
    nonzero_slots = np.flatnonzero(slot_topic_counts.any(axis=1))
    yield pa.record_batch(
        [nonzero_slots, *slot_topic_counts[nonzero_slots].T],
        names=["slot", *_topic_columns(topics)],
    )


def _add_topic_shares(
    chances: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    topics = chances.shape[1]
    for batch in batches:
        slots, doc_lengths = _unpack_slots(batch["slots"])
        counts = np.full((topics, len(batch)), _TOPIC_PRIOR)
        if len(slots):
            blocks = _infer_topic_assignments(chances, slots, doc_lengths)
            counts[:, doc_lengths > 0] = np.hstack(
                [_topic_counts(resp, doc_offsets) for _, resp, doc_offsets in blocks]
            )
        flagged = batch.drop_columns(["slots"]).append_column(
            "described", pa.array(doc_lengths > 0)
        )
        shares = counts / counts.sum(axis=0)
        yield pa.record_batch(
            [*flagged.columns, *shares],
            names=[*flagged.column_names, *_topic_columns(topics)],
        )


def description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit eight topics and return each topic's share of each segment's descriptions.

    A topic is represented by its top words and might cover, for example, luxury equipment or payment plans.
    """
    return compute_topic_mix(
        filter_segment_report_rows(read_listing_texts(spark, data_dir))
    )
