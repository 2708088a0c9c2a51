"""A multiple-instance quality classifier that treats each document as a bag of passages.

Labels are only available at the document level. Gated attention learns which passages matter, so long texts are
scored without truncation and the weights show which passages drive the score. The network is trained on a bounded
sample of the labelled documents. Scoring is a single scan with no shuffle and uses only the text.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    greatest,
    lit,
    octet_length,
    xxhash64,
)

from forecourt.files import read_marker, require_path_absent, write_marker
from forecourt.llm.arrays import run_start_mask, explode_indices
from forecourt.llm.attention import GatedAttention
from forecourt.llm.frames import derive_columns, pack_row, with_derived_columns
from forecourt.llm.texts import TextBatch, to_list_array

# The relative frequency of each byte class in a passage is a feature. Unlisted bytes form one additional class.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    *string.punctuation,
    *" \t\n",
)
_CLASS_OF_BYTE = np.array(
    [
        next((n for n, chars in enumerate(_BYTE_CLASSES, 1) if chr(code) in chars), 0)
        for code in range(256)
    ]
)
_NUM_WORD_LENGTH_BINS = 16
_NUM_WORD_BUCKETS = 64
_NUM_FEATURES = len(_BYTE_CLASSES) + 1 + _NUM_WORD_LENGTH_BINS + _NUM_WORD_BUCKETS + 3


@dataclass(frozen=True)
class QualityModel:
    """A trained attention network and its maximum passage length in words."""

    network: GatedAttention
    passage_words: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        require_path_absent(spark, path)
        arrays = {
            "centre": self.network.centre,
            "spread": self.network.spread,
            **self.network.weights,
        }
        content = {name: values.tolist() for name, values in arrays.items()}
        write_marker(
            spark, path, {"passage_words": self.passage_words, "arrays": content}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        content = read_marker(spark, path)
        if content is None:
            raise FileNotFoundError(path)
        arrays = {
            name: np.array(values, np.float32)
            for name, values in content["arrays"].items()
        }
        return cls(
            GatedAttention(arrays.pop("centre"), arrays.pop("spread"), arrays),
            content["passage_words"],
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    passage_words: int = 64,
    sample_documents: int = 8_000,
    sample_bytes: int = 32 << 20,
) -> QualityModel:
    """Train a quality model on ``labels`` (``doc_id``, and ``quality`` as 0 or 1).

    Whole labelled documents are sampled in id hash order, up to ``sample_documents`` ids and ``sample_bytes`` of
    text. Null labels and labels without an id or a matching document are ignored. Conflicting labels are averaged,
    and duplicate documents count once. With no training examples, every score is 0.5.
    """
    mean_labels = (
        labels.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg("quality").cast("float").alias("label"))
    )
    # Apply a minimum size, because even an empty text produces one passage.
    byte_cost = greatest(octet_length("text"), lit(passage_words))
    doc_sizes = (
        documents.groupBy("doc_id")
        .agg(F.sum(byte_cost).alias("bytes"))
        .where(col("bytes") <= sample_bytes)
    )
    sample = (
        doc_sizes.join(mean_labels, "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_documents)
        .toArrow()
    )
    sample = sample.filter(
        np.cumsum(sample["bytes"].to_numpy()) <= sample_bytes
    ).select(["doc_id", "label"])

    sampled_labels = broadcast(documents.sparkSession.createDataFrame(sample))
    examples = (
        documents.select("doc_id", "text").join(sampled_labels, "doc_id").distinct()
    )
    features = derive_columns(
        partial(_extract_feature_lists, passage_words), "features array<float>", "text"
    )
    bags = (
        examples.select(xxhash64("doc_id", "text").alias("order"), "label", features)
        .toArrow()
        .sort_by("order")
    )
    feature_lists = bags["features"].combine_chunks()
    passages = feature_lists.flatten().to_numpy().reshape(-1, _NUM_FEATURES)
    passage_counts = feature_lists.value_lengths().to_numpy() // _NUM_FEATURES
    return QualityModel(
        GatedAttention.fit(passages, passage_counts, bags["label"].to_numpy()),
        passage_words,
    )


def with_quality_score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (the probability of label 1) and per-passage ``attention``, replacing columns of the same name.

    A text that is null or has no words is scored as one passage with no words. Duplicate rows are each scored.
    """
    scorer = partial(_score, model.network, model.passage_words)
    return with_derived_columns(
        documents, scorer, "score double, attention array<float>"
    )


def filter_by_quality_score(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score at least ``threshold``, with their columns unchanged."""
    scored = with_quality_score(
        documents.select(pack_row(documents).alias("whole"), "text"), model
    )
    return scored.where(col("score") >= threshold).select("whole.*")


def _score(network: GatedAttention, passage_words: int, texts: TextBatch) -> dict:
    features, passage_counts = _extract_passage_features(texts, passage_words)
    # Use double precision and rounding so that a score does not depend on the other texts in its batch.
    result = network.forward(features.astype(np.float64), passage_counts)
    return {
        "score": result.scores.round(9),
        "attention": to_list_array(result.attention.astype(np.float32), passage_counts),
    }


def _extract_feature_lists(passage_words: int, texts: TextBatch) -> dict:
    features, passage_counts = _extract_passage_features(texts, passage_words)
    return {"features": to_list_array(features.ravel(), passage_counts * _NUM_FEATURES)}


def _extract_passage_features(
    texts: TextBatch, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into evenly sized passages and return their features and the passage count per text."""
    words = texts.words()
    word_counts = np.diff(words.offsets)
    passage_counts = np.maximum(-(-word_counts // passage_words), 1)
    rows, passage_indices = explode_indices(passage_counts)
    first_words = (
        words.offsets[rows]
        + passage_indices * word_counts[rows] // passage_counts[rows]
    )
    first_bytes = np.where(
        passage_indices == 0,
        texts.offsets[rows],
        np.append(words.starts, 0)[first_words],
    )
    n_words = np.diff(first_words, append=len(words.starts))
    n_bytes = np.diff(first_bytes, append=len(texts.data))

    def compute_sqrt_frequencies(
        classes: np.ndarray, n_classes: int, totals: np.ndarray
    ) -> np.ndarray:
        counts = np.bincount(
            np.repeat(np.arange(len(rows)) * n_classes, totals) + classes,
            minlength=len(rows) * n_classes,
        )
        return np.sqrt(counts.reshape(-1, n_classes) / np.maximum(totals, 1)[:, None])

    hashes = (words.hashes() >> 32).view(np.int64)
    passage_word_keys = np.repeat(np.arange(len(rows)) << 32, n_words) | hashes
    features = [
        compute_sqrt_frequencies(
            _CLASS_OF_BYTE.take(texts.data), len(_BYTE_CLASSES) + 1, n_bytes
        ),
        compute_sqrt_frequencies(
            np.minimum(words.stops - words.starts, _NUM_WORD_LENGTH_BINS) - 1,
            _NUM_WORD_LENGTH_BINS,
            n_words,
        ),
        compute_sqrt_frequencies(
            hashes % _NUM_WORD_BUCKETS, _NUM_WORD_BUCKETS, n_words
        ),
        # Repetition features: words equal to the previous word, and words equal to any earlier word in the passage.
        compute_sqrt_frequencies(run_start_mask(passage_word_keys), 2, n_words)[:, :1],
        compute_sqrt_frequencies(
            run_start_mask(np.sort(passage_word_keys)), 2, n_words
        )[:, :1],
        np.log1p(n_words)[:, None],
    ]
    return np.hstack(features, dtype=np.float32), passage_counts
