"""Tests for bundled word counts, using a plain Counter as the reference."""

from __future__ import annotations

import random
from collections import Counter

from forecourt.operators.bundles import (
    merge_bundles,
    pack_bundles,
    get_top_k_candidates,
    explode_bundles,
)
from forecourt.operators.terms import get_top_word_rows
from forecourt.scratch import materialize
from forecourt.session import defaults
from tests.comparing import assert_same_rows

COLUMNS = ("key", "word", "occurrences")


def test_merge_sums_counts_and_preserves_top_k_when_groups_span_arrow_batches(
    any_spark,
):
    rng = random.Random(14)
    words = [None, *(f"{letter}{i}" for letter in "aéｚ𝐚" for i in range(50))]
    rows = [
        (rng.choice(["hot"] * 30 + ["", "b", None]), rng.choice(words), 1)
        for _ in range(1500)
    ]
    rows += [("large", "a0", 1 << 40)] * 2 + [
        ("tied", word, 1) for word in words[:100:-1]
    ]
    rows += [
        (key, None, 2) for key in ("hot", "", "b", None, "large", "tied", "wordless")
    ]
    expected = Counter()
    for key, word, occurrences in rows:
        expected[key, word] += occurrences

    counts_df = any_spark.createDataFrame(
        rows, "key string, word string, occurrences bigint"
    )
    bundles_df = materialize(pack_bundles(counts_df.repartition(30), ["key"]))
    with defaults(any_spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        merged_df = materialize(merge_bundles(bundles_df, ["key"]))
    totals_df, candidates_df = (
        df.select(*COLUMNS)
        for df in (explode_bundles(merged_df), get_top_k_candidates(merged_df))
    )
    assert_same_rows(
        totals_df, [(*pair, occurrences) for pair, occurrences in expected.items()]
    )
    assert_same_rows(
        get_top_word_rows(candidates_df, ["key"]), get_top_word_rows(totals_df, ["key"])
    )
