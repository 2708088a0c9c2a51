"""Test executor-side processing steps on very small chunks, which can occur at the end of a batch."""

from __future__ import annotations

from itertools import product
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from forecourt.llm import de_bruijn, decontamination, quality, simhash, suffix_arrays
from forecourt.llm.corpus import get_tokenizer_path
from forecourt.llm.suspects import WindowConfig
from forecourt.llm.syncmers import SyncmerConfig
from forecourt.llm.texts import Spans, TextBatch
from forecourt.llm.tokenizing import Encoder
from tests.llm import plainly

TEXTS = [None, "", " ", "a", "a b", "é" * 20, "a " * 34, "b" * 199]


def test_each_step_returns_one_row_per_text():
    encoder = Encoder(Path(get_tokenizer_path()).read_text(encoding="utf-8"))
    index = decontamination._build_index(
        pa.table({"item_id": ["1", "2"], "text": ["a b", "c " * 20]}), 10
    )
    for texts in [*product(TEXTS), *product(TEXTS, repeat=2)]:
        batch, num_rows = TextBatch.of(pa.array(texts, pa.string())), len(texts)
        empty_spans = Spans(*np.zeros((3, 0), np.int64)).column(num_rows)
        null_item_ids = pa.nulls(num_rows, pa.list_(pa.string()))

        anchors = SyncmerConfig().find(batch)
        assert (
            len(anchors.encode()) == num_rows
            and anchors.likeness(anchors, num_rows).tolist() == [1] * num_rows
        )
        assert simhash._compute_simhash(3, batch)["fingerprint"].view(
            np.uint64
        ).tolist() == list(map(plainly.simhash, texts))
        assert not any(
            len(config.stretches(batch).minimizers)
            for config in (WindowConfig(35, 12, True), WindowConfig(200, 67))
        )
        assert de_bruijn._remove_spans(batch, empty_spans)["n_words"].tolist() == [
            len(plainly.words(text)) for text in texts
        ]
        kept_bytes = suffix_arrays._remove_repeated_bytes(
            200, batch, empty_spans, empty_spans
        )["kept_bytes"]
        assert kept_bytes.to_pylist() == [(text or "").encode() for text in texts]
        hit_counts = decontamination._scan(
            SimpleNamespace(value=index), batch, empty_spans, null_item_ids
        )["n_hit"]
        assert hit_counts.tolist() == [2 * (text == "a b") for text in texts]
        assert np.isfinite(quality._extract_passage_features(batch, 64)[0]).all()
        assert len(encoder.encode(batch)[1]) == num_rows + 1
