"""Tests for token files, using whole-text encoding as the reference."""

from __future__ import annotations

import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from forecourt.files import OutputPathError
from forecourt.llm.corpus import get_tokenizer_path
from forecourt.llm.texts import TextBatch
from forecourt.llm.token_files import OrcLayout, with_start_offsets, write_token_files
from forecourt.llm.tokenizing import Encoder
from tests.comparing import assert_same_rows, records
from tests.llm.corpora import frame, edge_case_documents


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_reference_tokenizer(name):
    # Build random strings from fragments that exercise each branch of the tokenizer's regex.
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0 　aZé1²'.<_一🙂",
        "  ",
        " ",
        "'s",
        "'re",
        "word",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    path = Path(get_tokenizer_path()).with_name(name)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(5000)]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_file(str(path)).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    encoder = Encoder(path.read_text(encoding="utf-8"))
    for _ in range(2):
        ids, offsets = encoder.encode(TextBatch.of(pa.array(texts)))
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected


def test_token_ids_round_trip_in_order(large_scale_spark, tmp_path):
    documents = edge_case_documents()
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    tokens_df = write_token_files(
        frame(large_scale_spark, documents), str(tmp_path / "ids"), get_tokenizer_path()
    )
    files = sorted(tmp_path.glob("ids/part-*"))
    stored_rows = [row for path in files for row in orc.read_table(path).to_pylist()]
    assert len(files) > 1
    assert [row["doc_id"] for row in stored_rows] == sorted(
        (row[0] for row in documents), key=lambda doc_id: (doc_id is None, doc_id)
    )
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text, _ in documents
    ]
    assert_same_rows(tokens_df.select("doc_id", "ids"), expected)

    token_stream = [token for row in stored_rows for token in row["ids"]]
    index = records(with_start_offsets(tokens_df.drop("ids")))
    assert_same_rows(
        [
            (row["doc_id"], token_stream[row["start"] :][: row["n_tokens"]])
            for row in index
        ],
        expected,
    )
    assert len({row["start"] for row in index}) == len(documents)


def test_orc_files_have_stripes_row_indexes_and_doc_id_bloom_filters(spark, tmp_path):
    documents_df = spark.range(6000).selectExpr(
        "id AS doc_id", "sha2(string(id), 512) AS text"
    )
    tokens_df = write_token_files(
        documents_df,
        str(tmp_path / "ids"),
        get_tokenizer_path(),
        layout=OrcLayout(1 << 16),
    )
    path = max(tmp_path.glob("ids/part-*"), key=lambda part: part.stat().st_size)
    assert orc.ORCFile(path).nstripes > 1 and orc.ORCFile(path).row_index_stride == 1000

    orc_file_cls = spark._jvm.org.apache.orc.OrcFile
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    reader = orc_file_cls.createReader(
        hadoop_path, orc_file_cls.readerOptions(spark._jsc.hadoopConfiguration())
    )
    footer = " ".join(
        reader.rows().readStripeFooter(reader.getStripes().get(0)).toString().split()
    )
    assert "kind: BLOOM_FILTER_UTF8 column: 1" in footer and "DIRECT_V2" in footer
    filtered_df = tokens_df.where("doc_id = 77")
    assert (
        "EqualTo(doc_id,77)"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
        and filtered_df.count() == 1
    )


def test_empty_input_returns_no_rows_and_existing_path_raises(spark, tmp_path):
    assert with_start_offsets(
        write_token_files(frame(spark, []), str(tmp_path / "ids"), get_tokenizer_path())
    ).isEmpty()
    with pytest.raises(OutputPathError):
        write_token_files(frame(spark, []), str(tmp_path / "ids"), get_tokenizer_path())
