import json
import math
import os
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from seedsift.llm import encoder, jobs
from seedsift.llm.elias_fano import EliasFano
from seedsift.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    document,
    make_documents,
    make_edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import read_rows


def tokenizer_file(name: str = jobs.TOKENIZER_NAME) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


def encode_with_end_id(tokenizer, text: str | None, end_id: int = 1) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)).map(sorted))
def test_elias_fano_round_trips_sorted_sequences(values):
    serialized = EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    assert EliasFano.from_bytes(serialized).select().tolist() == values


def test_elias_fano_selects_ranges_with_near_optimal_size():
    values = np.random.default_rng(1).integers(1, 2000, 10_000).cumsum()
    encoded = EliasFano.encode(values)
    for start, end in [
        (0, 1),
        (255, 257),
        (256, 512),
        (777, 779),
        (9_999, 10_000),
        (5, 5),
    ]:
        assert encoded.select(start, end).tolist() == values[start:end].tolist()
    assert (
        8 * len(encoded.to_bytes()) / len(values)
        < math.log2(values[-1] / len(values)) + 2.2
    )
    with pytest.raises(IndexError):
        encoded.select(0, 10_001)
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(values[::-1])


@settings(deadline=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from("aS' \n1.Σ́")),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(tokenizer, texts):
    with open(tokenizer_file(), encoding="utf-8") as file:
        ids, offsets = encoder.shared_encoder(file.read(), 1).encode(pa.array(texts))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [encode_with_end_id(tokenizer, text) for text in texts]


def test_cache_eviction_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(encoder, "REMEMBERED_BYTES", 100)
    small_cache_encoder = encoder.TextEncoder(tokenizer.to_str(), 1)
    for text in (random_text(1, 50), random_text(2, 50), random_text(1, 50)):
        assert small_cache_encoder.encode(pa.array([text]))[
            0
        ].tolist() == encode_with_end_id(tokenizer, text)


@pytest.mark.parametrize(
    ("name", "end_id"), [(jobs.TOKENIZER_NAME, 1), ("byte_bpe_50k.json", 70_000)]
)
def test_files_round_trip_in_id_order(
    spark, tmp_path, separate_partitions, name, end_id
):
    rows = [
        document(n * 37 % 600, random_text(n, n % 40)) for n in range(600)
    ] + make_edge_case_documents()
    corpus_df = with_conflicting_columns(table(spark, "documents", rows))
    write_token_files(
        corpus_df, str(tmp_path), tokenizer_file(name), end_id, block_text_bytes=10_000
    )
    assert len(json.loads((tmp_path / "manifest.json").read_text())["shards"]) > 1

    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = Counter(
        (row[0], *encode_with_end_id(reference_tokenizer, row[1], end_id))
        for row in rows
    )
    assert Counter((row.doc_id, *row.ids) for row in stored_rows) == expected
    non_null_ids = sorted(row[0] for row in rows if row[0] is not None)
    assert [row.doc_id for row in stored_rows] == [None, None, *non_null_ids]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(row.ids) for row in stored_rows[:-1]),
    ]

    lookup_ids = [5, 333, 9007, 12345]
    lookup_rows = (
        read_token_files(spark, str(tmp_path), lookup_ids).orderBy("start").collect()
    )
    assert lookup_rows == [row for row in stored_rows if row.doc_id in lookup_ids]


def test_rerun_with_empty_input_overwrites_previous_export(spark, tmp_path):
    assert (
        jobs.export_documents(make_documents(spark, ["word"]), str(tmp_path)).count()
        == 1
    )
    assert (
        jobs.export_documents(make_documents(spark, []), str(tmp_path)).collect() == []
    )


def test_export_job_matches_reference_tokenizer(spark, tiny_dir, tokenizer):
    expected, start = [], 0
    for row in sorted(read_rows(tiny_dir, "documents"), key=lambda row: row["doc_id"]):
        ids = encode_with_end_id(tokenizer, row["text"])
        expected.append(
            (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        start += len(ids)
    assert sorted(jobs.export_token_ids(spark, tiny_dir).collect()) == expected
