"""Tests that the caching encoder and the ORC token store return the same token IDs as the tokenizer."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from tallyrank.llm import jobs, tokens
from tallyrank.llm.token_store import INDEX_ROWS, TokenStore
from tests.llm import brute_force as slow
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_text,
    read_table_rows,
    normalize_rows,
)
from tests.sessions import configured, count_scanned_rows

_FRAGMENTS = [
    *"aZ9 .,'!<|>\n\r\t\x0b\x1c\x85\xa0 　é×÷яʼ中́",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
    "😀",
]
_TEXTS = st.lists(
    st.lists(st.sampled_from(_FRAGMENTS), max_size=25).map("".join) | st.text(),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module", params=[jobs.TOKENIZER, "word_bpe_49k.json"])
def both_encoders(request):
    tokenizer = Tokenizer.from_file(tokens.resolve_tokenizer_path(request.param))
    return tokenizer, tokens.CachingEncoder(tokenizer.to_str())


def _assert_same_ids(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def _build_expected_manifest(rows, encode, eos_id):
    encoded = [
        (doc_id, np.array([*encode(text), eos_id], "<u4")) for doc_id, text in rows
    ]
    entries = sorted(
        ((d, len(ids), zlib.crc32(ids)) for d, ids in encoded),
        key=lambda r: (slow.null_first(r[0]), r[2]),
    )
    return [
        (d, start, n, crc)
        for (d, n, crc), start in zip(
            entries, accumulate((n for _, n, _ in entries), initial=0)
        )
    ]


@settings(deadline=None, derandomize=True, database=None, max_examples=400)
@given(_TEXTS)
def test_caching_encoder_matches_tokenizer(both_encoders, texts):
    _assert_same_ids(*both_encoders, texts)


def test_caching_encoder_matches_tokenizer_after_eviction(both_encoders, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 100)
    for seed in (1, 2, 1):
        _assert_same_ids(*both_encoders, [generate_text(seed, 200)])


def test_token_store_round_trips_edge_case_rows(
    spark, tokenizer_path, encode, tmp_path, either_size
):
    store = TokenStore.write(
        make_corpus_df(spark, EDGE_CASE_ROWS),
        str(tmp_path / "tokens"),
        tokenizer_path,
        70_000,
    )
    assert normalize_rows(store.read().collect()) == normalize_rows(
        (d, [*encode(text), 70_000]) for d, text in EDGE_CASE_ROWS
    )
    assert normalize_rows(store.manifest().collect()) == normalize_rows(
        _build_expected_manifest(EDGE_CASE_ROWS, encode, 70_000)
    )
    doc_ids_per_file = [
        orc.read_table(path)["doc_id"].to_pylist()
        for path in sorted((tmp_path / "tokens").glob("*.orc"))
    ]
    assert sum(doc_ids_per_file, []) == sorted(
        (doc_id for doc_id, _ in EDGE_CASE_ROWS), key=slow.null_first
    )


def test_empty_store_has_empty_manifest(spark, tokenizer_path, tmp_path):
    assert (
        TokenStore.write(
            make_corpus_df(spark, []), str(tmp_path / "tokens"), tokenizer_path, 2
        )
        .manifest()
        .collect()
        == []
    )


def test_manifest_matches_reference_on_generated_documents(spark, sample_dir, encode):
    expected = _build_expected_manifest(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), encode, 2
    )
    assert normalize_rows(
        jobs.token_store_manifest(spark, sample_dir).collect()
    ) == normalize_rows(expected)


def test_stripes_are_read_in_parallel_and_lookups_prune_row_groups(
    spark, tokenizer_path, tmp_path
):
    docs_df = spark.range(0, 60_000, 2).selectExpr(
        "id AS doc_id", "concat(md5(string(id)), repeat(' the', 200)) AS text"
    )
    with configured(
        spark,
        {
            "spark.sql.shuffle.partitions": 1,
            "spark.sql.files.maxPartitionBytes": "200k",
        },
    ):
        store = TokenStore.write(
            docs_df, str(tmp_path / "tokens"), tokenizer_path, 2, stripe_bytes=1 << 19
        )
        assert store.read().selectExpr("spark_partition_id()").distinct().count() > 1
    (path,) = (tmp_path / "tokens").glob("*.orc")
    assert (
        orc.ORCFile(path).nstripes > 1
        and orc.ORCFile(path).row_index_stride == INDEX_ROWS
    )
    assert path.stat().st_size < 30_000 * 50
    assert [row.doc_id for row in store.lookup([40_002]).collect()] == [40_002]
    assert 0 < count_scanned_rows(store.lookup([40_002])) <= INDEX_ROWS
    # This ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(store.lookup([40_003])) == 0
