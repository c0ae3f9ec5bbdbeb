"""Tests for Hilbert curve ordering and lossless round trips through sequence packing."""

import zlib
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from tallyrank.llm import jobs
from tallyrank.llm.hilbert import hilbert_keys
from tallyrank.llm.packing import assemble_sequences, pack_documents
from tests.llm import brute_force as slow
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_text,
    read_table_rows,
    normalize_rows,
)


def _ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def _sort_and_validate_pieces(pieces, sequence_length):
    """Collect the pieces in position order, asserting that they fill the sequences without gaps."""
    pieces = pieces.orderBy("sequence_id", "offset").collect()
    position = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return pieces


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_edge_case_rows_round_trip_in_hilbert_order(
    spark, tokenizer_path, encode, as_if_huge, end_id
):
    documents = []
    for piece in _sort_and_validate_pieces(
        pack_documents(
            make_corpus_df(spark, EDGE_CASE_ROWS), tokenizer_path, end_id, 100
        ),
        100,
    ):
        if piece.start == 0:
            documents.append((piece, []))
        assert (piece.doc_id, piece.start) == (
            documents[-1][0].doc_id,
            len(documents[-1][1]),
        )
        documents[-1][1].extend(_ids(piece))
    expected = [
        (doc_id, len(encode(text)) + 1, [*encode(text), end_id])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert normalize_rows(
        (first_piece.doc_id, first_piece.doc_tokens, token_ids)
        for first_piece, token_ids in documents
    ) == normalize_rows(expected)
    sort_keys = [
        (first_piece.curve_key, slow.null_first(first_piece.doc_id))
        for first_piece, _ in documents
    ]
    assert sort_keys == sorted(sort_keys)


def test_hilbert_order_groups_similar_documents(spark, tokenizer_path):
    alphabets = ["abc", "def", "ghi", "klm", "nop", "rst"]
    docs_df = make_corpus_df(
        spark, [(i, generate_text(i, 400, alphabets[i % 6])) for i in range(300)]
    )
    pieces = _sort_and_validate_pieces(pack_documents(docs_df, tokenizer_path, 0), 1024)
    topics = [piece.doc_id % 6 for piece in pieces if piece.start == 0]
    assert np.mean([a == b for a, b in pairwise(topics)]) > 0.85


@pytest.mark.parametrize(
    ("n_words", "last"), [(19, [262] * 3 + [0]), (18, [262] * 2 + [0] + [7] * 5)]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenizer_path, n_words, last
):
    pieces_df = pack_documents(
        make_corpus_df(spark, [(1, " the" * n_words)]), tokenizer_path, 0, length=8
    )
    sequences = (
        assemble_sequences(pieces_df, pad_id=7, length=8)
        .orderBy("sequence_id")
        .collect()
    )
    assert [_ids(sequence) for sequence in sequences] == [[262] * 8, [262] * 8, last]
    assert (sequences[-1].n_tokens, sequences[-1].doc_ids, sequences[-1].offsets) == (
        n_words - 15,
        [1],
        [0],
    )


def test_empty_corpus_produces_no_sequences(spark, tokenizer_path):
    assert (
        assemble_sequences(
            pack_documents(make_corpus_df(spark, []), tokenizer_path, 0), 0
        ).collect()
        == []
    )


def test_packed_pieces_job_covers_all_document_tokens(spark, sample_dir, encode):
    tokens_by_doc = {
        doc_id: [*encode(text), 0]
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    packed_counts = defaultdict(int)
    for piece in _sort_and_validate_pieces(jobs.packed_pieces(spark, sample_dir), 1024):
        token_ids = np.array(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.ids_crc32) == (
            packed_counts[piece.doc_id],
            zlib.crc32(token_ids),
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
