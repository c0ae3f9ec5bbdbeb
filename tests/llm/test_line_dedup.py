"""Tests for line deduplication against an all-pairs comparison, using synthetic typos."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyrank.llm import jobs
from tallyrank.llm.line_dedup import deduplicate_lines, drop_duplicate_lines
from tallyrank.llm.line_variants import variant_hashes, within_edit_distance
from tests.llm import brute_force as slow
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_corpus_df,
    read_table_rows,
    normalize_rows,
)


def _add_typos(rng, line):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "\N{GRINNING FACE}"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@settings(deadline=None, derandomize=True, database=None, max_examples=400)
@given(
    st.text("ab\x00é", max_size=6), st.text("ab\x00é", max_size=6), st.integers(0, 3)
)
def test_lines_share_variant_hash_iff_within_edit_distance(left, right, max_edits):
    variants = set(), set()
    for line_indices, hashes in variant_hashes(
        [left, right], np.zeros(2), np.zeros(2), max_edits
    ):
        for line_index, hash_value in zip(line_indices, hashes):
            variants[line_index].add(hash_value)
    is_near_duplicate = slow.edit_distance(left, right) <= max_edits
    assert (
        bool(variants[0] & variants[1])
        == within_edit_distance(left, right, max_edits)
        == is_near_duplicate
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_keeps_first_occurrence_of_near_duplicate_lines(spark, as_if_huge, max_edits):
    rng = random.Random(max_edits)
    originals = [
        "".join(rng.choices("aab cé", k=rng.randrange(25))) for _ in range(70)
    ] + ["a common footer"] * 35
    rows = [
        (doc_id, "\n".join(_add_typos(rng, line) for line in rng.sample(originals, 6)))
        for doc_id in range(70)
    ]
    rng.shuffle(rows)
    result_df = deduplicate_lines(make_corpus_df(spark, rows), max_edits, min_chars=6)
    assert normalize_rows(result_df.collect()) == normalize_rows(
        slow.deduplicated_lines(rows, max_edits, 6)
    )


def test_drops_only_cross_document_duplicates_from_edge_case_rows(spark):
    result = deduplicate_lines(make_corpus_df(spark, EDGE_CASE_ROWS)).collect()
    unchanged_rows = [
        (doc_id, 0 if text is None else text.count("\n") + 1, [], text)
        for doc_id, text in EDGE_CASE_ROWS
        if doc_id != 6
    ]
    assert normalize_rows(result) == normalize_rows([*unchanged_rows, (6, 1, [0], "")])


def test_handles_long_lines_many_lines_and_emptied_documents(spark):
    rows = [
        (1, f"{LONG_TEXT}\n{'a' * 100_000}"),
        (2, f"new\n\n{LONG_TEXT[:-1]}\n{'a' * 100_001}\n"),
        (3, " \nnew"),
    ]
    docs_df = make_corpus_df(
        spark, [*rows, (4, None), (5, ""), (6, "again\n" * 50_000)]
    )
    deduplicated_df = drop_duplicate_lines(docs_df)
    expected = [rows[0], (2, "new\n\n"), (4, None), (5, ""), (6, "again\n")]
    assert (
        normalize_rows(deduplicated_df.select("doc_id", "text").collect()) == expected
    )
    assert_extra_columns_preserved(deduplicated_df, docs_df)


def test_handles_empty_corpus(spark):
    assert deduplicate_lines(make_corpus_df(spark, [])).collect() == []


def test_deduplicated_texts_job_matches_brute_force(spark, sample_dir):
    expected = slow.deduplicated_lines(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert normalize_rows(
        jobs.deduplicated_texts(spark, sample_dir).collect()
    ) == normalize_rows(expected)
