"""Tests for the Jaccard join against an all-pairs comparison, using synthetic near-duplicates."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyrank.functions.beta import beta_cdf
from tallyrank.llm import jobs
from tallyrank.llm.cores import all_connected, all_linked
from tallyrank.llm.jaccard_join import (
    TILE_TEXTS,
    _SimilarityJoin,
    drop_near_duplicates,
    find_similar_pairs,
    similarity_classes,
)
from tallyrank.llm.minhash import Similarity, posterior_at_least, prune_candidates
from tallyrank.llm.rare_shingles import build_prefix_buckets, prune_large_buckets
from tallyrank.llm.shingles import shingle_sets
from tallyrank.scratch import workspace
from tests.llm import brute_force as slow
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_corpus_df,
    generate_text,
    read_table_rows,
    normalize_rows,
)
from tests.sessions import configured


@pytest.fixture(scope="module")
def crowded():
    """Return rows with a near-threshold cluster, a long similarity chain, exact duplicates and a shared passage."""
    rng = random.Random(0)
    original = generate_text(0, 120).split()
    chain_words = generate_text(1, 500).split()
    cluster = [
        " ".join(f"new{i}" if rng.random() < 0.012 else word for word in original)
        for i in range(90)
    ]
    chain = [" ".join(chain_words[start : start + 104]) for start in range(0, 390, 10)]
    passages = [
        f"{generate_text(2, 60)} {generate_text(100 + i, 25)}" for i in range(40)
    ]
    texts = cluster + chain + passages + [cluster[3].upper()] * 60
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


def _make_near_duplicates(n_texts, edit_counts, seed=0):
    """Generate variants of a 200-word text, drawing each one's number of replaced words from ``edit_counts``."""
    rng = random.Random(seed)
    original = generate_text(f"original {seed}", 200).split()
    edit_positions = (
        set(rng.sample(range(200), rng.choice(edit_counts))) for _ in range(n_texts)
    )
    return [
        " ".join(f"new{i}" if pos in edits else w for pos, w in enumerate(original))
        for i, edits in enumerate(edit_positions)
    ]


def test_posterior_matches_beta_upper_tail():
    n_matches = np.arange(49.0)
    assert posterior_at_least(0.8, 48) == pytest.approx(
        1 - beta_cdf(np.full(49, 0.8), n_matches + 1, 49 - n_matches), abs=1e-9
    )


@pytest.mark.parametrize(
    ("shift", "n_looks", "survivors"), [(10, 5, 300), (45, 5, 0), (80, 1, 0)]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs_early(
    shift, n_looks, survivors
):
    word_lists = [generate_text(seed, 94 + shift).split() for seed in range(300)]
    texts = [
        " ".join(window)
        for words in word_lists
        for window in (words[:94], words[shift:])
    ]
    signatures = Similarity().signatures(shingle_sets(pa.array(texts), 5))
    left, _ = prune_candidates(
        signatures,
        np.arange(0, 600, 2),
        np.arange(1, 600, 2),
        Similarity().looks()[:n_looks],
    )
    assert len(left) == survivors


def test_classes_and_link_counts_are_exact_when_groups_span_many_tiles(
    spark, crowded, as_if_huge
):
    with configured(spark, {TILE_TEXTS.key: 6}):
        classes_df = similarity_classes(make_corpus_df(spark, crowded))
    assert normalize_rows(classes_df.collect()) == normalize_rows(
        slow.similarity_classes(crowded)
    )


def test_clusters_with_core_and_non_core_texts_match_brute_force(spark):
    texts = _make_near_duplicates(120, range(1, 8)) + _make_near_duplicates(
        50, (2, 3), seed=1
    )
    rows = list(enumerate(texts + texts[:30]))
    expected = slow.similarity_classes(rows)
    with configured(spark, {TILE_TEXTS.key: 16}):
        classes_df = similarity_classes(make_corpus_df(spark, rows))
        deduplicated_df = drop_near_duplicates(make_corpus_df(spark, rows))
    assert normalize_rows(classes_df.collect()) == normalize_rows(expected)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        {class_id for _, class_id, _ in expected}
    )


@pytest.mark.parametrize(
    ("settle", "n_edits"), [(all_linked, (1, 2)), (all_connected, (1, 2, 3))]
)
def test_tile_row_count_is_linear_for_dense_cluster(spark, settle, n_edits):
    rows = list(
        enumerate(_make_near_duplicates(2000, n_edits) + _make_near_duplicates(5, (8,)))
    )
    with configured(spark, {TILE_TEXTS.key: 32}), workspace(spark) as store:
        n_rows = (
            _SimilarityJoin(make_corpus_df(spark, rows), Similarity(), store, settle)
            .bucket_tiles()
            .count()
        )
    # Tiling all pairs would produce about 40 rows per text per band.
    assert n_rows <= 1.2 * len(rows) * Similarity().n_hashes // Similarity().band_width


def test_texts_sharing_only_a_passage_are_pruned_from_large_buckets(spark):
    rows = [
        (i, f"{generate_text('passage', 100)} {generate_text(i, 50)}")
        for i in range(3000)
    ]
    with configured(spark, {TILE_TEXTS.key: 32}), workspace(spark) as store:
        n_rows = (
            _SimilarityJoin(make_corpus_df(spark, rows), Similarity(), store)
            .bucket_tiles()
            .count()
        )
    # Only buckets that fit in a single tile remain, at most one per band.
    assert n_rows <= 32 * Similarity().n_hashes // Similarity().band_width


def test_bucket_pruning_preserves_all_similar_pairs(spark):
    rng = random.Random(0)
    sets = [
        frozenset(range(40)) | frozenset(rng.sample(range(40, 90), rng.randint(0, 4)))
        for _ in range(40)
    ]
    for group_id in range(1, 20):
        shingles = range(100 * group_id, 100 * group_id + 30)
        sets += [
            frozenset(range(40)) | frozenset(shingles[:size])
            for size in (rng.randint(0, 30), 8, 10, 11, 20)
        ]
    rows = [
        (node, len(shingles), sorted(shingles)) for node, shingles in enumerate(sets)
    ]
    texts_df = spark.createDataFrame(
        rows, "node bigint, n_shingles bigint, shingles array<bigint>"
    )
    with workspace(spark) as store:
        single_bucket_df = texts_df.selectExpr(
            "node", "0 AS band", "0L AS bucket", f"{len(sets)} AS count"
        )
        entries = prune_large_buckets(
            single_bucket_df, build_prefix_buckets(texts_df, 0.8, store), 10
        ).collect()
    buckets = [
        {entry.bucket for entry in entries if entry.node == node}
        for node in range(len(sets))
    ]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if slow.jaccard(sets[a], sets[b]) >= 0.8
    ]
    assert [0 in node_buckets for node_buckets in buckets] == [
        len(shingles) <= 50 for shingles in sets
    ]
    assert {(0 in buckets[a]) + (0 in buckets[b]) for a, b in similar_pairs} == {
        0,
        1,
        2,
    }
    assert all(buckets[a] & buckets[b] for a, b in similar_pairs)


def test_near_duplicates_with_shared_passage_match_brute_force(spark):
    suffixes = [
        generate_text(group_id, n_words)
        for group_id in range(40)
        for n_words in (10, 24, 25, 36, 60, 62)
    ]
    rows = list(
        enumerate(f"{generate_text('passage', 100)} {suffix}" for suffix in suffixes)
    )
    with configured(spark, {TILE_TEXTS.key: 8}):
        classes_df = similarity_classes(make_corpus_df(spark, rows))
    assert normalize_rows(classes_df.collect()) == normalize_rows(
        slow.similarity_classes(rows)
    )


def test_finds_pairs_and_members_with_custom_threshold(spark, crowded):
    pairs_df, members_df = find_similar_pairs(
        make_corpus_df(spark, crowded), Similarity(threshold=0.5, shingle_words=3)
    )
    min_doc_ids = {
        slow.shingles(text, 3): doc_id for doc_id, text in sorted(crowded, reverse=True)
    }
    expected = [
        (*sorted((min_doc_ids[a], min_doc_ids[b])), slow.jaccard(a, b))
        for a, b in combinations(min_doc_ids, 2)
    ]
    assert normalize_rows(pairs_df.collect()) == normalize_rows(
        pair for pair in expected if pair[2] >= 0.5
    )
    assert normalize_rows(members_df.collect()) == normalize_rows(
        (doc_id, min_doc_ids[slow.shingles(text, 3)]) for doc_id, text in crowded
    )


def test_handles_edge_case_rows_and_pairs_at_threshold(spark):
    words = generate_text("edge", 14).split()
    rows = [
        *EDGE_CASE_ROWS,
        (9, f"{LONG_TEXT} more"),
        (10, f"{LONG_TEXT[:100_000]} {generate_text(5, 40_000)}"),
    ]
    rows += [
        (20, " ".join(words)),
        (21, " ".join(words[:12])),
        (22, " ".join(words[3:])),
    ]
    expected = slow.similarity_classes(rows)
    assert expected[-5:] == [
        (9, 8, 1),
        (10, 10, 0),
        (20, 20, 1),
        (21, 20, 1),
        (22, 22, 0),
    ]
    assert normalize_rows(
        similarity_classes(make_corpus_df(spark, rows)).collect()
    ) == normalize_rows(expected)


def test_deduplication_keeps_one_row_per_class(spark):
    docs_df = make_corpus_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = {row for row in EDGE_CASE_ROWS if row[0] not in (1, 2, 3, 6)}
    assert normalize_rows(
        deduplicated_df.select("doc_id", "text").collect()
    ) == normalize_rows(expected)
    assert_extra_columns_preserved(deduplicated_df, docs_df)


def test_handles_empty_corpus(spark):
    assert similarity_classes(make_corpus_df(spark, [])).collect() == []


def test_near_duplicate_classes_job_matches_brute_force(spark, sample_dir):
    expected = slow.similarity_classes(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert normalize_rows(
        jobs.near_duplicate_classes(spark, sample_dir).collect()
    ) == normalize_rows(expected)
