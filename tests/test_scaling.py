"""Scaling tests: large-table strategies give the same results with bounded work. All test data is synthetic."""

import random
from collections import Counter
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest

from tallyrank import settings
from tallyrank.functions import subtrees
from tallyrank.functions.close_pairs import find_close_pairs
from tallyrank.functions.matching import find_near_matches
from tallyrank.operators import (
    co_citation,
    graph_statistics,
    hamming,
    ranking,
    tiling,
    trees,
)
from tallyrank.operators.graph import CitationGraph
from tallyrank.operators.neighbors import (
    NeighborSearch,
    resampled_balls,
    predict_by_vote,
)
from tallyrank.operators.resampling import bootstrap_splits, split_counts
from tallyrank.plans import (
    influence,
    influence_sql,
    link_feed,
    link_feed_sql,
    neighbors,
    neighbors_sql,
)
from tallyrank.scratch import checkpoint
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.handmade import write_tables
from tests.sessions import configured, get_executed_plan


def _capture_calls(monkeypatch, module, name):
    """Patch a function and return a list that records the arguments of each call."""
    calls, original = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def _capture_return_values(monkeypatch, module, name):
    """Patch a function and return a list that records the return value of each call."""
    results, original = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *args: results.append(original(*args)) or results[-1]
    )
    return results


def _write_citation_links(data_dir, pairs, n_quarters=1):
    dates = [
        datetime(2020 + quarter // 4, 1 + quarter % 4 * 3, 5)
        for quarter in range(n_quarters)
    ]
    return write_tables(
        data_dir,
        citation_links=[
            (i, *pair, dates[i % n_quarters]) for i, pair in enumerate(pairs)
        ],
    )


def _generate_random_links(n_papers, n_links):
    rng = random.Random(0)
    return [
        (f"p{rng.randrange(n_papers)}", f"p{rng.randrange(n_papers + 5)}")
        for _ in range(n_links)
    ]


def _make_noisy_df(spark, n_rows=600):
    df = spark.range(n_rows).selectExpr("id AS row_id", "xxhash64(id) & 511 AS pattern")
    return checkpoint(
        df.selectExpr(
            "*", "int(bit_count(pattern) + pmod(xxhash64(1, row_id), 4) > 6) AS label"
        )
    )


def test_pairs_co_cited_once_are_filtered_within_the_task(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    refs = [sorted(rng.sample(range(300), 60)) for _ in range(12)]
    n_expected = sum(
        n > 1
        for n in Counter(
            pair for cited in refs for pair in combinations(cited, 2)
        ).values()
    )
    row_counts, original = [], co_citation._meetings
    monkeypatch.setattr(
        co_citation,
        "_meetings",
        lambda df: row_counts.append(original(df).count()) or original(df),
    )
    data_dir = _write_citation_links(
        tmp_path,
        [(f"c{i}", f"p{paper}") for i, cited in enumerate(refs) for paper in cited],
    )
    assert_matches_sql(
        link_feed.co_cited_papers(spark, data_dir),
        link_feed_sql.CO_CITED_PAPERS,
        data_dir,
    )
    assert row_counts == [n_expected]


@pytest.mark.parametrize("n_patterns", [3, 4000])
def test_search_stops_at_smallest_radius_with_enough_neighbors(n_patterns):
    rng = np.random.default_rng(0)
    patterns = rng.choice(1 << 18, n_patterns, replace=False) << 45
    probes = rng.integers(1 << 18, size=200) << 45
    weights = rng.integers(3, size=n_patterns)
    distances = np.bitwise_count(probes[:, None] ^ patterns)
    closer_weights = np.stack(
        [(distances < distance) @ weights for distance in range(19)], axis=1
    )
    pairs = np.concatenate(
        list(find_close_pairs(probes, patterns, 63, weights, 15)), axis=1
    )
    assert (
        sorted(pairs.T.tolist())
        == np.argwhere(
            np.take_along_axis(closer_weights, distances, axis=1) < 15
        ).tolist()
    )


def test_per_fold_patterns_are_not_broadcast(spark):
    counts = split_counts(
        _make_noisy_df(spark).selectExpr("*", "row_id % 3 AS fold"), "1", "0", ["fold"]
    )
    pairs = hamming.HammingIndex.build(counts, ["fold"]).within(
        counts.select("fold", "pattern"), 4
    )
    broadcast_joins = [
        line
        for line in get_executed_plan(pairs).splitlines()
        if "BroadcastHashJoin" in line
    ]
    assert not any("pattern" in join or "_node" in join for join in broadcast_joins)


@pytest.mark.parametrize("radius", [0, 1, 2])
def test_near_matches_are_found_across_pattern_chunks(radius):
    rng = np.random.default_rng(radius)
    patterns, (masks, values) = rng.choice(
        1 << 20, 20_000, replace=False
    ) << 43, rng.integers(1 << 63, size=(2, 400))
    matches = np.concatenate(
        list(find_near_matches(masks >> 43 << 43, values, patterns, radius)), axis=1
    )
    distances = np.bitwise_count(((patterns ^ values[:, None]) & masks[:, None]) >> 43)
    assert sorted(matches.T.tolist()) == np.argwhere(distances <= radius).tolist()


def test_resamples_over_broadcast_threshold_use_tiled_join_by_resample(
    spark, monkeypatch
):
    group_cols = ["resample_no"]
    join_calls = _capture_calls(monkeypatch, hamming, "tiled_join")
    counts = checkpoint(
        split_counts(
            bootstrap_splits(_make_noisy_df(spark), 3), "n_draws", "is_test", group_cols
        )
    )
    broadcast_df = predict_by_vote(
        resampled_balls(counts, group_cols, 5).selectExpr("*", "5 AS k")
    )
    with configured(spark, {settings.BROADCAST_BYTES.key: 1000}):
        tiled_df = predict_by_vote(
            resampled_balls(counts, group_cols, 5).selectExpr("*", "5 AS k")
        )
    assert_same_rows(
        tiled_df.select(*broadcast_df.columns).collect(), broadcast_df.collect()
    )
    assert [list(call[2]) for call in join_calls] == [group_cols]


def test_knn_by_chamber_searches_in_one_pass_without_enumeration(
    spark, odd_dir, monkeypatch
):
    candidate_calls = _capture_calls(monkeypatch, hamming.HammingIndex, "candidates")
    scores = neighbors.knn_holdout_by_chamber(spark, odd_dir)
    assert_matches_sql(scores, neighbors_sql.HOLDOUT_SCORES_BY_CHAMBER, odd_dir)
    assert [
        radius > hamming.ENUMERATION_RADIUS for _, _, radius in candidate_calls
    ] == [True]


def test_pagerank_skips_converged_papers_while_a_cycle_converges(spark, monkeypatch):
    pairs = [(f"p{i}", "a") for i in range(200)] + [("a", "b"), ("b", "a")]
    contribution_calls = _capture_calls(monkeypatch, ranking, "rank_contributions")
    graph = CitationGraph.from_links(
        spark.createDataFrame(pairs, "citing_id string, cited_id string")
    )
    ranks = dict(
        ranking.converged_pagerank(graph, damping=0.1)
        .selectExpr("paper_id", "202 * page_rank")
        .collect()
    )
    assert [ranks[paper] for paper in ("p0", "a")] == pytest.approx(
        [0.9, (0.99 + 18) / 0.99], rel=1e-4
    )
    assert contribution_calls[1][1].count() <= 2


def test_tiled_join_matches_broadcast_classification(spark, monkeypatch):
    counts = split_counts(_make_noisy_df(spark), "1", "0")
    join_calls = _capture_calls(monkeypatch, hamming, "tiled_join")
    expected = (
        NeighborSearch.over(counts).classify(counts.select("pattern"), [5, 9]).collect()
    )
    with configured(
        spark, {settings.BROADCAST_BYTES.key: 1000, settings.TASK_PATTERNS.key: 25}
    ):
        assert_same_rows(
            NeighborSearch.over(counts)
            .classify(counts.select("pattern"), [5, 9])
            .collect(),
            expected,
        )
    assert len(join_calls) == 1


def test_links_are_not_duplicated_per_quarter(spark, tmp_path, monkeypatch):
    pairs = _generate_random_links(30, 200)
    placement_calls = _capture_calls(monkeypatch, ranking, "placed")
    data_dir = _write_citation_links(tmp_path, pairs, n_quarters=10)
    assert_matches_sql(
        influence.quarterly_top_papers(spark, data_dir),
        influence_sql.QUARTERLY_TOP_PAPERS,
        data_dir,
    )
    assert sum(links.count() for links, _ in placement_calls) <= 2 * len(set(pairs))


def test_bootstrap_samples_are_colocated_by_pattern(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        samples = bootstrap_splits(_make_noisy_df(spark, 5000), times=3)
        assert (
            samples.selectExpr("pattern", "spark_partition_id()").distinct().count()
            < 520
        )


def test_graph_summary_bounds_rows_per_partition(spark, tmp_path, monkeypatch):
    calls = _capture_calls(monkeypatch, graph_statistics, "count_pairs")
    data_dir = _write_citation_links(tmp_path, _generate_random_links(90, 1000))
    with configured(spark, {settings.HOT_KEY_ROWS.key: 100}):
        assert_matches_sql(
            link_feed.graph_summary(spark, data_dir),
            link_feed_sql.GRAPH_SUMMARY,
            data_dir,
        )
    assert (
        max(Counter(calls[0][0].selectExpr("spark_partition_id()").collect()).values())
        < 150
    )


def test_links_are_not_duplicated_across_raw_and_cleaned_graphs(
    spark, tmp_path, monkeypatch
):
    pairs = _generate_random_links(30, 200)
    placement_calls = _capture_calls(monkeypatch, ranking, "placed")
    data_dir = _write_citation_links(tmp_path, pairs)
    top_papers = influence.cleaned_graph_top_papers(spark, data_dir)
    assert_matches_sql(top_papers, influence_sql.CLEANED_GRAPH_TOP_PAPERS, data_dir)
    assert placement_calls[0][0].count() <= len(set(pairs))


def test_equidistant_neighbors_are_aggregated_within_each_tile(spark, monkeypatch):
    training = spark.range(40).selectExpr(
        "0 AS fold", "1L << int(id) AS pattern", "1L AS negatives", "id AS positives"
    )
    query = spark.sql("SELECT 0 AS fold, 0L AS pattern")
    join_results = _capture_return_values(monkeypatch, hamming, "tiled_join")
    predictions = NeighborSearch.over(training, ["fold"]).classify(query)
    assert_same_rows(
        predictions.select("radius", "negative_votes", "positive_votes").collect(),
        [(1, 40, 780)],
    )
    assert [df.count() for df in join_results] == [1]


def test_equal_sized_tiles_get_one_partition_each(spark):
    n_groups = 2 * spark.sparkContext.defaultParallelism
    probes = spark.range(10 * n_groups).selectExpr(
        f"id % {n_groups} AS fold", "id AS probe"
    )
    rows = probes.withColumnRenamed("probe", "row")
    keys = ("probe", "row")
    joined_df = tiling.tiled_join(
        probes,
        rows,
        ["fold"],
        keys,
        lambda tile_probes, _: [tile_probes],
        probes.schema,
    )
    assert (
        list(Counter(joined_df.selectExpr("spark_partition_id()").collect()).values())
        == [10] * n_groups
    )


def test_subtrees_of_large_trees_are_balanced_across_tasks(spark):
    df = _make_noisy_df(spark, 2400).selectExpr("*", "row_id % 4 AS fold")
    counts = split_counts(df, "1", "0", ["fold"])
    with configured(spark, {settings.TASK_PATTERNS.key: 250}):
        fitted = trees.grow_trees(
            trees.TrainingSets.of(counts, ["fold"]), subtrees.TreeOptions()
        )
    cases_per_task = (
        fitted.pieces.selectExpr("spark_partition_id() AS task", "n_cases")
        .groupBy("task")
        .sum("n_cases")
    )
    loads = [load for _, load in cases_per_task.collect()]
    assert max(loads) < 1.1 * sum(loads) / spark.sparkContext.defaultParallelism
    assert sorted(fitted.nodes.drop("trial_no").collect()) == sorted(
        trees.fit_trees(counts, ["fold"]).collect()
    )


def test_leaf_costs_are_computed_once_for_duplicate_weights(monkeypatch):
    weights = np.array([[2.0, 5.0], [5.0, 2.0], [0.0, 3.0]])
    options = subtrees.TreeOptions()
    expected = [subtrees.leaf_costs(pair[None], options)[0] for pair in weights]
    quantile_calls = _capture_calls(monkeypatch, subtrees, "beta_quantile")
    assert (
        subtrees.leaf_costs(np.tile(weights, (100, 1)), options).tolist()
        == expected * 100
    )
    assert sum(len(errors) for _, errors, _ in quantile_calls) == 2
