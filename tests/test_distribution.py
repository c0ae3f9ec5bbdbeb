"""Tests for distributed execution: size-based broadcasts, key salting, chunked row numbering and scratch storage."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import cloudpickle

from tallyrank import scratch, settings
from tallyrank.functions.subtrees import grow_subtrees
from tallyrank.operators import ranking
from tallyrank.operators.graph import CitationGraph
from tallyrank.operators.iteration import placed
from tallyrank.operators.joins import Lookup, Salting
from tallyrank.operators.numbering import (
    kth_smallest,
    number_rows,
    repeat_rows,
    running_offsets,
)
from tallyrank.plans import influence, influence_sql, inputs, link_feed
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.sessions import configured, get_executed_plan


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, where one third share a hot key and another third have a null key."""
    return spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, skewed):
    lookup = Lookup.of(
        spark.range(100).selectExpr("id AS key", "array(repeat('x', 1000)) AS texts")
    )
    assert 100_000 < lookup.n_bytes < 120_000
    assert "BroadcastHashJoin" in get_executed_plan(lookup.join_to(skewed, ["key"]))
    with configured(spark, {settings.BROADCAST_BYTES.key: 100_000}):
        assert "Broadcast" not in get_executed_plan(lookup.join_to(skewed, ["key"]))


def test_salting_distributes_hot_keys_evenly(spark, skewed):
    with configured(spark, {settings.HOT_KEY_ROWS.key: 100}):
        salting = Salting.from_counts(skewed.groupBy("key").count(), ["key"])
    assert (
        salting.scatter(skewed)
        .groupBy(*salting.keys)
        .count()
        .selectExpr("max(count)")
        .first()[0]
        < 150
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_huge, how):
    lookup_df = spark.range(200).selectExpr("id DIV 2 AS key", "id AS payload")
    joined_df = Lookup.of(lookup_df).join_to(skewed, ["key"], how)
    assert_same_rows(joined_df.collect(), skewed.join(lookup_df, "key", how).collect())


def test_number_rows_matches_window_functions_across_chunks(spark, as_if_huge):
    df = spark.range(900).selectExpr("IF(id % 3 = 0, id % 2, 7) AS name", "-id AS key")
    expected_df = df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY name ORDER BY key)",
        "count(*) OVER (PARTITION BY name)",
    )
    assert sorted(number_rows(df, ["key"], ["name"]).collect()) == sorted(
        expected_df.collect()
    )


@pytest.mark.parametrize("k", [1, 234_567, 300_000])
def test_order_statistics_are_exact(spark, k):
    df = spark.range(300_000).selectExpr("9000000000000000000 - id * id AS key")
    assert (
        kth_smallest(df, "key", k, -(2**63), 2**63 - 1)
        == 9 * 10**18 - (300_000 - k) ** 2
    )


def test_pagerank_step_does_not_reshuffle_links(spark, odd_dir):
    graph = inputs.build_feed_graph(spark, odd_dir)
    with placed(
        scratch.checkpoint(ranking.weighted_links(graph)), graph.max_out_degree
    ) as links:
        ranks_df = graph.papers.rows.selectExpr("vertex", "1D AS rank")
        plan = get_executed_plan(ranking.pagerank_step(links, ranks_df, {"rank": 0.85}))
    assert plan.count("ENSURE_REQUIREMENTS") == 2


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_dir):
    plan = get_executed_plan(link_feed.paper_degrees(spark, odd_dir))
    assert "ReadSchema: struct<citing_id:string,cited_id:string>" in plan
    assert "PushedFilters: [IsNotNull(citing_id)" in plan


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.new_scratch_path(configured_session, "ranks").startswith(
        "hdfs:///shared/ranks-"
    )


def test_task_code_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['tallyrank'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(grow_subtrees),
        check=True,
        timeout=120,
    )


def test_pagerank_recovers_from_cache_eviction(spark, odd_dir, monkeypatch):
    def checkpoint_and_evict_cache(df):
        checkpointed_df = scratch.checkpoint(df)
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return checkpointed_df

    monkeypatch.setattr(
        "tallyrank.operators.iteration.checkpoint", checkpoint_and_evict_cache
    )
    with configured(spark, {settings.HOT_KEY_ROWS.key: 5}):
        assert_matches_sql(
            influence.weighted_pagerank(spark, odd_dir),
            influence_sql.WEIGHTED_PAGERANK,
            odd_dir,
        )


def test_shuffle_join_evaluates_fact_table_once(spark, skewed, as_if_huge):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    Lookup.of(spark.range(9).toDF("key")).join_to(
        skewed.mapInArrow(count_rows, skewed.schema), ["key"]
    ).collect()
    assert row_counter.value == 3000


def test_graph_sizes_are_broadcast_when_papers_exceed_threshold(spark, odd_dir):
    links_df = inputs.read_feed_links(spark, odd_dir).selectExpr(
        "*", "notice_id % 2 AS half"
    )
    with configured(
        spark,
        {settings.BROADCAST_BYTES.key: 200, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        graph = CitationGraph.from_links(links_df, ["half"])
        plan = get_executed_plan(ranking.weighted_pagerank(graph, steps=1))
        assert not graph.papers.is_small
    assert "BroadcastHashJoin [half" in plan and "SortMergeJoin [half" not in plan


def test_link_weights_checkpoints_deduplicated_links(
    spark, odd_dir, as_if_huge, monkeypatch
):
    row_counts = []
    monkeypatch.setattr(
        "tallyrank.operators.graph.checkpoint",
        lambda df: row_counts.append(df.count()) or df,
    )
    link_feed.link_weights(spark, odd_dir)
    assert (
        max(row_counts)
        == inputs.read_feed_links(spark, odd_dir)
        .select("citing_id", "cited_id")
        .distinct()
        .count()
    )


def test_repeat_rows_distributes_copies_across_partitions(spark, as_if_huge):
    copies_df = repeat_rows(spark.createDataFrame([(101,)], "n bigint"), "n", most=101)
    copy_numbers, partition_ids = zip(
        *copies_df.selectExpr("copy_no", "spark_partition_id()").collect()
    )
    assert sorted(copy_numbers) == list(range(101)) and len(set(partition_ids)) == 4


def test_running_offsets_accumulate_across_chunks(spark, as_if_huge):
    offsets_df = running_offsets(
        spark.range(500).selectExpr("-id AS key", "id % 7 AS size"), ["key"], "size"
    )
    assert sorted(offsets_df.collect()) == sorted(
        (-i, i % 7, sum(j % 7 for j in range(i + 1, 500))) for i in range(500)
    )


def test_workspace_cleans_up_only_its_own_tables(spark):
    with scratch.workspace(spark) as write_temp_table:
        temp_df = write_temp_table(spark.range(3))
        temp_file = Path(urlparse(temp_df.inputFiles()[0]).path)
        result_df = scratch.write_table(temp_df)
        assert temp_file.exists()
    assert not temp_file.exists() and result_df.count() == 3
