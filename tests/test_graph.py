"""Tests for graph jobs with no SQL equivalent and for PageRank edge cases."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyrank.operators import ranking
from tallyrank.operators.components import connected_components
from tallyrank.operators.graph import CitationGraph
from tallyrank.plans import influence, influence_sql, link_feed
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.handmade import write_tables


def _read_citation_rows(data_dir):
    rows = pq.read_table(f"{data_dir}/citation_links.parquet").to_pylist()
    return [row for row in rows if row["citing_id"] and row["cited_id"]]


def _read_edges(data_dir):
    return [
        (row["citing_id"], row["cited_id"]) for row in _read_citation_rows(data_dir)
    ]


def _build_graph(spark, edges):
    return CitationGraph.from_links(
        spark.createDataFrame(edges, "citing_id string, cited_id string")
    )


def _find_connected_components(edges):
    components = {paper: {paper} for edge in edges for paper in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return [
        (paper, min(component), len(component))
        for paper, component in components.items()
    ]


def test_pagerank_on_chain_drops_papers_each_iteration(spark):
    graph = _build_graph(spark, [("a", "b"), ("b", "c"), ("c", "d")])
    for steps, expected in (
        (1, [("b", 0.25), ("c", 0.25)]),
        (2, [("c", 0.25)]),
        (3, []),
    ):
        assert_same_rows(
            ranking.weighted_pagerank(graph, steps)
            .select("paper_id", "page_rank")
            .collect(),
            expected,
        )


def test_ranks_equal_to_nine_significant_digits_are_tied(spark):
    rows = [
        ("b", 0.1 + 0.2),
        ("a", 0.3),
        ("d", 1e-5),
        ("c", 9.9999999996e-6),
        ("e", 0.30000001),
    ]
    top_df = ranking.top_k_ranks(
        spark.createDataFrame(rows, "paper_id string, page_rank double"), 4
    )
    assert [row.paper_id for row in top_df.orderBy("place").collect()] == [
        "e",
        "a",
        "b",
        "c",
    ]


def test_converged_ranks_match_linear_system_solution(spark, odd_dir):
    edges = _read_edges(odd_dir)
    papers = sorted({paper for edge in edges for paper in edge})
    out_degree = Counter(a for a, _ in edges)
    in_degree = Counter(b for _, b in edges)
    transition = np.zeros((len(papers), len(papers)))
    for source, target in edges:
        targets = [b for a, b in edges if a == source]
        if out_degree[target]:
            weight = (
                in_degree[target]
                / sum(map(in_degree.get, targets))
                * out_degree[target]
                / sum(out_degree[b] for b in targets)
            )
            transition[papers.index(target), papers.index(source)] += weight
    exact = np.linalg.solve(
        np.eye(len(papers)) - 0.85 * transition,
        np.full(len(papers), 0.15 / len(papers)),
    )
    ranks = dict(influence.weighted_pagerank_converged(spark, odd_dir).collect())
    assert ranks == pytest.approx(dict(zip(papers, exact)), rel=1e-4)


def test_pagerank_raises_when_not_converged(spark):
    with pytest.raises(ranking.NotConvergedError):
        ranking.converged_pagerank(
            _build_graph(spark, [("a", "b"), ("b", "c"), ("c", "b")]), max_steps=3
        )


def test_interrupted_pagerank_resumes_from_last_committed_step(
    spark, odd_dir, tmp_path
):
    influence.resumable_rank_steps(spark, odd_dir, str(tmp_path), steps=3)
    committed_mtimes = {
        path: path.stat().st_mtime_ns
        for path in (tmp_path / "ranks").rglob("*.parquet")
    }
    uncommitted_dir = tmp_path / "ranks" / "0000000004-stopped"
    uncommitted_dir.mkdir()
    # Simulate a truncated Parquet file left by a killed writer.
    (uncommitted_dir / "part-00000.parquet").write_bytes(b"PAR1")

    resumed_df = influence.resumable_rank_steps(spark, odd_dir, str(tmp_path))
    assert_matches_sql(resumed_df, influence_sql.RANK_STEP_TOTALS, odd_dir)
    assert {
        path: path.stat().st_mtime_ns for path in committed_mtimes
    } == committed_mtimes
    assert len(list((tmp_path / "ranks").iterdir())) == 12


def test_connected_components_match_reference_on_edge_cases(
    spark, odd_dir, either_size
):
    assert_same_rows(
        link_feed.citation_components(spark, odd_dir).collect(),
        _find_connected_components(_read_edges(odd_dir)),
    )


def test_long_chain_forms_single_component(spark):
    edges = [(f"{i:04d}", f"{i + 1:04d}")[:: 1 if i % 3 else -1] for i in range(600)]
    assert_same_rows(
        connected_components(_build_graph(spark, edges)).collect(),
        _find_connected_components(edges),
    )


def test_papers_with_only_self_loops_form_singleton_components(spark):
    components_df = connected_components(_build_graph(spark, [("a", "a"), ("b", "b")]))
    assert_same_rows(components_df.collect(), [("a", "a", 1), ("b", "b", 1)])


def test_numeric_keys_map_one_to_one_to_paper_ids(spark, odd_dir):
    rows = link_feed.numeric_link_keys(spark, odd_dir).collect()
    assert {(row.citing_id, row.cited_id): row.n_links for row in rows} == Counter(
        _read_edges(odd_dir)
    )
    id_key_pairs = {(row.citing_id, row.citing_key) for row in rows} | {
        (row.cited_id, row.cited_key) for row in rows
    }
    assert (
        len(id_key_pairs)
        == len({paper for paper, _ in id_key_pairs})
        == len({key for _, key in id_key_pairs})
    )


def test_approx_graph_size_is_within_tolerance(spark, sample_dir):
    edges_by_month = defaultdict(list)
    for row in _read_citation_rows(sample_dir):
        if row["reported_at"]:
            edges_by_month[row["reported_at"].date().replace(day=1)].append(
                (row["citing_id"], row["cited_id"])
            )
    rows = link_feed.approx_graph_size(spark, sample_dir).collect()
    assert {row.month_start: row.n_links for row in rows} == {
        month: len(edges) for month, edges in edges_by_month.items()
    }
    for row in rows:
        cumulative_edges = [
            edge
            for month, edges in edges_by_month.items()
            if month <= row.month_start
            for edge in edges
        ]
        exact = [
            n
            for edges in (edges_by_month[row.month_start], cumulative_edges)
            for n in (len(set(sum(edges, ()))), len(set(edges)))
        ]
        assert row[2:] == pytest.approx(exact, rel=0.03)


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    cited_ids = (
        ["just enough"] * 200
        + ["too few"] * 99
        + ["hub"] * 66_701
        + [f"rare{i}" for i in range(133_000)]
    )
    random.Random(0).shuffle(cited_ids)
    data_dir = write_tables(
        tmp_path,
        citation_links=[
            (i, "source", paper, None) for i, paper in enumerate(cited_ids)
        ],
    )
    heavy_hitters = link_feed.approx_most_cited(spark, data_dir).collect()
    assert {row.n_links for row in heavy_hitters} == {200_000}
    assert dict(row[:2] for row in heavy_hitters) == pytest.approx(
        {"hub": 66_701, "just enough": 200}, abs=50
    )


def test_heavy_hitters_include_all_cited_papers_for_small_feed(
    spark, odd_dir, empty_dir
):
    for data_dir in (odd_dir, empty_dir):
        citation_counts = Counter(target for _, target in _read_edges(data_dir))
        expected = [
            (paper, count, citation_counts.total())
            for paper, count in citation_counts.items()
        ]
        assert_same_rows(
            link_feed.approx_most_cited(spark, data_dir).collect(), expected
        )
