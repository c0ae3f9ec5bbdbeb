"""Jobs that apply incremental updates to the stored papers, citation counts and top ten.

Each job can be rerun on the same ``out_dir``, after a failure or when new updates arrive.
A rerun parses only unprocessed files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.operators.graph import CitationGraph
from tallyrank.operators.merging import (
    CitationStore,
    PaperStore,
    delivered_versions,
    dump_versions,
)
from tallyrank.operators.papers import build_citation_edges
from tallyrank.operators.ranking import top_k_ranks, weighted_pagerank
from tallyrank.scratch import checkpoint, new_scratch_path
from tallyrank.sources.ledger import FileLedger
from tallyrank.sources.reports import write_top_papers
from tallyrank.sources.tables import BIB_DUMP, BIB_UPDATES
from tallyrank.sources.versioned import VersionedFolder, VersionedTable

_DUMP_VERSION = 0
_RANKED_PAPERS_SCHEMA = (
    "paper_id string, title string, in_degree bigint, page_rank double"
)


def _merge_new_updates(
    store: PaperStore | CitationStore, spark: SparkSession, data_dir: str, out_dir: str
) -> None:
    dump_ledger, updates_ledger = (
        FileLedger(spark, f"{out_dir}/taken/{table.name}", table)
        for table in (BIB_DUMP, BIB_UPDATES)
    )
    dump_ledger.take_new(
        data_dir, lambda entries, _: store.merge(dump_versions(entries))
    )
    updates_ledger.take_new(
        data_dir, lambda updates, _: store.merge(delivered_versions(updates))
    )


def paper_table_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load one row per paper from the dump, upsert the updates, and return the papers that are not withdrawn."""
    out_dir = out_dir or new_scratch_path(spark, "paper-store")
    store = PaperStore(spark, f"{out_dir}/papers")
    _merge_new_updates(store, spark, data_dir, out_dir)
    return store.papers().selectExpr(
        "paper_id", "title", "array_join(refs, ',') AS paper_references", "update_id"
    )


def in_degree_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the dump's citation edges and in-degrees, apply the updates, and return the in-degrees that changed."""
    out_dir = out_dir or new_scratch_path(spark, "citation-store")
    store = CitationStore(spark, out_dir)
    _merge_new_updates(store, spark, data_dir, out_dir)
    return store.changed_since(_DUMP_VERSION)


def _rank_versions(
    store: PaperStore, versions: set[int], ranks_table: VersionedTable
) -> None:
    """Compute and write PageRank for the versions missing from ``ranks_table``, batching them into the same joins."""
    if missing_versions := sorted(versions - set(ranks_table.versions(versions))):
        papers = reduce(
            DataFrame.union,
            (store.papers(v).withColumn("version", F.lit(v)) for v in missing_versions),
        )
        ranks = weighted_pagerank(
            CitationGraph.from_links(
                build_citation_edges(papers, ["version"]), ["version"]
            )
        )
        ranked_papers = checkpoint(
            ranks.join(
                papers.select("version", "paper_id", "title"), ["version", "paper_id"]
            )
        )
        for version in missing_versions:
            ranks_table.write(ranked_papers.where(f"version = {version}"), version)


def top_papers_after_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Return the top ``k`` papers after the updates, with their position and PageRank before the updates.

    Each version of the paper table is ranked and reported once. ``reports/CURRENT`` points to the latest report.
    """
    out_dir = out_dir or new_scratch_path(spark, "top-after-updates")
    store = PaperStore(spark, f"{out_dir}/papers")
    _merge_new_updates(store, spark, data_dir, out_dir)
    (latest_version,) = store.table.changes.latest()
    ranks_table = VersionedTable(spark, f"{out_dir}/ranks", _RANKED_PAPERS_SCHEMA)
    _rank_versions(store, {_DUMP_VERSION, latest_version}, ranks_table)
    old_top, new_top = (
        checkpoint(top_k_ranks(ranks_table.read(version), k))
        for version in (_DUMP_VERSION, latest_version)
    )

    reports = VersionedFolder(spark, f"{out_dir}/reports")
    reports.commit(
        _DUMP_VERSION, lambda version_dir: write_top_papers(old_top, version_dir)
    )
    reports.commit(
        latest_version, lambda version_dir: write_top_papers(new_top, version_dir)
    )
    reports.point_to_latest()

    old_ranks = ranks_table.read(_DUMP_VERSION).join(
        F.broadcast(new_top), "paper_id", "left_semi"
    )
    return (
        new_top.join(
            F.broadcast(old_top.selectExpr("paper_id", "place AS old_place")),
            "paper_id",
            "left",
        )
        .join(
            F.broadcast(old_ranks.selectExpr("paper_id", "page_rank AS old_rank")),
            "paper_id",
            "left",
        )
        .select(
            "place",
            "paper_id",
            "title",
            "in_degree",
            "page_rank",
            "old_place",
            "old_rank",
        )
    )
