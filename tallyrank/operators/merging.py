"""Merge publisher updates into the paper, link and citation count tables.

The latest record per paper takes precedence: dump records sort first, then updates by ``issued_at``
and ``update_id``. Each row stores these ordering columns, and withdrawn papers are kept as tombstones.
Merges are therefore idempotent and tolerate out-of-order updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.operators.papers import (
    build_citation_edges,
    get_latest_per_paper,
    parse_papers,
    split_entries,
)
from tallyrank.scratch import checkpoint, materialize_with_metrics
from tallyrank.sources.versioned import KeyedTable

_STATE_SCHEMA = (
    "paper_id string, issued_at timestamp_ntz, update_id bigint, withdrawn boolean"
)


def dump_versions(entries: DataFrame) -> DataFrame:
    """Return each paper's latest dump record, with a null ``update_id`` so that it sorts before any update."""
    latest = get_latest_per_paper(
        parse_papers(split_entries(entries)),
        ["entry_no", "record_no"],
        ["title", "refs"],
    )
    defaults = (
        "CAST(NULL AS timestamp_ntz) AS issued_at",
        "bigint(NULL) AS update_id",
        "false AS withdrawn",
    )
    return latest.selectExpr("paper_id", *defaults, "title", "refs")


def delivered_versions(updates: DataFrame) -> DataFrame:
    """Return each paper's latest record in ``updates``, with the same schema as `dump_versions`."""
    records = parse_papers(split_entries(updates))
    order_cols = ["issued_at", "update_id", "record_no"]
    return get_latest_per_paper(
        records, order_cols, ["withdrawn", "title", "refs"]
    ).drop("record_no")


def _upsert_newer(table: KeyedTable, records: DataFrame) -> None:
    """Upsert the ``records`` that are new or newer than the existing rows. Skip the commit if there are none."""
    version = table.changes.next_version()
    if version == 0:
        table.upsert(records, version)
        return
    records = checkpoint(records)
    existing = table.read(matching=records).selectExpr(
        "paper_id", "struct(issued_at, update_id) AS stored"
    )
    newer = records.join(existing, "paper_id", "left").where(
        "stored IS NULL OR stored < struct(issued_at, update_id)"
    )
    newer, metrics = materialize_with_metrics(newer, n_rows="count(*)")
    if metrics["n_rows"]:
        table.upsert(newer, version)


class PaperStore:
    """Stores the current record of every paper."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark,
            path,
            f"{_STATE_SCHEMA}, title string, refs array<string>",
            ["paper_id"],
        )

    def merge(self, records: DataFrame) -> None:
        """Insert, update and soft-delete papers in one atomic commit."""
        _upsert_newer(self.table, records)

    def papers(self, as_of: int | None = None) -> DataFrame:
        """Return the papers that are not withdrawn as of table version ``as_of`` (default: latest)."""
        return self.table.read(as_of).where("NOT withdrawn")


class CitationStore:
    """Stores the current links, as one adjacency list per citing paper, and each paper's citation count."""

    def __init__(self, spark: SparkSession, path: str):
        self.link_lists = KeyedTable(
            spark, f"{path}/links", f"{_STATE_SCHEMA}, refs array<string>", ["paper_id"]
        )
        self.in_degrees = KeyedTable(
            spark,
            f"{path}/in_degrees",
            "paper_id string, in_degree bigint",
            ["paper_id"],
        )

    def links(self) -> DataFrame:
        """Return one row per current link."""
        return build_citation_edges(self.link_lists.read().where("NOT withdrawn"))

    def merge(self, records: DataFrame) -> None:
        """Replace the links of the given papers and incrementally update the affected citation counts.

        Each version of the counts is derived from the same version of the links, so if a run fails
        between the two commits, the next run backfills the missing counts.
        """
        _upsert_newer(self.link_lists, records)
        for version in range(
            self.in_degrees.changes.next_version(),
            self.link_lists.changes.next_version(),
        ):
            self.in_degrees.upsert(self._changed_counts(version), version)

    def _changed_counts(self, version: int) -> DataFrame:
        def build_deltas(link_lists: DataFrame, sign: int) -> DataFrame:
            return link_lists.where("NOT withdrawn").selectExpr(
                "explode(refs) AS paper_id", f"{sign}L AS change"
            )

        added = self.link_lists.changes.read(version)
        replaced = self.link_lists.read(version - 1, matching=added)
        deltas = (
            build_deltas(added, 1).union(build_deltas(replaced, -1)).groupBy("paper_id")
        )
        deltas = checkpoint(
            deltas.agg(F.expr("sum(change) AS change")).where("change <> 0")
        )
        counts = deltas.join(
            self.in_degrees.read(version - 1, matching=deltas), "paper_id", "left"
        )
        return counts.selectExpr(
            "paper_id", "coalesce(in_degree, 0) + change AS in_degree"
        )

    def changed_since(self, version: int) -> DataFrame:
        """Return the papers whose current citation count differs from their count at ``version``."""
        counts = self.in_degrees.changes.read_all().groupBy("paper_id")
        comparison = counts.agg(
            F.expr(
                f"coalesce(max_by(in_degree, _version) FILTER (WHERE _version <= {version}), 0) AS old_in_degree"
            ),
            F.expr("max_by(in_degree, _version) AS new_in_degree"),
        )
        return comparison.where("old_in_degree <> new_in_degree")
