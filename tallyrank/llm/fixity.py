"""Audit replicas of WARC archives with Merkle trees (Merkle 1987).

Each archive has a tree whose leaves are its records. A level-0 node hashes the records that start
in a 64 KiB range, and each higher node hashes 16 ranges from the level below, in order. Each site
builds a manifest from its own replica. The audit compares the roots, then descends only into
mismatched branches to locate the affected records.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrank.llm.warc import RECORDS_SCHEMA, scan_records
from tallyrank.operators.joins import Lookup
from tallyrank.scratch import write_table

# Per-level right shift that maps a child's position to its parent's. The last level is the root.
_LEVEL_BITS = (16, 4, 4, 4, 63)
ROOT_LEVEL = len(_LEVEL_BITS) - 1


@dataclass(frozen=True)
class Manifest:
    """The stored Merkle trees for all archives in one replica."""

    spark: SparkSession
    path: str

    @classmethod
    def build(cls, spark: SparkSession, replica_dir: str, path: str) -> Manifest:
        """Scan the archives under ``replica_dir`` in full and write a new manifest to ``path``."""
        children_df = write_table(scan_records(spark, replica_dir), f"{path}/records")
        children_df = children_df.withColumnRenamed("offset", "position")
        sorted_expr = "sort_array(collect_list(struct(position, digest)))"
        payload = f"concat_ws(',', transform({sorted_expr}, child -> concat(child.position, ':', hex(child.digest))))"
        for level, shift in enumerate(_LEVEL_BITS):
            by_parent = children_df.groupBy(
                "archive", F.shiftright("position", shift).alias("parent")
            )
            nodes_df = by_parent.agg(
                F.expr(f"unhex(sha2(concat('{level}/', {payload}), 256))")
            )
            children_df = write_table(
                nodes_df.toDF("archive", "position", "digest"), f"{path}/level-{level}"
            )
        return cls(spark, path)

    def records(self) -> DataFrame:
        """Read the leaf records, as produced by `scan_records`."""
        return self.spark.read.schema(RECORDS_SCHEMA).parquet(f"{self.path}/records")

    def nodes(self, level: int) -> DataFrame:
        """Read the ``archive``, ``position`` and ``digest`` of the nodes at ``level``."""
        schema = "archive string, position bigint, digest binary"
        return self.spark.read.schema(schema).parquet(f"{self.path}/level-{level}")


def _union_manifests(
    manifests: Mapping[str, Manifest], read_table: Callable[[Manifest], DataFrame]
) -> DataFrame:
    dfs = (
        read_table(manifest).withColumn("replica_no", F.lit(i))
        for i, manifest in enumerate(manifests.values())
    )
    return reduce(lambda acc, df: acc.union(df), dfs)


def _compare_nodes(nodes_df: DataFrame, n_replicas: int) -> DataFrame:
    replicas_agree = F.expr(
        f"count(*) = {n_replicas} AND min(digest) = max(digest) AS agree"
    )
    return nodes_df.groupBy("archive", "position").agg(
        replicas_agree, F.expr("min(digest) AS digest")
    )


def _filter_children(
    children_df: DataFrame, position_col: str, level: int, parents: Lookup
) -> DataFrame:
    """Keep the rows of ``children_df`` whose parent node at ``level`` is in ``parents``."""
    with_parent_df = children_df.withColumn(
        "parent", F.shiftright(position_col, _LEVEL_BITS[level])
    )
    return with_parent_df.join(
        parents.join_side.toDF("archive", "parent"), ["archive", "parent"], "left_semi"
    )


def compare_roots(manifests: Mapping[str, Manifest]) -> DataFrame:
    """For each ``archive`` in any replica, report whether all replicas ``agree`` and, if so, its hex ``root`` hash."""
    roots_df = _compare_nodes(
        _union_manifests(manifests, lambda manifest: manifest.nodes(ROOT_LEVEL)),
        len(manifests),
    )
    return roots_df.selectExpr(
        "archive", "agree", "IF(agree, lower(hex(digest)), NULL) AS root"
    )


def find_differing_ranges(manifests: Mapping[str, Manifest]) -> Lookup:
    """Return the ``archive`` and ``position`` of the lowest mismatched nodes, skipping subtrees that match."""
    mismatches = None
    for level in range(ROOT_LEVEL, -1, -1):
        nodes_df = _union_manifests(
            manifests, lambda manifest, level=level: manifest.nodes(level)
        )
        if mismatches is not None:
            nodes_df = _filter_children(nodes_df, "position", level + 1, mismatches)
        mismatches = Lookup.of(
            _compare_nodes(nodes_df, len(manifests))
            .where("NOT agree")
            .select("archive", "position")
        )
        if not mismatches.n_rows:
            break
    return mismatches


def audit_replicas(manifests: Mapping[str, Manifest]) -> DataFrame:
    """Compare replicas and return one row per fault.

    Output columns: ``replica``, ``archive``, ``finding``, ``offset``, ``length``, ``record_id``, ``repair_from``.

    ``manifests`` maps replica names to manifests. The expected version of a record is chosen by majority
    vote. Ties prefer a present record over a missing one, then the replica listed first.

    A record is reported as ``missing``, ``altered``, ``moved`` to another offset or ``unexpected``. Bytes that
    do not parse as a record are ``unreadable``. Offset and length refer to the faulty replica, or to the
    ``repair_from`` replica for a missing record. Identical replicas, including empty ones, produce no rows.
    """
    if not manifests:
        raise ValueError("an audit needs at least one replica")
    leaves_df = _filter_children(
        _union_manifests(manifests, Manifest.records),
        "offset",
        0,
        find_differing_ranges(manifests),
    )
    occurrence = F.row_number().over(
        Window.partitionBy("archive", "record_id", "replica_no").orderBy("offset")
    )
    records_df = leaves_df.where("record_id IS NOT NULL").withColumn(
        "occurrence", occurrence
    )
    copies = F.expr(
        "map_from_entries(collect_list(struct(replica_no, struct(digest, offset, length)))) AS copies"
    )
    replica_ids = f"sequence(0, {len(manifests) - 1})"
    rank_key = f"""struct(
        -size(filter({replica_ids}, other -> copies[other].digest <=> copies[own].digest)), copies[own] IS NULL,
        -size(filter({replica_ids}, other -> copies[other] <=> copies[own])), own)"""
    consensus_df = records_df.groupBy("archive", "record_id", "occurrence").agg(copies)
    consensus_df = consensus_df.selectExpr(
        "*", f"array_min(transform({replica_ids}, own -> {rank_key})).own AS winner"
    )
    comparison_df = consensus_df.selectExpr(
        "*", f"explode({replica_ids}) AS replica_no"
    )
    comparison_df = comparison_df.selectExpr(
        "*", "copies[replica_no] AS found", "copies[winner] AS expected"
    )
    finding_expr = """CASE WHEN found IS NULL THEN 'missing' WHEN expected IS NULL THEN 'unexpected'
        WHEN found.digest = expected.digest THEN 'moved' ELSE 'altered' END AS finding"""
    faults_df = comparison_df.where("NOT found <=> expected").selectExpr(
        "replica_no",
        "archive",
        finding_expr,
        "coalesce(found, expected).offset AS offset",
        "coalesce(found, expected).length AS length",
        "record_id",
        "IF(expected IS NULL, NULL, winner) AS winner",
    )
    unreadable_df = leaves_df.where("record_id IS NULL").selectExpr(
        "replica_no",
        "archive",
        "'unreadable'",
        "offset",
        "length",
        "record_id",
        "int(NULL)",
    )
    names = F.lit(list(manifests))
    return faults_df.union(unreadable_df).select(
        names[F.col("replica_no")].alias("replica"),
        *faults_df.columns[1:-1],
        names[F.col("winner")].alias("repair_from"),
    )
