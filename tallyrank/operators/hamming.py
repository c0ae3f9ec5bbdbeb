"""Hamming radius search over bit patterns using equi-joins, with a per-probe cost bounded regardless of table size.

For a small radius, every pattern within the radius is enumerated and looked up. For a larger radius
there are too many, so candidates are built byte by byte by traversing a trie of the indexed patterns'
prefixes. In both cases, the work per probe is bounded by the size of its Hamming ball.

These joins suit a single pattern set that is small enough to broadcast. Otherwise they would shuffle
hundreds of rows per probe, so probes and patterns are co-partitioned into bounded tiles and candidates
are generated within each tile.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.functions.close_pairs import find_close_pairs
from tallyrank.operators.joins import Lookup
from tallyrank.operators.tiling import rebatch_pairs, paired, tiled_join
from tallyrank.scratch import checkpoint, write_table

# With 32 features, a Hamming ball of this radius contains 529 patterns.
ENUMERATION_RADIUS = 2


def _node(pattern: str, n_bits: int | str) -> str:
    """Return SQL for the trie node ID of a pattern's lowest ``n_bits`` bits."""
    return f"{pattern} & (shiftleft(1L, {n_bits}) - 1) | shiftleft(1L, {n_bits})"


def _merge_ties(
    probes: pa.Table, rows: pa.Table, probe: np.ndarray, row: np.ndarray
) -> pa.Table:
    """Collapse consecutive pairs with the same probe and distance into the first one, summing their class counts."""
    distances = np.bitwise_count(
        probes["pattern"].to_numpy()[probe] ^ rows["neighbor_pattern"].to_numpy()[row]
    )
    run_starts = np.flatnonzero(np.diff(64 * probe + distances, prepend=-1))
    merged = paired(probes, rows, probe[run_starts], row[run_starts])
    for name in ("negatives", "positives"):
        sums = pa.array(
            np.add.reduceat(rows[name].take(row).fill_null(0).to_numpy(), run_starts),
            rows[name].type,
        )
        merged = merged.set_column(
            probes.num_columns + rows.column_names.index(name), name, sums
        )
    return merged


@dataclass(frozen=True)
class HammingIndex:
    """A Hamming search index over materialized rows in which ``neighbor_pattern`` is unique per ``by`` group.

    A search may stop before the full radius, at the distance within which it has found ``enough`` training
    rows. The ``negatives`` and ``positives`` counts are only required for this early stopping. If
    ``merges_ties`` is also set, a tile may merge equidistant neighbors into one row with summed counts.
    """

    patterns: Lookup
    by: tuple[str, ...]
    enough: float = math.inf
    merges_ties: bool = False

    @classmethod
    def build(
        cls, rows: DataFrame, by: Sequence[str] = (), **aggregates: str
    ) -> HammingIndex:
        """Index rows by ``pattern``. Results of the SQL ``aggregates`` are stored in ``patterns.measured``."""
        renamed = rows.withColumnRenamed("pattern", "neighbor_pattern")
        used_bits = "coalesce(bit_or(neighbor_pattern), 0)"
        return cls(
            Lookup.of(
                renamed,
                write_table if by else checkpoint,
                used_bits=used_bits,
                **aggregates,
            ),
            tuple(by),
        )

    @property
    def is_tiled(self) -> bool:
        """Whether searches use a tiled join instead of broadcast joins."""
        return bool(self.by) or not self.patterns.is_small

    def within(self, probes: DataFrame, radius: int) -> DataFrame:
        """Join each probe's ``pattern`` to the rows in its group with Hamming distance ``dist2 <= radius``."""
        pairs = self.candidates(probes, radius).selectExpr(
            "*", "bit_count(pattern ^ neighbor_pattern) AS dist2"
        )
        return pairs.where(f"dist2 <= {radius}")

    def candidates(self, probes: DataFrame, radius: int) -> DataFrame:
        """Return the candidate pairs that `within` filters by distance."""
        if self.is_tiled:
            return self._tiled(probes, radius)
        return (
            self._listed(probes, radius)
            if radius <= ENUMERATION_RADIUS
            else self._descended(probes, radius)
        )

    @property
    def _used_bits(self) -> int:
        return self.patterns.measured["used_bits"]

    @property
    def _last_byte(self) -> int:
        """The bit offset of the most significant byte in use."""
        return max(self._used_bits.bit_length() - 1, 0) // 8 * 8

    @cached_property
    def _trie(self) -> Lookup:
        """A lookup from each ``_node`` before the last byte to the possible values of its next byte."""
        levels = self.patterns.rows.selectExpr(
            "*", f"explode(sequence(0, {self._last_byte - 8}, 8)) AS n_bits"
        )
        nodes = levels.groupBy(
            *self.by, F.expr(f"{_node('neighbor_pattern', 'n_bits')} AS _node")
        )
        return Lookup.of(
            nodes.agg(
                F.expr(
                    "collect_set(shiftright(neighbor_pattern, n_bits) & 255) AS _bytes_below"
                )
            )
        )

    def _tiled(self, probes: DataFrame, radius: int) -> DataFrame:
        min_neighbors = self.enough
        merges_ties = self.merges_ties
        count_cols = () if min_neighbors == math.inf else ("negatives", "positives")

        def join_tile(tile_probes: pa.Table, rows: pa.Table) -> Iterator[pa.Table]:
            weights = sum(
                (rows[name].to_numpy() for name in count_cols), np.zeros(len(rows))
            )
            probe_bits = tile_probes["pattern"].to_numpy()
            row_bits = rows["neighbor_pattern"].to_numpy()
            for probe, row in rebatch_pairs(
                find_close_pairs(probe_bits, row_bits, radius, weights, min_neighbors)
            ):
                yield (_merge_ties if merges_ties else paired)(
                    tile_probes, rows, probe, row
                )

        return tiled_join(
            probes,
            self.patterns.rows,
            self.by,
            ("pattern", "neighbor_pattern"),
            join_tile,
        )

    def _listed(self, probes: DataFrame, radius: int) -> DataFrame:
        bits = [
            1 << bit
            for bit in range(self._used_bits.bit_length())
            if self._used_bits >> bit & 1
        ]
        masks = ",".join(
            str(sum(subset))
            for n_flips in range(radius + 1)
            for subset in combinations(bits, n_flips)
        )
        exploded = probes.selectExpr(
            "*", f"explode(CAST(split('{masks}', ',') AS array<bigint>)) AS _flips"
        )
        exploded = exploded.selectExpr(
            *probes.columns,
            f"(pattern & {self._used_bits}L) ^ _flips AS neighbor_pattern",
        )
        # Probes are distinct, so the number of rows per join key is bounded by the size of the Hamming ball.
        return exploded.join(self.patterns.join_side, [*self.by, "neighbor_pattern"])

    def _descended(self, probes: DataFrame, radius: int) -> DataFrame:
        join_keys = [*self.by, "_node"]
        frontier = probes.selectExpr("*", "0L AS _prefix")
        for n_bits in range(0, self._last_byte, 8):
            children = self._trie.join_to(
                frontier.selectExpr("*", f"{_node('_prefix', n_bits)} AS _node"),
                join_keys,
            )
            children = children.selectExpr("*", "explode(_bytes_below) AS _byte")
            frontier = children.selectExpr(
                *probes.columns, f"_prefix | shiftleft(_byte, {n_bits}) AS _prefix"
            )
            frontier = frontier.where(
                f"bit_count((pattern ^ _prefix) & {(1 << n_bits + 8) - 1}L) <= {radius}"
            )
        leaves = self.patterns.rows.selectExpr(
            "*", f"{_node('neighbor_pattern', self._last_byte)} AS _node"
        )
        leaf_probes = frontier.selectExpr(
            *probes.columns, f"{_node('_prefix', self._last_byte)} AS _node"
        )
        return (
            self.patterns.bounding(leaves).join_to(leaf_probes, join_keys).drop("_node")
        )
