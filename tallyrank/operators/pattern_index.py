"""Join leaf and rule conditions with the bit patterns that match them exactly or within a Hamming radius.

Scoring a tree and scoring a rule set use the same lookup: find the patterns that differ from
``value`` in at most ``radius`` of the bits in ``mask``. The patterns are sorted and split into bounded
blocks, and the blocks into boxes of sixteen. A whole block or box can be pruned using the bits that
its patterns share. A condition still checks every box in the remaining blocks, so this suits
models with few conditions. Larger models use a tiled join, which routes each condition to only
the patterns that it can match. Neighbour search uses `tallyrank.operators.hamming`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.functions.matching import find_near_matches, build_regions
from tallyrank.functions.subtrees import TOLERANCE
from tallyrank.operators.joins import Lookup
from tallyrank.operators.tiling import JoinTile, rebatch_pairs, paired, tiled_join
from tallyrank.settings import BLOCK_PATTERNS, TASK_PATTERNS, get_shuffle_partitions

MAX_FEATURES = 63
ALL_FEATURES = (1 << MAX_FEATURES) - 1

_PATTERNS_PER_BOX = 16
# The lowest two bits split the patterns into four sections, used as the first join key for probes.
_SECTION_BITS = 0b11
_TRIALS_PER_WORD = 63


def _may_match_sql(and_bits: str, or_bits: str) -> str:
    """Return a SQL predicate for whether a probe may match patterns with the given bitwise AND and OR."""
    return f"bit_count((value & ~({or_bits}) | ~value & ({and_bits})) & mask) <= radius"


def _to_int64_arrays(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy().astype(np.int64) for name in names]


def _find_near_pairs(probes: pa.Table, rows: pa.Table) -> Iterator[pa.Table]:
    """Yield the (probe, row) pairs in one tile that match within the probe's radius."""
    valid_probes = (
        probes.select(["radius", "mask", "value"])
        .append_column("at", [np.arange(len(probes))])
        .drop_null()
    )
    (patterns,), (radii, masks, values, original_idx) = _to_int64_arrays(
        rows, "pattern"
    ), _to_int64_arrays(valid_probes, *valid_probes.column_names)
    for radius in np.unique(radii).tolist():
        selected = np.flatnonzero(radii == radius)
        for probe_idx, row_idx in rebatch_pairs(
            find_near_matches(masks[selected], values[selected], patterns, radius)
        ):
            yield paired(probes, rows, original_idx[selected[probe_idx]], row_idx)


def _sum_matched_counts(
    counts: Sequence[str], conditions: pa.Table, rows: pa.Table
) -> Iterator[pa.Table]:
    """Yield one tile's partial sums for `PatternIndex.matched_counts`."""
    (patterns, *weights), masks_and_values = _to_int64_arrays(
        rows, "pattern", *counts
    ), _to_int64_arrays(conditions, "mask", "value")
    sums = np.zeros((len(counts), len(conditions)), np.int64)
    for condition_idx, row_idx in find_near_matches(
        *masks_and_values, patterns, radius=0
    ):
        for total, weight in zip(sums, weights, strict=True):
            np.add.at(total, condition_idx, weight.take(row_idx))
    yield pa.table([*conditions.columns, *sums], [*conditions.column_names, *counts])


def _sum_trial_votes(
    model: Sequence[str], leads: Sequence[str], voters: pa.Table, rows: pa.Table
) -> Iterator[pa.Table]:
    """Yield one tile's vote totals per trial, for one pattern region and one model kind at a time."""
    voters = voters.drop_null()
    (patterns,), (kinds, *masks_and_values) = _to_int64_arrays(
        rows, "pattern"
    ), _to_int64_arrays(voters, model[-1], "mask", "value")
    model_tables = [voters.filter(kinds == kind) for kind in np.unique(kinds)]
    model_arrays = [
        (
            *_to_int64_arrays(table, "mask", "value", "trial_no"),
            table["vote"].to_numpy(),
        )
        for table in model_tables
    ]
    for region in build_regions(patterns, *masks_and_values, radius=0):
        shape = len(leads), len(region.members)
        for table, (masks, values, trial_nos, votes) in zip(
            model_tables, model_arrays, strict=True
        ):
            sums, is_unmatched = np.zeros(shape), np.ones(shape, bool)
            for voter_idx, member_idx in region.near_places(masks, values, radius=0):
                flat_idx = (trial_nos.take(voter_idx) - 1) * shape[1] + member_idx
                np.add.at(sums.ravel(), flat_idx, votes.take(voter_idx))
                is_unmatched.ravel()[flat_idx] = False
            matched_idx = np.flatnonzero(~is_unmatched.all(axis=0))
            keys = paired(
                table.select(model),
                rows,
                np.zeros_like(matched_idx),
                region.members[matched_idx],
            )
            totals = [
                pa.array(total[matched_idx], mask=null_mask[matched_idx])
                for total, null_mask in zip(sums, is_unmatched, strict=True)
            ]
            yield pa.table([*keys.columns, *totals], [*keys.column_names, *leads])


def group_trials_by_word(n_trials: int) -> list[tuple[int, ...]]:
    """Return the ``trial_no`` values stored in each word of a trial bitset, least significant bit first."""
    return list(batched(range(1, n_trials + 1), _TRIALS_PER_WORD))


def _vote_bitsets_sql(n_trials: int) -> dict[str, str]:
    """Return SQL that builds the bitsets of `PatternIndex.ballots` from the vote totals ``lead_<trial_no>``."""
    return {
        f"{name}_{word}": " | ".join(
            f"IF(lead_{t} {predicate}, {1 << bit}L, 0L)"
            for bit, t in enumerate(trial_nos)
        )
        for name, predicate in (("spoke", "IS NOT NULL"), ("ayes", f"> {TOLERANCE}"))
        for word, trial_nos in enumerate(group_trials_by_word(n_trials))
    }


def _compute_vote_bitsets(
    model: Sequence[str], leads: Sequence[str], voters: pa.Table, rows: pa.Table
) -> Iterator[pa.Table]:
    """Yield the bitsets of `PatternIndex.ballots` for a tile that contains only complete trials."""
    for vote_totals in _sum_trial_votes(model, leads, voters, rows):
        sums = np.column_stack([vote_totals[name].to_numpy() for name in leads])
        bitsets = vote_totals.drop_columns(leads)
        for name, is_set in (("spoke", ~np.isnan(sums)), ("ayes", sums > TOLERANCE)):
            for word, trial_nos in enumerate(group_trials_by_word(len(leads))):
                bits = is_set[:, trial_nos[0] - 1 : trial_nos[-1]] @ (
                    1 << np.arange(len(trial_nos))
                )
                bitsets = bitsets.append_column(f"{name}_{word}", [bits])
        yield bitsets


@dataclass(frozen=True)
class PatternIndex:
    """An index of rows by ``pattern``, packed into blocks for the joins in `near` and `matches`."""

    rows: DataFrame
    by: tuple[str, ...]

    @classmethod
    def build(cls, rows: DataFrame, by: Sequence[str] = ()) -> PatternIndex:
        """Index ``rows``, whose patterns must be unique within each group. Other columns are preserved."""
        return cls(rows, tuple(by))

    @cached_property
    def _blocks(self) -> Lookup:
        rows = self.rows
        by = self.by
        spark = self.rows.sparkSession
        member_fields = ", ".join(
            [
                "pattern",
                *(name for name in rows.columns if name not in (*by, "pattern")),
            ]
        )
        sort_keys = [*by, "_section", "pattern"]
        ordered = rows.selectExpr("*", f"pattern & {_SECTION_BITS} AS _section")
        ordered = ordered.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        with_block_ids = ordered.selectExpr(
            "*",
            f"monotonically_increasing_id() DIV {BLOCK_PATTERNS.of(spark)} AS _block",
        )
        packed = with_block_ids.groupBy(*by, "_section", "_block").agg(
            F.expr("bit_and(pattern) AS _all"),
            F.expr("bit_or(pattern) AS _any"),
            F.expr(f"collect_list(struct({member_fields})) AS members"),
        )
        slices_sql = f"transform(sequence(1, size(members), {_PATTERNS_PER_BOX}), i -> slice(members, i, {_PATTERNS_PER_BOX}))"
        box_sql = """struct(aggregate(run, -1L, (bits, m) -> bits & m.pattern) AS _all,
                        aggregate(run, 0L, (bits, m) -> bits | m.pattern) AS _any, run AS _members)"""
        with_boxes = packed.withColumn(
            "_boxes", F.expr(f"transform({slices_sql}, run -> {box_sql})")
        ).drop("members")
        return Lookup.of(with_boxes)

    def near(self, probes: DataFrame, family_keys: Sequence[str] = ()) -> DataFrame:
        """Join ``probes`` (``mask``, ``value``, ``radius``) with the rows in their group that are within the radius.

        ``family_keys`` identifies probes from the same tree, which are colocated in one tile if they fit.
        """
        if n_parts := self._n_parts(probes, family_keys):
            return self._in_tiles(probes, family_keys, n_parts, _find_near_pairs).drop(
                "_family"
            )
        return self._near_in_boxes(
            probes.repartition(get_shuffle_partitions(probes.sparkSession))
            if family_keys
            else probes
        )

    def ballots(self, voters: DataFrame, kind_col: str, n_trials: int) -> DataFrame:
        """Return the trials that voted (``spoke``) and voted positive (``ayes``) per group, kind and matched pattern.

        A trial votes positive if its matching ``vote`` values sum to more than zero. Both results are bitsets, with
        a column such as ``ayes_0`` per word of `group_trials_by_word`. ``voters`` are conditions as for `matches`,
        with a boolean or integer ``kind_col``. A pattern may match hundreds of them, so votes are pre-aggregated
        per tile. Partial sums are shuffled instead of bitsets only if a trial is too large for one tile.
        """
        model = [*self.by, kind_col]
        leads = [f"lead_{trial_no}" for trial_no in range(1, n_trials + 1)]
        voters = voters.selectExpr(
            *model, "trial_no", "mask", "value", "double(vote) AS vote"
        )
        family_keys = [kind_col, "trial_no"]
        index = PatternIndex(self.rows.select(*self.by, "pattern"), self.by)
        n_parts = self._n_parts(voters, family_keys)
        bitset_exprs = _vote_bitsets_sql(n_trials)

        def aggregate_tiles(
            join_tile: Callable, columns: Iterable[str], data_type: str, merge: Callable
        ) -> DataFrame:
            key_ddls = (
                df.schema.toNullable().toDDL()
                for df in (voters.select(*model), self.rows.select("pattern"))
            )
            schema = ", ".join(
                [*key_ddls, *(f"{name} {data_type}" for name in columns)]
            )
            partial_results = index._in_tiles(
                voters, family_keys, n_parts, partial(join_tile, model, leads), schema
            )
            return partial_results.groupBy(*model, "pattern").agg(
                *(merge(name).alias(name) for name in columns)
            )

        if n_parts == 1:
            return aggregate_tiles(
                _compute_vote_bitsets, bitset_exprs, "bigint", F.bit_or
            )
        if n_parts:
            vote_totals = aggregate_tiles(_sum_trial_votes, leads, "double", F.sum)
        else:
            probes = voters.selectExpr("*", "0 AS radius").repartition(
                get_shuffle_partitions(voters.sparkSession)
            )
            sums = (
                F.expr(f"sum(vote) FILTER (WHERE trial_no = {t}) AS {name}")
                for t, name in enumerate(leads, 1)
            )
            vote_totals = (
                self._near_in_boxes(probes).groupBy(*model, "pattern").agg(*sums)
            )
        return vote_totals.selectExpr(
            *model,
            "pattern",
            *(f"{sql} AS {name}" for name, sql in bitset_exprs.items()),
        )

    def matched_counts(self, conditions: DataFrame, counts: Sequence[str]) -> DataFrame:
        """Return ``conditions`` (see `matches`) with partial sums of the integer ``counts`` of their matching rows.

        A pattern matches every node on its path through a tree, so tiles emit sums instead of individual pairs.
        """
        conditions = conditions.dropna(subset=["mask", "value"])
        if not (n_parts := self._n_parts(conditions, ())):
            return self._near_in_boxes(
                conditions.selectExpr("*", "0 AS radius")
            ).select(*conditions.columns, *counts)
        extra_fields = (f"{name} bigint" for name in ("_family", *counts))
        schema = ", ".join([conditions.schema.toNullable().toDDL(), *extra_fields])
        return self._in_tiles(
            conditions, (), n_parts, partial(_sum_matched_counts, counts), schema
        ).drop("_family")

    def _n_parts(self, probes: DataFrame, family_keys: Sequence[str]) -> int:
        """Return the number of parts per probe family for a tiled join, or 0 if there are few enough probes for boxes."""
        spark = probes.sparkSession
        family_sizes = probes.groupBy(*self.by, *family_keys).count()
        group_sizes = family_sizes.groupBy(*self.by).agg(
            F.expr("sum(count) AS n"), F.expr("max(count) AS most")
        )
        max_group_size, max_family_size = group_sizes.selectExpr(
            "coalesce(max(n), 0)", "max(most)"
        ).first()
        return (
            0
            if max_group_size <= BLOCK_PATTERNS.of(spark)
            else max_family_size // TASK_PATTERNS.of(spark) + 1
        )

    def _in_tiles(
        self,
        probes: DataFrame,
        family_keys: Sequence[str],
        n_parts: int,
        join_tile: JoinTile,
        schema: str | None = None,
    ) -> DataFrame:
        """Run a `tiled_join` of the probes and the rows, adding ``_family`` as the probes' partition key."""
        salt = F.pmod(F.xxhash64("mask", "value"), F.lit(n_parts))
        keyed_probes = probes.withColumn("_family", F.xxhash64(*family_keys, salt))
        return tiled_join(
            keyed_probes, self.rows, self.by, ("_family", "pattern"), join_tile, schema
        )

    def _near_in_boxes(self, probes: DataFrame) -> DataFrame:
        join_keys = [*self.by, "_section"]
        may_match_section = _may_match_sql("_section", f"_section | ~{_SECTION_BITS}L")
        routed = probes.selectExpr(
            "*", f"explode(sequence(0L, {_SECTION_BITS}L)) AS _section"
        ).where(may_match_section)
        may_match = _may_match_sql("_all", "_any")
        if not self._blocks.is_small:
            # The blocks are too large to broadcast, so shuffle each probe only to the blocks that it may match.
            block_stats = Lookup.of(
                self._blocks.rows.select(*join_keys, "_block", "_all", "_any")
            )
            routed = (
                block_stats.join_to(routed, join_keys)
                .where(may_match)
                .drop("_all", "_any")
            )
            join_keys.append("_block")
        blocks = self._blocks.join_to(routed, join_keys).where(may_match)
        boxes = blocks.selectExpr(*probes.columns, "inline(_boxes)").where(may_match)
        members = boxes.selectExpr(*probes.columns, "inline(_members)")
        return members.where("bit_count((pattern ^ value) & mask) <= radius")

    def matches(
        self, conditions: DataFrame, family_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Join ``conditions`` (``mask``, ``value``) with the rows in their group that match on every masked bit."""
        return self.near(conditions.selectExpr("*", "0 AS radius"), family_keys).drop(
            "radius"
        )
