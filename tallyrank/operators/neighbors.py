"""Exact k-nearest-neighbour search and classification on pattern counts, and a cheaper approximate search.

On 0/1 features the squared Euclidean distance equals the Hamming distance. All training rows tied
with the k-th nearest are neighbours, votes are unweighted, and a tied vote predicts the negative class.

A search returns Hamming *balls*: per query, one row for each ``radius`` at which training rows exist,
with the cumulative ``negative_votes`` and ``positive_votes``. `predict_by_vote` selects the ball for a
given ``k``, so one search result can be reused for any smaller ``k``.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.encoding import pattern_counts
from tallyrank.operators.hamming import HammingIndex
from tallyrank.operators.joins import Lookup
from tallyrank.operators.numbering import top_k_per_group
from tallyrank.operators.pattern_index import ALL_FEATURES, MAX_FEATURES
from tallyrank.operators.resampling import get_test_counts, get_train_counts
from tallyrank.scratch import checkpoint, materialize_with_metrics, write_table
from tallyrank.settings import BROADCAST_BYTES, get_shuffle_partitions

# Default k for an untuned model.
NEIGHBORS = 10

_RADII = (2, 4, 8, 16, MAX_FEATURES)
# Size of a pattern's two class counts in one resample.
_BYTES_PER_WEIGHT = 16
# Bit masks for the approximate search's buckets: random thirds of the features, plus an empty mask matching all rows.
_FEATURE_SUBSETS = (
    0,
    *(
        sum(1 << bit for bit in random.Random(seed).sample(range(MAX_FEATURES), 21))
        for seed in range(8)
    ),
)


def _aggregate_balls(pairs: DataFrame, query: Sequence[str], k: int) -> DataFrame:
    """Compute each query's cumulative votes by distance. ``n_nearer`` is the size of the next smaller ball, if any."""
    votes_by_distance = pairs.groupBy(*query, "dist2").agg(
        F.expr("sum(negatives) AS no"), F.expr("sum(positives) AS yes")
    )
    window_prefix = f"PARTITION BY {', '.join(query)} ORDER BY dist2 ROWS BETWEEN UNBOUNDED PRECEDING AND"
    balls = votes_by_distance.selectExpr(
        *query,
        "dist2 AS radius",
        f"sum(no) OVER ({window_prefix} CURRENT ROW) AS negative_votes",
        f"sum(yes) OVER ({window_prefix} CURRENT ROW) AS positive_votes",
        f"sum(no + yes) OVER ({window_prefix} 1 PRECEDING) AS n_nearer",
        f"sum(no + yes) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS n_found",
    )
    return balls.where(f"coalesce(n_nearer, 0) < {k}")


def _nearest_patterns(pairs: DataFrame, query: Sequence[str], k: int) -> DataFrame:
    """Keep each query's patterns up to the distance of its ``k``-th row, and add the total row count ``n_found``."""
    window_prefix = f"PARTITION BY {', '.join(query)} ORDER BY dist2 RANGE BETWEEN UNBOUNDED PRECEDING AND"
    with_counts = pairs.selectExpr(
        "*",
        f"sum(negatives + positives) OVER ({window_prefix} 1 PRECEDING) AS n_nearer",
        f"sum(negatives + positives) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS n_found",
    )
    return with_counts.where(f"coalesce(n_nearer, 0) < {k}").drop("n_nearer")


def predict_by_vote(balls: DataFrame) -> DataFrame:
    """Keep the smallest ball with at least ``k`` rows (a column), and add its majority class as ``predicted``."""
    effective_k = "least(k, n_found)"
    selected_balls = balls.where(
        f"coalesce(n_nearer, -1) < {effective_k} AND {effective_k} <= negative_votes + positive_votes"
    )
    return selected_balls.drop("n_nearer", "n_found").selectExpr(
        "*", "int(positive_votes > negative_votes) AS predicted"
    )


class RadiusResult(NamedTuple):
    """Search results at one radius, split into ``finished`` queries and those still ``short`` of ``k`` rows."""

    finished: DataFrame
    short: DataFrame


@dataclass(frozen=True)
class NeighborSearch:
    """A nearest-neighbour model, consisting only of an index of training patterns."""

    index: HammingIndex

    @classmethod
    def over(cls, training: DataFrame, by: Sequence[str] = ()) -> NeighborSearch:
        """Index pattern counts so that each group of ``by`` is searched independently."""
        return cls(
            HammingIndex.build(
                training, by, n_rows="coalesce(sum(negatives + positives), 0)"
            )
        )

    @property
    def n_rows(self) -> int:
        """The number of training rows across all groups."""
        return self.index.patterns.measured["n_rows"]

    def widen(
        self,
        queries: DataFrame,
        k: int,
        summarize: Callable[..., DataFrame] = _nearest_patterns,
        gradually: bool = False,
    ) -> Iterator[RadiusResult]:
        """Search at increasing radii, retrying only the distinct query patterns with fewer than ``k`` rows.

        A tiled index expands the radius internally, so it runs a single step unless ``gradually`` is set.
        """
        index = replace(self.index, enough=k)
        pending = queries
        # When patterns are heavily duplicated, exact matches satisfy most queries.
        has_many_duplicates = self.n_rows >= 10 * k * self.index.patterns.n_rows
        radii = (0, *_RADII) if has_many_duplicates else _RADII
        for radius in radii[-1:] if index.is_tiled and not gradually else radii:
            # Probes are small but expensive, so repartition them across all tasks. With a plain alias for the key,
            # Spark would skip this shuffle after a distinct and then coalesce the small input into a single task.
            probes = pending.selectExpr(
                *index.by, f"pattern & {ALL_FEATURES}L AS pattern"
            )
            if not index.is_tiled:
                probes = probes.repartition(
                    get_shuffle_partitions(queries.sparkSession), *probes.columns
                )
            matches = summarize(index.within(probes, radius), probes.columns, k)
            results = pending.join(
                matches.hint("merge"), probes.columns, "left"
            ).fillna({"n_found": 0})
            is_incomplete = (
                f"n_found < {min(k, self.n_rows)} AND {radius} < {MAX_FEATURES}"
            )
            results, metrics = materialize_with_metrics(
                results,
                write_table if index.by else checkpoint,
                n_short=f"count_if({is_incomplete})",
            )
            yield RadiusResult(
                results.where(f"NOT ({is_incomplete})"), results.where(is_incomplete)
            )
            if not metrics["n_short"]:
                return
            pending = results.where(is_incomplete).select(*queries.columns).distinct()

    def balls(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each distinct query pattern's balls up to ``k`` rows, or one empty ball if it has no training rows."""
        search = NeighborSearch(replace(self.index, merges_ties=True))
        results = reduce(
            DataFrame.union,
            (step.finished for step in search.widen(queries, k, _aggregate_balls)),
        )
        return results.fillna(0, ["negative_votes", "positive_votes"])

    def classify(
        self, queries: DataFrame, k_values: Sequence[int] = (NEIGHBORS,)
    ) -> DataFrame:
        """Return one row per distinct query pattern and ``k``, with the columns of `predict_by_vote`."""
        return predict_by_vote(
            self.balls(queries, max(k_values)).withColumn(
                "k", F.explode(F.lit(list(k_values)))
            )
        )

    def neighbors(self, queries: DataFrame, k: int = NEIGHBORS) -> DataFrame:
        """Pair each distinct query pattern with every ``neighbor_pattern``, including ``dist2`` and its other columns."""
        results = reduce(
            DataFrame.union, (step.finished for step in self.widen(queries, k))
        )
        return results.where("n_found > 0").drop("n_found")

    def leave_one_out(self, counts: DataFrame, k_values: Sequence[int]) -> DataFrame:
        """Compute leave-one-out predictions for training rows, given as pattern ``counts``.

        Returns one row per pattern, class and ``k``, with its row count in ``test_negatives`` or ``test_positives``.
        """
        unpivot_classes = (
            "stack(2, negatives, 0L, 0L, positives) AS (test_negatives, test_positives)"
        )
        balls = (
            self.balls(counts, max(k_values) + 1)
            .selectExpr("*", unpivot_classes)
            .where("test_negatives + test_positives > 0")
        )
        without_self = balls.withColumns(
            {
                "negative_votes": F.expr("negative_votes - int(test_negatives > 0)"),
                "positive_votes": F.expr("positive_votes - int(test_positives > 0)"),
                "n_nearer": F.expr("n_nearer - 1"),
                "n_found": F.expr("n_found - 1"),
            }
        )
        return predict_by_vote(
            without_self.withColumn("k", F.explode(F.lit(list(k_values))))
        )


def _group_by_pattern(counts: DataFrame, resample_keys: Sequence[str]) -> DataFrame:
    """Group train/test counts by pattern into per-resample ``entries``; ``slots`` indexes those with test rows."""
    entry = F.struct(
        *resample_keys, "negatives", "positives", "test_negatives", "test_positives"
    )
    entries = counts.groupBy("pattern").agg(
        F.sort_array(F.collect_list(entry)).alias("entries"),
        F.expr(
            "greatest(bigint(rint(avg(negatives + positives))), 1) AS typical_weight"
        ),
    )
    test_slots = "transform(entries, (entry, slot) -> IF(entry.test_negatives + entry.test_positives > 0, slot, NULL))"
    return entries.selectExpr("*", f"array_compact({test_slots}) AS slots")


def resampled_balls(
    counts: DataFrame, resample_keys: Sequence[str], k: int, margin: int = 4
) -> DataFrame:
    """Return the balls of every test pattern in train/test ``counts``, which hold all patterns for each resample.

    Resamples only reweight the same rows, so the search runs once, for ``margin`` times ``k`` rows,
    and the neighbours are then counted with each resample's weights. Queries left with fewer than
    ``k`` rows are retried with a larger search, so the result is exact.

    This joins every resample's weights to each pair. If the weights are too large to broadcast, each
    resample is searched in its own tiles to avoid shuffling the pairs.
    """
    if _BYTES_PER_WEIGHT * counts.count() > BROADCAST_BYTES.of(counts.sparkSession):
        return NeighborSearch.over(
            get_train_counts(counts, resample_keys), resample_keys
        ).balls(get_test_counts(counts, resample_keys), k)
    patterns = checkpoint(_group_by_pattern(counts, resample_keys))
    class_cols = ("negatives", "positives")
    weights = Lookup.of(
        patterns.selectExpr(
            "pattern AS neighbor_pattern",
            *(f"entries.{c} AS all_{c}" for c in class_cols),
        )
    )
    search = NeighborSearch.over(
        patterns.selectExpr("pattern", "typical_weight AS negatives", "0L AS positives")
    )

    pending = patterns.where("size(slots) > 0").select("pattern", "slots")
    search_k = margin * k
    finished = []
    while True:
        pairs = search.neighbors(pending.select("pattern"), search_k).drop(*class_cols)
        with_slots = pairs.join(pending.hint("merge"), "pattern")
        join_keys = ["neighbor_pattern"]
        weighted = weights.join_to(
            with_slots, join_keys, key_counts=pairs.groupBy(*join_keys).count()
        )
        resample_pairs = weighted.selectExpr("*", "explode(slots) AS slot")
        resample_pairs = resample_pairs.withColumns(
            {name: F.expr(f"all_{name}[slot]") for name in class_cols}
        )
        is_incomplete = f"n_found < {k} AND {search_k} < {search.n_rows}"
        balls, metrics = materialize_with_metrics(
            _aggregate_balls(resample_pairs, ["pattern", "slot"], k),
            n_short=f"count_if({is_incomplete})",
        )
        finished.append(balls.where(f"NOT ({is_incomplete})"))
        if not metrics["n_short"]:
            break
        pending = (
            balls.where(is_incomplete)
            .groupBy("pattern")
            .agg(F.expr("collect_set(slot) AS slots"))
        )
        search_k = 4 * search_k

    test_counts = patterns.selectExpr(
        "pattern",
        "inline(transform(slots, slot -> struct(slot, entries[slot] AS entry)))",
    )
    test_counts = test_counts.select("pattern", "slot", "entry.*").drop(*class_cols)
    return (
        test_counts.hint("merge")
        .join(reduce(DataFrame.union, finished), ["pattern", "slot"])
        .drop("slot")
    )


def _find_bucket_candidates(
    training: DataFrame, patterns: DataFrame, k: int
) -> DataFrame:
    """Bucket training rows by each feature subset, and return up to ``k`` candidates per pattern and matching bucket."""
    bucket_structs = ", ".join(
        f"struct({mask}L AS subset, pattern & {mask}L AS bucket)"
        for mask in _FEATURE_SUBSETS
    )
    buckets_sql = f"inline(array({bucket_structs}))"
    bucketed = training.selectExpr(
        "row_id AS neighbor_id", "pattern AS neighbor_pattern", buckets_sql
    )
    candidates = Lookup.of(
        top_k_per_group(bucketed, ["neighbor_id"], k, ["subset", "bucket"])
    )
    pairs = candidates.join_to(
        patterns.selectExpr("pattern", buckets_sql), ["subset", "bucket"]
    )
    return pairs.selectExpr(
        "pattern", "bit_count(pattern ^ neighbor_pattern) AS dist2", "neighbor_id"
    )


def find_nearest_rows(
    training: DataFrame, queries: DataFrame, k: int = NEIGHBORS, min_hits: float = 1.0
) -> DataFrame:
    """Return exactly ``k`` distinct training rows (``neighbor_id``, ``dist2``) for each materialized query row.

    ``min_hits`` is the minimum recall: the fraction of all pairs that are as near as the query's true
    ``k``-th neighbour. The exact search stops once it reaches that recall, skipping the expensive outlier
    queries, which get their remaining neighbours from hash buckets. A pattern can supply at most ``k``
    neighbours, so only its first ``k`` rows are kept after the scan.
    """
    representatives = checkpoint(top_k_per_group(training, ["row_id"], k, ["pattern"]))
    search = NeighborSearch.over(
        pattern_counts(representatives, row_ids="collect_list(row_id)")
    )
    patterns, metrics = materialize_with_metrics(
        queries.groupBy("pattern").count(), n_queries="coalesce(sum(count), 0)"
    )
    effective_k = min(k, search.n_rows)

    def explode_neighbor_ids(pairs: DataFrame) -> DataFrame:
        return pairs.selectExpr("pattern", "dist2", "explode(row_ids) AS neighbor_id")

    candidates = []
    for step in search.widen(patterns, k, gradually=True):
        candidates.append(explode_neighbor_ids(step.finished))
        incomplete = step.short.select("pattern", "count", "n_found").distinct()
        n_missing = incomplete.selectExpr(
            f"coalesce(sum(count * ({effective_k} - n_found)), 0)"
        ).first()[0]
        if 0 < n_missing <= (1 - min_hits) * effective_k * metrics["n_queries"]:
            candidates.append(
                explode_neighbor_ids(step.short)
                .union(_find_bucket_candidates(representatives, incomplete, k))
                .distinct()
            )
            break
    nearest = top_k_per_group(
        reduce(DataFrame.union, candidates), ["dist2", "neighbor_id"], k, ["pattern"]
    ).drop("place")
    return Lookup.of(nearest).join_to_stored(queries, ["pattern"])
