"""Holdout, k-fold and bootstrap resampling of labelled rows.

All randomness comes from hashing the seed and ``row_id``, so splits are deterministic across runs,
partitionings and task retries.

Learners consume a resampling scheme as *split counts*: for each ``resample_no`` and ``pattern``, the
training counts ``negatives`` and ``positives`` and the test counts ``test_negatives`` and ``test_positives``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.joins import Lookup
from tallyrank.operators.numbering import (
    kth_smallest,
    number_rows,
    assign_random_parts,
    repeat_rows,
    shuffle_rows,
)
from tallyrank.scratch import materialize_with_metrics
from tallyrank.settings import get_shuffle_partitions

# Defaults from the study: 335 of every 435 records are used for training, and each scheme has its own seed.
TRAIN_FRACTION = Fraction(335, 435)
FOLDS = 10
FOLD_SEED = 123
REPEATS = 10
REPEAT_SEED = 350
BOOTSTRAPS = 25
BOOTSTRAP_SEED = 299
HALF_SPLIT_SEED = 12

# The probability of a higher count is below double precision.
_MAX_POISSON_DRAWS = 19
_DRAWS_PER_TASK = 8_000_000


def holdout_split(
    rows: DataFrame, train_fraction: Fraction = TRAIN_FRACTION, by: Sequence[str] = ()
) -> DataFrame:
    """Add a per-group ``row_no`` ordered by ``row_id``, and flag rows beyond the training fraction as ``is_test``."""
    is_test = F.expr(
        f"row_no > n_rows * {train_fraction.numerator} DIV {train_fraction.denominator}"
    )
    return (
        number_rows(rows, ["row_id"], by).withColumn("is_test", is_test).drop("n_rows")
    )


def mark_holdout(
    rows: DataFrame, train_fraction: Fraction = TRAIN_FRACTION
) -> DataFrame:
    """Add the ``is_test`` flag of `holdout_split` without a shuffle, using the last training ``row_id`` as a cutoff."""
    n_rows, min_id, max_id = rows.selectExpr(
        "count(*)", "min(row_id)", "max(row_id)"
    ).first()
    n_train = int(n_rows * train_fraction)
    is_test = (
        f"row_id > {kth_smallest(rows, 'row_id', n_train, min_id, max_id)}"
        if n_train
        else "true"
    )
    return rows.withColumn("is_test", F.expr(is_test))


def stratified_folds(
    rows: DataFrame, k: int = FOLDS, seed: int = FOLD_SEED, by: Sequence[str] = ()
) -> DataFrame:
    """Assign a random ``fold`` from 1 to ``k``. For each label, fold sizes differ by at most one row."""
    return assign_random_parts(rows, k, seed, [*by, "label"]).selectExpr(
        *rows.columns, "part + 1 AS fold"
    )


def repeated_folds(
    rows: DataFrame, k: int = FOLDS, n_repeats: int = REPEATS, seed: int = REPEAT_SEED
) -> DataFrame:
    """Replicate each row per ``repeat_no`` and assign stratified folds independently in each repeat."""
    replicated = rows.selectExpr(f"explode(sequence(1, {n_repeats})) AS repeat_no", "*")
    return stratified_folds(replicated, k, seed, ["repeat_no"])


def fold_splits(folds: DataFrame, k: int = FOLDS) -> DataFrame:
    """Replicate each row per ``fold``, as a test row in its assigned fold and a training row in the others."""
    replicated = folds.withColumnRenamed("fold", "own_fold").selectExpr(
        "*", f"explode(sequence(1, {k})) AS fold"
    )
    return replicated.withColumn("is_test", F.expr("fold = own_fold")).drop("own_fold")


def _poisson_draws(rows: DataFrame, times: int, rate: float, seed: int) -> DataFrame:
    """Replicate each row per ``resample_no`` with an independent Poisson count ``n_draws``. Assumes ``rate <= 1``."""
    cdf = accumulate(
        math.exp(-rate) * rate**n / math.factorial(n) for n in range(_MAX_POISSON_DRAWS)
    )
    when_clauses = " ".join(
        f"WHEN uniform < {probability}D THEN {n}" for n, probability in enumerate(cdf)
    )
    replicated = rows.selectExpr(f"explode(sequence(1, {times})) AS resample_no", "*")
    with_uniform = replicated.selectExpr(
        "*", f"(xxhash64({seed}, resample_no, row_id) >>> 11) / {2**53}D AS uniform"
    )
    return with_uniform.selectExpr(
        *replicated.columns,
        f"CASE {when_clauses} ELSE {_MAX_POISSON_DRAWS} END AS n_draws",
    )


def bootstrap_splits(
    rows: DataFrame, times: int = BOOTSTRAPS, seed: int = BOOTSTRAP_SEED
) -> DataFrame:
    """Replicate rows per ``resample_no``, with ``n_draws`` summing to exactly ``n``. Out-of-bag rows are the test set.

    Poisson counts are equivalent to uniform sampling with replacement with a random sample size, and
    they need no shuffle. They supply all but a small multiple of ``sqrt(n)`` of the draws, so only the
    shortfall is sampled by row position.
    """
    n_rows = max(rows.count(), 1)
    for n_stddevs in count(6):
        rate = max(1 - n_stddevs / math.sqrt(n_rows), 0.0)
        by_resample = _poisson_draws(rows, times, rate, seed).groupBy("resample_no")
        shortfall, metrics = materialize_with_metrics(
            by_resample.agg(F.expr(f"{n_rows} - sum(n_draws) AS n")),
            n_overdrawn="count_if(n < 0)",
        )
        if not metrics["n_overdrawn"]:
            break

    extra_draws = (
        shortfall.where("n > 0")
        .repartition(times)
        .selectExpr("resample_no", "explode(sequence(1, n)) AS draw_no")
    )
    position = F.expr(
        f"pmod(xxhash64({seed}, 'position', resample_no, draw_no), {n_rows}) AS position"
    )
    extra_draws_lookup = Lookup.of(
        extra_draws.groupBy(position).agg(F.expr("collect_list(resample_no) AS again"))
    )
    with_extra_draws = shuffle_rows(rows, seed).join(
        extra_draws_lookup.join_side, "position", "left"
    )
    if "pattern" in rows.columns:
        # Co-locate equal patterns before replicating rows, so their draws are aggregated map-side before any shuffle.
        n_tasks = max(
            get_shuffle_partitions(rows.sparkSession), n_rows * times // _DRAWS_PER_TASK
        )
        with_extra_draws = with_extra_draws.repartitionByRange(
            n_tasks, "pattern", "row_id"
        )
    n_draws = "n_draws + coalesce(array_size(again) - array_size(array_remove(again, resample_no)), 0) AS n_draws"
    resamples = _poisson_draws(with_extra_draws, times, rate, seed).selectExpr(
        "resample_no", *rows.columns, n_draws
    )
    return resamples.withColumn("is_test", F.expr("n_draws = 0"))


def random_halves(rows: DataFrame, seed: int = HALF_SPLIT_SEED) -> DataFrame:
    """Add an ``is_check`` flag that is false for ``floor(n / 2)`` randomly selected rows."""
    return assign_random_parts(rows, 2, seed).selectExpr(
        *rows.columns, "part = 0 AS is_check"
    )


def split_counts_in_half(
    counts: DataFrame, by: Sequence[str] = (), seed: int = HALF_SPLIT_SEED
) -> DataFrame:
    """Convert stored pattern counts to split counts, using ``floor(n / 2)`` random rows per group for training."""
    class_counts = counts.selectExpr(
        *by, "pattern", "stack(2, 0, negatives, 1, positives) AS (label, n)"
    ).where("n > 0")
    replicated = repeat_rows(
        class_counts, "n", most=class_counts.agg(F.max("n")).first()[0] or 0
    )
    rows = replicated.selectExpr(
        *by, "pattern", "label", "xxhash64(pattern, label, copy_no) AS row_id"
    )
    return split_counts(
        assign_random_parts(rows, 2, seed, by), "part = 1", "part = 0", by
    )


def split_counts(
    rows: DataFrame, train_weight: str, test_weight: str, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate rows into split counts, weighted by the SQL expressions ``train_weight`` and ``test_weight``."""
    return rows.groupBy(*by, "pattern").agg(
        F.expr(f"sum(bigint({train_weight}) * (1 - label)) AS negatives"),
        F.expr(f"sum(bigint({train_weight}) * label) AS positives"),
        F.expr(f"sum(bigint({test_weight}) * (1 - label)) AS test_negatives"),
        F.expr(f"sum(bigint({test_weight}) * label) AS test_positives"),
    )


def fold_counts(folds: DataFrame, k: int = FOLDS, by: Sequence[str] = ()) -> DataFrame:
    """Return split counts per ``fold``. Training counts are totals minus test counts, which avoids replicating rows."""
    fold_count_exprs = {
        name: F.expr(
            f"array({', '.join(f'count_if(fold = {i + 1} AND label = {label})' for i in range(k))})"
        )
        for label, name in enumerate(("negatives", "positives"))
    }
    totals = folds.groupBy(*by, "pattern").agg(
        F.expr("sum(1 - label) AS negatives"),
        F.expr("sum(label) AS positives"),
        *(counts.alias(f"fold_{name}") for name, counts in fold_count_exprs.items()),
    )
    return totals.selectExpr("*", f"explode(sequence(1, {k})) AS fold").selectExpr(
        *by,
        "fold",
        "pattern",
        *(
            f"{name} - element_at(fold_{name}, fold) AS {name}"
            for name in fold_count_exprs
        ),
        *(f"element_at(fold_{name}, fold) AS test_{name}" for name in fold_count_exprs),
    )


def get_train_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Extract the training set's pattern counts from split counts."""
    return counts.where("negatives + positives > 0").select(
        *by, "pattern", "negatives", "positives"
    )


def get_test_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Extract the test set's pattern counts from split counts."""
    test_counts = counts.where("test_negatives + test_positives > 0")
    return test_counts.select(*by, "pattern", "test_negatives", "test_positives")
