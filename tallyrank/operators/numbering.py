"""Row numbers, exact order statistics and top-k lists, without sorting any group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.operators.joins import Lookup
from tallyrank.scratch import write_table
from tallyrank.settings import HOT_KEY_ROWS, get_shuffle_partitions

_HISTOGRAM_BITS = 11
# Caps the hash chunks per group so that chunk sizes can be broadcast for a few dozen groups.
_MAX_CHUNK_BITS = 14
# At most 32 work units per task can be this large, which bounds the size of the sorted queue.
_MIN_QUEUED_LOAD = 1 / 32


def chunk_offsets(
    sizes: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Given one row per chunk with its ``_size``, add its row offset ``_before`` and its group's total ``n_rows``."""
    window = Window.partitionBy(*by).orderBy(*order_by)
    running_total = F.sum("_size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum("_size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return sizes.withColumns(
        {"_before": running_total - F.col("_size"), "n_rows": total}
    )


def number_chunked_rows(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``row_no`` and ``n_rows`` to rows that are already sorted within each ``_chunk``.

    A chunk must be contiguous within one partition, and ``order_by`` sorts the chunks. Only one row
    per chunk is sorted here.
    """
    rows = write_table(df.withColumn("_serial", F.monotonically_increasing_id()))
    sizes = rows.groupBy(*by, "_chunk").agg(
        F.expr("count(*) AS _size"), F.expr("min(_serial) AS _first")
    )
    with_offsets = rows.join(
        Lookup.of(chunk_offsets(sizes, order_by, by)).join_side, [*by, "_chunk"]
    )
    columns = [name for name in df.columns if name != "_chunk"]
    return with_offsets.select(
        *columns, F.expr("_before + _serial - _first + 1 AS row_no"), "n_rows"
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``row_no`` per group, ordered by the unique key ``order_by``, and the group's ``n_rows``.

    Range partitioning splits a large group into many chunks. The ``by`` columns must not be null.
    """
    ordered = df.repartitionByRange(*by, *order_by).sortWithinPartitions(*by, *order_by)
    return number_chunked_rows(
        ordered.withColumn("_chunk", F.spark_partition_id()), ["_chunk"], by
    )


def running_offsets(df: DataFrame, order_by: Sequence[str], size_col: str) -> DataFrame:
    """Add ``start``, the sum of ``size_col`` over all preceding rows when sorted by ``order_by``.

    ``df`` should be materialized, as it is read twice: to sample range boundaries and to repartition.
    """
    rows = write_table(
        df.repartitionByRange(*order_by).withColumn("_chunk", F.spark_partition_id())
    )
    chunks = chunk_offsets(
        rows.groupBy("_chunk").agg(F.sum(size_col).alias("_size")), ["_chunk"]
    )
    window = (
        Window.partitionBy("_chunk")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    start = F.col("_before") + F.sum(size_col).over(window) - F.col(size_col)
    return rows.join(Lookup.of(chunks).join_side, "_chunk").select(
        *df.columns, start.alias("start")
    )


def schedule_groups(
    groups: DataFrame, by: Sequence[str], load: str, n_tasks: int, n_units: str = "1"
) -> DataFrame:
    """Add ``_turn``, the schedule position of the first of each group's ``n_units``, for `task_index_sql`.

    ``load`` is a work unit's size as a fraction of one task's work. Hashing large units would cause
    skew, so they are scheduled by descending size. Small units, however many, are hashed.
    """
    start = F.expr(
        f"IF({load} >= {_MIN_QUEUED_LOAD}, 0, pmod(xxhash64({', '.join(by)}), {n_tasks}) + 1)"
    )
    window = Window.partitionBy(start).orderBy(F.expr(load).desc(), *by)
    running_total = F.sum(F.expr(n_units)).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return groups.withColumn("_turn", start + running_total - F.expr(n_units))


def task_index_sql(position: str, n_tasks: int) -> str:
    """Return SQL mapping a schedule ``position`` to a task, in snake order to avoid overloading the first tasks."""
    return f"int(least(pmod({position}, {2 * n_tasks}), pmod(-1 - ({position}), {2 * n_tasks})))"


def repeat_rows(df: DataFrame, count_col: str, most: int) -> DataFrame:
    """Repeat each row ``count_col`` times (between 1 and ``most``), adding a 0-based ``copy_no``.

    Large repeat counts are split into slices and expanded across multiple tasks.
    """
    slice_size = HOT_KEY_ROWS.of(df.sparkSession)
    slices = df.selectExpr(
        "*", f"explode(sequence(0L, {count_col} - 1, {slice_size})) AS _first"
    )
    if most > slice_size:
        slices = slices.repartition(get_shuffle_partitions(df.sparkSession))
    return slices.selectExpr(
        *df.columns,
        f"explode(sequence(_first, least(_first + {slice_size}, {count_col}) - 1)) AS copy_no",
    )


def _assign_random_chunks(df: DataFrame, seed: int, by: Sequence[str]) -> DataFrame:
    """Split each group into even chunks by the leading bits of a random ``_draw``, and add the `chunk_offsets`."""
    chunk_bits = min(
        (16 * get_shuffle_partitions(df.sparkSession)).bit_length(), _MAX_CHUNK_BITS
    )
    keyed = df.withColumn("_draw", F.xxhash64(F.lit(seed), *by, "row_id"))
    keyed = keyed.withColumn("_chunk", F.shiftright("_draw", 64 - chunk_bits))
    sizes = keyed.groupBy(*by, "_chunk").agg(F.expr("count(*) AS _size"))
    return keyed.join(
        Lookup.of(chunk_offsets(sizes, ["_chunk"], by)).join_side, [*by, "_chunk"]
    )


def _random_position(by: Sequence[str]) -> Column:
    return (
        F.col("_before")
        + F.row_number().over(
            Window.partitionBy(*by, "_chunk").orderBy("_draw", "row_id")
        )
        - 1
    )


def shuffle_rows(df: DataFrame, seed: int) -> DataFrame:
    """Add each row's 0-based ``position`` in a random order that depends only on ``seed`` and ``row_id``."""
    return _assign_random_chunks(df, seed, ()).select(
        *df.columns, _random_position(()).alias("position")
    )


def assign_random_parts(
    df: DataFrame, n_parts: int, seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Randomly split each group into parts whose sizes differ by at most one row, adding a 0-based ``part``.

    Nearly all chunks fall within one part. Only those spanning a part boundary are shuffled and sorted.
    """

    def part_index_sql(position: str) -> str:
        return f"int(({position}) * {n_parts} DIV n_rows)"

    chunked = _assign_random_chunks(df, seed, by)
    spans_boundary = (
        f"{part_index_sql('_before')} < {part_index_sql('_before + _size - 1')}"
    )
    single_part_rows = chunked.where(f"NOT ({spans_boundary})").withColumn(
        "_position", F.col("_before")
    )
    boundary_rows = chunked.where(spans_boundary).withColumn(
        "_position", _random_position(by)
    )
    return single_part_rows.union(boundary_rows).selectExpr(
        *df.columns, f"{part_index_sql('_position')} AS part"
    )


def kth_smallest(df: DataFrame, column: str, k: int, low: int, high: int) -> int:
    """Return the exact ``k``-th smallest integer in ``column``, bounded by ``low`` and ``high``, without a sort.

    Each pass builds a histogram of about 2,000 bins and narrows the search to the bin containing the result.
    """
    while low < high:
        shift = max((high - low).bit_length() - _HISTOGRAM_BITS, 0)
        bins = df.where(f"{column} BETWEEN {low} AND {high}").groupBy(
            F.shiftright(column, shift)
        )
        histogram = bins.agg(
            F.expr("count(*) AS _size"),
            F.min(column).alias("low"),
            F.max(column).alias("high"),
        )
        target_bin = F.expr("max(struct(_before, low, high))")
        offset, low, high = (
            chunk_offsets(histogram, ["low"])
            .where(f"_before < {k}")
            .agg(target_bin)
            .first()[0]
        )
        k -= offset
    return low


def top_k_per_group(
    df: DataFrame, order_by: Sequence[Column | str], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's first ``k`` rows, ranked in ``place``. Each task keeps its local top k before the shuffle."""
    candidates = df if by else df.orderBy(*order_by).limit(k)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return candidates.withColumn("place", rank).where(f"place <= {k}")
