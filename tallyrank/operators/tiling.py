"""Tiled joins that shuffle only their two inputs, for cases with too many candidate pairs to shuffle.

Each group's rows are partitioned into blocks and its probes into slices. A *tile* pairs one block with
one slice. Tiles are distributed across Spark tasks, and each task finds the matching pairs one tile at
a time. If only sums over the pairs are needed, it emits the tile's partial aggregates instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyrank.operators.joins import Lookup
from tallyrank.operators.numbering import schedule_groups, task_index_sql
from tallyrank.settings import get_max_tile_rows

# Takes a tile's probes and its rows (without the grouping columns) and returns the result in batches.
JoinTile = Callable[[pa.Table, pa.Table], Iterable[pa.Table]]

_PAIRS_PER_BATCH = 1 << 16
# Slices with fewer probes do not justify replicating the group's rows again.
_MIN_SLICE_SIZE = 4096


def rebatch_pairs(
    pairs: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[np.ndarray]:
    """Regroup pairs into batches of approximately `_PAIRS_PER_BATCH`."""
    buffer, n_buffered = [], 0
    for batch in pairs:
        buffer.append(batch)
        n_buffered += len(batch[0])
        if n_buffered >= _PAIRS_PER_BATCH:
            yield from np.array_split(
                np.concatenate(buffer, axis=1), n_buffered // _PAIRS_PER_BATCH, axis=1
            )
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer, axis=1)


def paired(
    probes: pa.Table, rows: pa.Table, probe: np.ndarray, row: np.ndarray
) -> pa.Table:
    """Return the columns of both tables for the index pairs given by ``probe`` and ``row``."""
    return pa.table(
        [*probes.take(probe).columns, *rows.take(row).columns],
        [*probes.column_names, *rows.column_names],
    )


def tiled_join(
    probes: DataFrame,
    rows: DataFrame,
    by: Sequence[str],
    partition_keys: tuple[str, str],
    join_tile: JoinTile,
    schema: StructType | str | None = None,
    rows_per_block: int | None = None,
) -> DataFrame:
    """Join probes to the rows of their group by applying ``join_tile`` to each tile. Both inputs are read twice.

    ``partition_keys`` names the columns used to hash probes into slices and rows into blocks, respectively.
    ``schema`` defaults to the columns returned by `paired`. Use a lower ``rows_per_block`` for wide rows.
    """
    spark = probes.sparkSession
    group_keys = list(by) or ["_group"]
    max_tile_rows = get_max_tile_rows(spark)
    n_cores = spark.sparkContext.defaultParallelism
    probe_columns = probes.columns
    row_columns = [name for name in rows.columns if name not in by]
    combined = probes.withColumn("_is_probe", F.lit(True)).unionByName(
        rows, allowMissingColumns=True
    )
    combined = combined if by else combined.withColumn("_group", F.lit(0))
    sizes = combined.groupBy(*group_keys).agg(
        F.expr("count(*) AS _n_both"), F.expr("count(_is_probe) AS _n_probes")
    )
    sizes = Lookup.of(
        sizes.where("_n_probes BETWEEN 1 AND _n_both - 1"),
        probes="sum(_n_probes)",
        both="sum(_n_both)",
    )
    slice_size = min(
        max_tile_rows, max((sizes.measured["probes"] or 0) // n_cores, _MIN_SLICE_SIZE)
    )

    n_slices = f"ceil(_n_probes / {slice_size})"
    n_blocks = f"ceil((_n_both - _n_probes) / {rows_per_block or max_tile_rows})"
    # Assign tiles to tasks explicitly, because a tile needs far more compute than its size in bytes suggests.
    n_tasks = n_cores * max(
        2, (sizes.measured["both"] or 0) // max_tile_rows // n_cores + 1
    )
    load_sql = f"_n_probes / {n_slices} * {n_tasks} / {sizes.measured['probes'] or 1}"
    schedule = sizes.bounding(
        schedule_groups(
            sizes.rows, group_keys, load_sql, n_tasks, f"{n_slices} * {n_blocks}"
        )
    )
    replicated = schedule.join_to(
        combined,
        group_keys,
        key_counts=sizes.rows.withColumnRenamed("_n_both", "count"),
    )
    replicated = replicated.selectExpr(
        "*",
        f"explode(sequence(0L, IF(_is_probe, {n_blocks}, {n_slices}) - 1)) AS _copy",
    )
    slice_id, block_id = (
        f"pmod(xxhash64({key}), {n})"
        for key, n in zip(partition_keys, (n_slices, n_blocks), strict=True)
    )
    tile_id = f"IF(_is_probe, {slice_id} * {n_blocks} + _copy, _copy * {n_blocks} + {block_id}) AS _tile"
    tiles = replicated.selectExpr(
        *combined.columns,
        tile_id,
        f"{task_index_sql('_turn + _tile', n_tasks)} AS _task",
    )

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_table = pa.Table.from_batches(list(batches))
        left = (
            tile_table.select(probe_columns)
            .filter(tile_table["_is_probe"])
            .combine_chunks()
        )
        right = (
            tile_table.select(row_columns)
            .filter(tile_table["_is_probe"].is_null())
            .combine_chunks()
        )
        del tile_table
        if len(left) and len(right):
            for joined in join_tile(left, right):
                yield from joined.to_batches()

    schema = schema or combined.select(*probe_columns, *row_columns).schema
    return (
        tiles.repartitionById(n_tasks, "_task")
        .groupBy(*group_keys, "_tile", "_task")
        .applyInArrow(process_tile, schema)
    )
