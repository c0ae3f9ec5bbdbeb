"""Bounded row batches as compressed Arrow streams, which Spark stores and shuffles without per-row overhead.

A packed column is an array of these streams, so batches can be merged by concatenating arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyrank.operators.joins import Lookup

CASE_SCHEMA = "pattern bigint, negatives double, positives double"
CASE_COLUMNS = ["pattern", "negatives", "positives"]

_ROWS_PER_BATCH = 1 << 15


def serialize_table(table: pa.Table) -> list[bytes]:
    """Serialize an Arrow table to a packed column value."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
        stream.write_table(table)
    return [sink.getvalue().to_pybytes()]


def deserialize_table(streams: Iterable[bytes]) -> pa.Table:
    """Deserialize a packed column value to an Arrow table."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.concat_tables(
        pa.ipc.open_stream(stream, options=options).read_all() for stream in streams
    )


def pack_cases(
    counts: DataFrame, by: Sequence[str], group_sizes: Lookup, block_size: int
) -> DataFrame:
    """Pack pattern counts into ``cases`` blocks of ``n_cases`` rows, up to about ``block_size``, using each group's ``count``."""
    keys = [*by, "_block"]
    block_sql = (
        f"pmod(xxhash64(pattern), greatest(ceil(count / {block_size}), 1)) AS _block"
    )
    blocks = group_sizes.join_to(counts, by, key_counts=group_sizes.rows).selectExpr(
        *by, block_sql, *CASE_COLUMNS
    )
    blocks = blocks.withColumns(
        {name: F.col(name).cast("double") for name in CASE_COLUMNS[1:]}
    )

    def pack_block(rows: pa.Table) -> pa.Table:
        cases = pa.array(
            [
                serialize_table(
                    rows.select(CASE_COLUMNS).combine_chunks().sort_by("pattern")
                )
            ]
        )
        return (
            rows.select(keys)[:1]
            .append_column("n_cases", pa.array([len(rows)]))
            .append_column("cases", cases)
        )

    schema = f"{blocks.select(*keys).schema.toNullable().toDDL()}, n_cases bigint, cases array<binary>"
    return blocks.groupBy(*keys).applyInArrow(pack_block, schema).drop("_block")


def explode_packed_rows(
    df: DataFrame, column: str, schema: str, where_null: str | None = None
) -> DataFrame:
    """Explode the packed ``column`` into rows with the columns in ``schema``, keeping the other columns of ``df``.

    If ``where_null`` is set, only rows with a null in that column are returned.
    """
    outer_schema = df.drop(column).schema.toNullable()
    inner_schema = StructType.fromDDL(schema)

    def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, streams in enumerate(batch[column]):
                for rows in (
                    deserialize_table(streams.as_py())
                    .select(inner_schema.names)
                    .to_batches(_ROWS_PER_BATCH)
                ):
                    rows = (
                        rows.filter(rows[where_null].is_null()) if where_null else rows
                    )
                    repeated = batch.select(outer_schema.names).take(
                        np.full(len(rows), i)
                    )
                    yield pa.record_batch(
                        [*repeated.columns, *rows.columns],
                        names=[*outer_schema.names, *inner_schema.names],
                    )

    return df.mapInArrow(unpack_batches, StructType([*outer_schema, *inner_schema]))
