"""Helpers for passing rows to NumPy in Arrow batches limited by byte size as well as row count."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyrank.llm.arrays import chunk_slices, run_starts

CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 256

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB unless already configured, since each is copied several times in transit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "2m")


def text_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices that chunk whole texts by byte size. A minimum size per text also caps the row count."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return chunk_slices(np.maximum(sizes, CHUNK_BYTES // CHUNK_ROWS), max_bytes)


def coalesce_batches[Rows: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Rows], min_bytes: int
) -> Iterator[list[Rows]]:
    """Group consecutive batches into lists totalling at least ``min_bytes``. The last may be smaller."""
    buffer: list[Rows] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= min_bytes:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of whole texts, treating nulls as empty strings."""
    limit_arrow_batch_size(SparkSession.active())

    def process_texts(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string()).fill_null("")
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in text_chunk_slices(texts)]
        )

    return F.arrow_udf(process_texts, return_type)


def struct_column(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    min_bytes: int = 0,
) -> DataFrame:
    """Apply ``func`` to Arrow batches, coalesced to at least ``min_bytes`` where the partition has enough data."""
    limit_arrow_batch_size(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_group in coalesce_batches(batches, min_bytes):
            yield from func(pa.concat_batches(batch_group))
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to batches of complete groups and their offsets. Each group's size must be bounded.

    Unlike ``applyInArrow``, this handles thousands of small groups per call. The ``keys`` columns must be numeric.
    """
    limit_arrow_batch_size(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for input_batch in batches:
            batch = pa.concat_batches([*pending, input_batch])
            starts = np.flatnonzero(
                np.any([run_starts(batch[key].to_numpy()) for key in keys], axis=0)
            )
            if len(starts) > 1:
                yield from func(batch[: starts[-1]], starts)
            pending = [batch[starts[-1] :]]
        for batch in pending:
            yield from func(batch, np.array([0, len(batch)]))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )
