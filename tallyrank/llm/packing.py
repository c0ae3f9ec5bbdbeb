"""Pack documents into training sequences in Hilbert curve order.

Each document's hashed token counts are projected to a low-dimensional point. Sorting by that point's
Hilbert key clusters similar documents without a nearest-neighbour search. The sorted token stream
is then split into fixed-length sequences, so only the last one needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.arrays import (
    sizes_to_bounds,
    from_bytes,
    mix64,
    parent_indices,
    concat_ranges,
    to_bytes,
)
from tallyrank.llm.batches import map_batches, struct_column
from tallyrank.llm.hilbert import hilbert_keys
from tallyrank.llm.tokens import SharedTokenizer
from tallyrank.operators.numbering import running_offsets
from tallyrank.scratch import write_table

SEQUENCE_LENGTH = 1024
DIMENSIONS = 6

_BUCKET_BITS = 11
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "curve_key bigint, ids binary"
)


def curve_keys(ids: np.ndarray, bounds: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute each document's Hilbert key, which depends only on its own token ids."""
    n_buckets = 1 << _BUCKET_BITS
    bits = min(62 // dimensions, 16)
    signs = 1.0 - 2 * (
        mix64(np.arange(dimensions * n_buckets, dtype=np.uint64) + 1) >> 63
    ).reshape(dimensions, -1)
    buckets = ids.view(np.uint32) * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
    vectors = (
        np.sqrt(np.bincount(doc, minlength=n_buckets) / len(doc))
        for doc in np.split(buckets, bounds[1:-1])
    )
    points = np.array([signs @ vector for vector in vectors])
    # Projections of a unit vector are roughly standard normal, so this sigmoid spreads them evenly over the grid.
    return hilbert_keys(
        ((2**bits - 1) / (1 + np.exp(-1.7 * points))).astype(np.int64), bits
    )


def _split_into_pieces(
    docs: pa.RecordBatch, id_type: str, length: int
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries, given their ``start`` offsets in the global token stream."""
    doc_start = docs["start"].to_numpy()
    n_tokens = docs["doc_tokens"].to_numpy()
    n_pieces = (doc_start + n_tokens - 1) // length - doc_start // length + 1
    doc_idx = parent_indices(n_pieces)
    sequence_id = concat_ranges(doc_start // length, n_pieces)
    piece_start = np.maximum(sequence_id * length, doc_start[doc_idx])
    piece_end = np.minimum((sequence_id + 1) * length, (doc_start + n_tokens)[doc_idx])
    ids = from_bytes(docs["ids"])[0].view(id_type).astype("<u4")
    yield pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "start": piece_start - doc_start[doc_idx],
            "length": piece_end - piece_start,
            "doc_tokens": n_tokens[doc_idx],
            "sequence_id": sequence_id,
            "offset": piece_start % length,
            "curve_key": docs["curve_key"].take(doc_idx),
            "ids": to_bytes(ids, sizes_to_bounds(piece_end - piece_start)),
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    length: int = SEQUENCE_LENGTH,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Pack documents into sequences of at most ``length`` tokens, returning one row per document piece.

    A piece holds ``length`` of the document's ``doc_tokens`` tokens, beginning at ``start``, and is placed
    at ``offset`` in sequence ``sequence_id``. Its ``ids`` are little-endian unsigned 32-bit integers.
    Sequences are numbered from 0 in Hilbert order, regardless of partitioning.

    Every row is packed and terminated with ``eos_id``, including duplicates and rows with a null ``doc_id``.
    Null or empty text yields only that token, and long texts span multiple sequences. ``doc_id`` breaks key ties.
    """
    if length < 1 or not 1 <= dimensions <= 31:
        raise ValueError("length must be positive, and dimensions from 1 to 31")
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path, eos_id)
    id_type = "<u2" if tokenizer.largest_id < 1 << 16 else "<u4"

    def build_token_struct(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        keys = curve_keys(ids, bounds, dimensions)
        return struct_column(
            curve_key=keys,
            doc_tokens=np.diff(bounds),
            ids=to_bytes(ids.astype(id_type), bounds),
        )

    token_struct = tokenizer.function(
        build_token_struct, "curve_key bigint, doc_tokens bigint, ids binary"
    )("text")
    encoded = docs.select(F.col("doc_id").cast("bigint"), token_struct.alias("found"))
    encoded = write_table(
        encoded.select(
            F.monotonically_increasing_id().alias("row_no"), "doc_id", "found.*"
        )
    )
    # Sort only keys and token counts, so the token ids are shuffled just once, in the join with their offsets.
    offsets = running_offsets(
        encoded.drop("ids"), ["curve_key", "doc_id", "row_no"], "doc_tokens"
    )
    with_offsets = encoded.join(
        offsets.select("row_no", "start").hint("shuffle_hash"), "row_no"
    )
    return map_batches(
        with_offsets,
        lambda batch: _split_into_pieces(batch, id_type, length),
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces.

    Sequences are padded to ``length`` with ``pad_id``, unless their token count is a power of two.
    """
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.expr("sum(length) AS n_tokens")
    )
    ids = "aggregate(pieces.ids, X'', (before, piece) -> concat(before, piece))"
    n_bytes = f"4 * IF(bit_count(n_tokens) = 1, int(n_tokens), {length})"
    padded = f"rpad({ids}, {n_bytes}, X'{pad_id.to_bytes(4, 'little').hex()}') AS ids"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        padded,
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )
