"""ORC storage for token ids, sorted by document id.

ORC's integer run-length encoding bit-packs the token ids to the width they need. Each stripe can
be read by a separate task. Lookups use min/max statistics and Bloom filters to skip files, stripes
and row groups that cannot contain the requested documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.arrays import from_lists, to_lists
from tallyrank.llm.batches import map_batches
from tallyrank.llm.tokens import SharedTokenizer
from tallyrank.operators.numbering import running_offsets
from tallyrank.scratch import write_table

STRIPE_BYTES = 16 << 20
INDEX_ROWS = 1000


def _checksums(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ids, bounds = from_lists(docs["ids"])
    checksums = [
        zlib.crc32(doc_tokens)
        for doc_tokens in np.split(ids.astype("<u4"), bounds[1:-1])
    ]
    yield pa.record_batch(
        {"doc_id": docs["doc_id"], "n_tokens": np.diff(bounds), "ids_crc32": checksums}
    )


@dataclass(frozen=True)
class TokenStore:
    """A directory of ORC files with one row of ``doc_id`` and ``ids`` per document."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        eos_id: int,
        stripe_bytes: int = STRIPE_BYTES,
    ) -> TokenStore:
        """Tokenize each text in full, append ``eos_id``, and write a new store globally sorted by ``doc_id``.

        Null or empty text yields only the EOS token. Every row is stored, including duplicates. Rows with
        a null ``doc_id`` sort first, and rows with the same ``doc_id`` are adjacent in unspecified order.
        """
        encode = SharedTokenizer(docs.sparkSession, tokenizer_path, eos_id).function(
            to_lists, "array<int>"
        )
        # Sort before tokenizing; otherwise sampling the range partition boundaries would tokenize the texts twice.
        texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
        sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        options = {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": stripe_bytes,
            "orc.rows.between.memory.checks": 256,
            "orc.create.index": "true",
            "orc.row.index.stride": INDEX_ROWS,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": 0.01,
        }
        sorted_texts.select("doc_id", encode("text").alias("ids")).write.options(
            **options
        ).orc(path)
        return cls(docs.sparkSession, path)

    def read(self) -> DataFrame:
        """Read all documents. Spark splits large files by stripe and pushes down filters on ``doc_id``."""
        return self.spark.read.schema("doc_id bigint, ids array<int>").orc(self.path)

    def lookup(self, doc_ids: Iterable[int]) -> DataFrame:
        """Read the documents with the given ids, scanning only the row groups that may contain them."""
        return self.read().where(F.col("doc_id").isin(list(doc_ids)))

    def manifest(self) -> DataFrame:
        """Compute each document's global token offset ``start``, ``n_tokens`` and ``ids_crc32`` from the files.

        The checksum treats token ids as little-endian unsigned 32-bit integers. It also breaks ties on ``doc_id``.
        """
        checksums = map_batches(
            self.read(), _checksums, "doc_id bigint, n_tokens bigint, ids_crc32 bigint"
        )
        with_offsets = running_offsets(
            write_table(checksums), ["doc_id", "ids_crc32"], "n_tokens"
        )
        return with_offsets.select("doc_id", "start", "n_tokens", "ids_crc32")
