"""A positional inverted index of a corpus, for exact phrase and proximity search.

The corpus is split at document boundaries into segments of a few megabytes, each with its own
posting list per term. Building the index therefore needs no shuffle, posting list sizes are independent
of corpus size even for the most frequent terms, and each segment is searched independently.

A word is a run of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyrank.llm.arrays import (
    sizes_to_bounds,
    from_bytes,
    from_lists,
    parent_indices,
    chunk_slices,
    concat_ranges,
    to_bytes,
    to_lists,
)
from tallyrank.llm.batches import map_batches, map_groups
from tallyrank.operators.joins import Lookup
from tallyrank.scratch import write_table

SEGMENT_BYTES = 10 << 20
QUERY_BLOCK_BYTES = 32 << 20

_CANDIDATES_PER_BATCH = 1 << 19
# The empty term is a sentinel row holding a segment's ``doc_ids``, with the document boundaries in ``positions``.
_POSTINGS_SCHEMA = "term string, positions array<int>, doc_ids array<bigint>"
_MATCHES_SCHEMA = "segment bigint, slot bigint, doc_id bigint, start bigint, end bigint"
_WORD_BYTES = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))


def extract_words(text: Column | str) -> Column:
    """Tokenize text into words using the same rules as the index. Null input returns null."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in ``texts`` and the boundaries of each text within it."""
    data, text_bounds = from_bytes(
        pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
    )
    in_word = np.frombuffer(data.tobytes().translate(_WORD_BYTES), bool)
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    return to_bytes(data[in_word], sizes_to_bounds(ends - starts)), np.searchsorted(
        starts, text_bounds
    )


def _build_inverted_index(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Build the postings rows for one segment, numbered by ``row_no``."""
    words, doc_bounds = _split_words(texts)
    encoded = words.dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(np.int32)
    sizes = np.concatenate([[len(doc_bounds)], np.bincount(term_ids)])
    return pa.record_batch(
        {
            "row_no": np.arange(len(sizes)),
            "term": pa.concat_arrays(
                [pa.array([""]), encoded.dictionary.cast(pa.string())]
            ),
            "positions": to_lists(
                np.concatenate([doc_bounds.astype(np.int32), positions]),
                sizes_to_bounds(sizes),
            ),
            "doc_ids": to_lists(
                doc_ids, np.minimum(np.arange(len(sizes) + 1), 1) * len(doc_ids)
            ),
        }
    )


def build_postings(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build the postings for ``docs``. The result must be materialized before use so that segment ids are stable."""

    def index_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = batch["text"].cast(pa.string()).fill_null("")
        for chunk in chunk_slices(pc.binary_length(texts).to_numpy(), segment_bytes):
            yield _build_inverted_index(batch["doc_id"][chunk], texts[chunk])

    documents = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    postings = map_batches(
        documents,
        index_batch,
        f"row_no bigint, {_POSTINGS_SCHEMA}",
        min_bytes=segment_bytes // 2,
    )
    return postings.selectExpr(
        "monotonically_increasing_id() - row_no AS segment",
        "term",
        "positions",
        "doc_ids",
    )


class _PostingIntersection:
    """Positional intersection of one segment's posting lists, for the phrases whose terms all occur in it."""

    def __init__(
        self, positions: pa.Array, list_indices: np.ndarray, phrase_bounds: np.ndarray
    ):
        """``list_indices`` maps each word of each phrase to its posting list in ``positions``, or -1 if absent."""
        self.positions, self.list_bounds = from_lists(positions)
        list_sizes = np.diff(self.list_bounds)
        self.keys = np.append(
            parent_indices(list_sizes) << 32 | self.positions, np.iinfo(np.int64).max
        )
        self.phrases = np.flatnonzero(
            np.minimum.reduceat(list_indices, phrase_bounds[:-1]) >= 0
        )
        self.lengths = np.diff(phrase_bounds)[self.phrases]
        self.first_word = sizes_to_bounds(self.lengths)[:-1]
        self.lists = list_indices[
            concat_ranges(phrase_bounds[self.phrases], self.lengths)
        ].astype(np.int64)
        self.frequency = list_sizes[self.lists]
        self.rarest_first = np.lexsort((self.frequency, parent_indices(self.lengths)))

    def matches(self, slop: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of matches as phrase indices, first-word positions and last-word positions."""
        anchors = self.rarest_first[self.first_word]
        for chunk in chunk_slices(
            self.frequency[anchors] * (slop + 1), _CANDIDATES_PER_BATCH
        ):
            phrase, start = self._narrow(
                *self._candidates(chunk, anchors[chunk], slop), slop
            )
            exact_last = start + self.lengths[phrase] - 1
            last = self._walk(phrase, start, slop) if slop else exact_last
            within_slop = last - exact_last <= slop
            yield self.phrases[phrase[within_slop]], start[within_slop], last[
                within_slop
            ]

    def _candidates(
        self, chunk: slice, anchors: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Generate candidate start positions from the occurrences of each phrase's rarest word."""
        sizes = self.frequency[anchors]
        positions = self.positions[
            concat_ranges(self.list_bounds[self.lists[anchors]], sizes)
        ]
        starts = (positions - np.repeat(anchors - self.first_word[chunk], sizes))[
            :, None
        ] - np.arange(slop + 1)
        candidates = ((chunk.start + parent_indices(sizes))[:, None] << 32 | starts)[
            starts >= 0
        ]
        return np.divmod(np.unique(candidates) if slop else candidates, 1 << 32)

    def _narrow(
        self, phrase: np.ndarray, start: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Intersect the candidates with each word's posting list, shifted by its offset, rarest word first."""
        rank = 0
        while rank < self.lengths[phrase].max(initial=0):
            word = self.rarest_first[
                self.first_word[phrase] + np.minimum(rank, self.lengths[phrase] - 1)
            ]
            offset = word - self.first_word[phrase]
            has_match = self._distance(word, start + offset) <= slop * (offset > 0)
            phrase = phrase[has_match]
            start = start[has_match]
            rank = rank + 1
        return phrase, start

    def _walk(self, phrase: np.ndarray, position: np.ndarray, slop: int) -> np.ndarray:
        """Find the last word's position by greedily advancing to the next occurrence of each word in turn."""
        lengths = self.lengths[phrase]
        for offset in range(1, lengths.max(initial=0)):
            gap = self._distance(
                self.first_word[phrase] + np.minimum(offset, lengths - 1), position + 1
            )
            position = position + (offset < lengths) * (1 + np.minimum(gap, slop + 1))
        return position

    def _distance(self, word: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the distance from ``position`` to the word's next occurrence, or a value in the billions if none."""
        search_keys = self.lists[word] << 32 | position
        return self.keys[np.searchsorted(self.keys, search_keys)] - search_keys


def _search_segment(
    segment: pa.RecordBatch, phrases: pa.RecordBatch, slop: int
) -> Iterator[pa.RecordBatch]:
    """Yield matches for ``phrases``, whose words are dictionary-encoded. Matches never cross document boundaries."""
    sentinel = pc.index(segment["term"], "").as_py()
    words = phrases["words"]
    doc_bounds = segment["positions"][sentinel].values.to_numpy()
    doc_ids = segment["doc_ids"][sentinel].values
    list_indices = (
        pc.index_in(words.values.dictionary, segment["term"])
        .fill_null(-1)
        .take(words.values.indices)
    )
    intersection = _PostingIntersection(
        segment["positions"], list_indices.to_numpy(), words.offsets.to_numpy()
    )
    for phrase, first, last in intersection.matches(slop):
        slot = np.searchsorted(doc_bounds, first, "right") - 1
        match_cols = {
            "segment": np.full(len(slot), segment["segment"][0].as_py()),
            "slot": slot,
            "doc_id": doc_ids.take(slot),
            "start": first - doc_bounds[slot],
            "end": last + 1 - doc_bounds[slot],
        }
        phrase_cols = {
            name: phrases[name].take(phrase)
            for name in phrases.column_names
            if name != "words"
        }
        yield pa.record_batch(match_cols | phrase_cols).filter(
            last < doc_bounds[slot + 1]
        )


@dataclass(frozen=True)
class PhraseIndex:
    """Persisted postings. ``segment`` and ``slot`` identify each indexed row, including duplicates and null ids."""

    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> PhraseIndex:
        """Index ``docs`` into a new table. Null text has no words, and an oversized text gets its own segment."""
        return cls(write_table(build_postings(docs, segment_bytes), path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PhraseIndex:
        """Load an index written by `build`."""
        return cls(
            spark.read.schema(f"segment bigint, {_POSTINGS_SCHEMA}").parquet(path)
        )

    def documents(self) -> DataFrame:
        """Return the ``segment``, ``slot``, ``doc_id`` and ``n_words`` of each indexed row."""
        structs = "transform(doc_ids, (id, i) -> struct(bigint(i), id, bigint(positions[i + 1] - positions[i])))"
        return self.postings.where("term = ''").selectExpr(
            "segment", f"inline({structs}) AS (slot, doc_id, n_words)"
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, block_bytes: int = QUERY_BLOCK_BYTES
    ) -> DataFrame:
        """Find all in-order occurrences of each phrase's ``words``, with at most ``slop`` intervening words.

        Each match has the document's ``segment``, ``slot`` and ``doc_id``, the word positions ``start`` and
        ``end`` (exclusive; the earliest end for that start), and the remaining columns of its phrase.
        Empty phrases match nothing. The phrases are sized and broadcast in blocks of about
        ``block_bytes``, and each block shuffles only the posting lists for its own terms.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        valid_phrases = Lookup.of(
            phrases.where("size(words) > 0 AND forall(words, word -> word <> '')")
        )
        n_blocks = max(math.ceil(valid_phrases.n_bytes / block_bytes), 1)
        block_id = F.pmod(F.xxhash64(*phrases.columns), F.lit(n_blocks))
        blocks = (valid_phrases.rows.where(block_id == i) for i in range(n_blocks))
        return reduce(
            lambda acc, df: acc.union(df),
            (self._search_block(block, slop) for block in blocks),
        )

    def _search_block(self, phrases: DataFrame, slop: int) -> DataFrame:
        spark = phrases.sparkSession
        table = phrases.toArrow()
        schema = StructType(
            [*StructType.fromDDL(_MATCHES_SCHEMA), *phrases.drop("words").schema]
        )
        if not len(table):
            return spark.createDataFrame([], schema)
        batch = pa.concat_batches(table.to_batches())
        encoded = to_lists(
            batch["words"].flatten().dictionary_encode(),
            batch["words"].offsets.to_numpy(),
        )
        broadcast_phrases = spark.sparkContext.broadcast(
            batch.drop_columns("words").append_column("words", encoded)
        )

        def search_segments(
            postings: pa.RecordBatch, bounds: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            for start, stop in pairwise(bounds):
                yield from _search_segment(
                    postings[start:stop], broadcast_phrases.value, slop
                )

        terms = phrases.selectExpr(
            "explode(array_append(words, '')) AS term"
        ).distinct()
        matching_postings = self.postings.join(F.broadcast(terms), "term", "left_semi")
        return map_groups(matching_postings, ["segment"], search_segments, schema)
