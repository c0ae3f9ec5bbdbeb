"""Tokenize full documents using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import itertools
import json
import os
import string
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyrank.llm.arrays import (
    sizes_to_bounds,
    from_bytes,
    chunk_slices,
    concat_ranges,
    to_bytes,
)
from tallyrank.llm.batches import (
    coalesce_batches,
    limit_arrow_batch_size,
    text_chunk_slices,
)

_CHUNK_BYTES = 6 << 20
_REMEMBERED_BYTES = 24 << 20
_BYTES_PER_CALL = 1 << 14
_IDS_PER_BATCH = 1 << 16

# Ordered character classes. A split requires the preceding character to have at least a given class.
_VISIBLE, _ALPHANUMERIC, _NOTHING = 1, 2, 3


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_table(default: int, values: dict[str, int]) -> bytes:
    table = np.full(256, default, np.uint8)
    for characters, value in values.items():
        table[list(characters.encode())] = value
    return table.tobytes()


_BYTE_CLASSES = _byte_table(
    0,
    {string.punctuation: _VISIBLE, string.ascii_letters + string.digits: _ALPHANUMERIC},
)


def _cut_needs(definition: dict) -> bytes:
    """Map each byte to the minimum class of the preceding character that guarantees a pre-tokenizer split.

    The byte-level regex always splits between a visible character and whitespace, and between an
    alphanumeric character and punctuation. No split points are assumed for other tokenizers.
    """
    splitter = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    is_supported = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex")
        and not splitter["add_prefix_space"]
    )
    is_context_sensitive = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    if not is_supported or is_context_sensitive or definition.get("normalizer"):
        return _byte_table(_NOTHING, {})
    added_token_chars = "".join(token["content"] for token in added_tokens)
    return _byte_table(
        _NOTHING,
        {
            " \t\r\n": _VISIBLE,
            string.punctuation: _ALPHANUMERIC,
            added_token_chars: _NOTHING,
        },
    )


def _max_token_id(definition: dict) -> int:
    vocabulary = definition["model"]["vocab"]
    ids = (
        vocabulary.values() if isinstance(vocabulary, dict) else range(len(vocabulary))
    )
    return max(
        itertools.chain(
            ids, (token["id"] for token in definition.get("added_tokens") or [])
        )
    )


class CachingEncoder:
    """Encoder that caches token ids per distinct word, matching the tokenizer's output several times faster."""

    def __init__(self, definition: str):
        # Disable parallelism because each Spark task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cut_needs = _cut_needs(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and per-text offsets, without adding special tokens."""
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        data, text_bounds = from_bytes(texts)
        splits = self._cuts(data, text_bounds)
        words = to_bytes(data, splits).dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        starts = self._bounds[cache_indices]
        codes = words.indices.to_numpy()
        sizes = (self._bounds[cache_indices + 1] - starts)[codes]
        ids = [
            self._ids[concat_ranges(starts[codes[chunk]], sizes[chunk])]
            for chunk in chunk_slices(sizes, _IDS_PER_BATCH)
        ]
        return (
            np.concatenate([self._ids[:0], *ids]),
            sizes_to_bounds(sizes)[np.searchsorted(splits, text_bounds)],
        )

    def _forget(self) -> None:
        self._words, self._ids, self._bounds = (
            pa.array([], pa.binary()),
            np.zeros(0, np.int32),
            sizes_to_bounds([]),
        )

    def _cuts(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        raw = bytearray(data)
        byte_classes = np.frombuffer(raw.translate(_BYTE_CLASSES), np.uint8)
        # U+00C0..U+07FF has no whitespace. U+00C0..U+00FF is all letters except the multiplication and division signs.
        lead_idx = np.flatnonzero((data >= 0xC3) & (data <= 0xDF))
        is_letter = (
            (data[lead_idx] == 0xC3)
            & (data[lead_idx + 1] != 0x97)
            & (data[lead_idx + 1] != 0xB7)
        )
        byte_classes[lead_idx + 1] = np.where(is_letter, _ALPHANUMERIC, _VISIBLE)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = (
            byte_classes[:-1]
            >= np.frombuffer(raw.translate(self._cut_needs), np.uint8)[1:]
        )
        is_split[text_bounds] = True
        return np.flatnonzero(is_split)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any misses."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        ids, sizes = [self._ids], []
        for chunk in chunk_slices(
            pc.binary_length(new_words).to_numpy(), _BYTES_PER_CALL
        ):
            batch = (
                new_words[chunk]
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            token_ids = [
                enc.ids
                for enc in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(itertools.chain.from_iterable(token_ids), np.int32))
            sizes += map(len, token_ids)
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), np.concatenate(ids)
        self._bounds = np.concatenate(
            [self._bounds[:-1], self._bounds[-1] + sizes_to_bounds(sizes)]
        )
        return cache_indices


class SharedTokenizer:
    """A driver-local tokenizer file, broadcast once to the executors, and its end-of-document token id."""

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.largest_id = max(end_id, _max_token_id(json.loads(definition)))
        limit_arrow_batch_size(spark)
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def function(
        self, compute: Callable[[np.ndarray, np.ndarray], pa.Array], return_type: str
    ) -> Callable[[Column | str], Column]:
        """Build a UDF that passes the token ids and offsets of full texts to ``compute``. Nulls count as empty text."""
        broadcast_state = self._shared
        end_id = self.end_id

        def tokenize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
            state = broadcast_state.value
            if "encoder" not in state:
                state["encoder"] = CachingEncoder(state["definition"])
            for batch_group in coalesce_batches(batches, _CHUNK_BYTES // 2):
                texts = pa.concat_arrays(batch_group).cast(pa.string()).fill_null("")
                for chunk in text_chunk_slices(texts, _CHUNK_BYTES):
                    ids, bounds = state["encoder"].encode(texts[chunk])
                    yield compute(
                        np.insert(ids, bounds[1:], end_id),
                        bounds + np.arange(len(bounds)),
                    )
            pa.default_memory_pool().release_unused()

        return F.arrow_udf(tokenize_batches, return_type)
