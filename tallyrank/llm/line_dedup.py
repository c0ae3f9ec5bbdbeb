"""Corpus-wide line deduplication by exact match or small edit distance.

Identical lines are grouped first. Each distinct line then emits its deletion neighbourhood as hashed
join keys. Lines with matching keys are verified by edit distance, and the earliest line is kept.

A neighbourhood is many times larger than its line, so a lossless prefilter runs first. If a line is split
into ``k + 1`` segments, ``k`` edits leave at least one intact (Li et al. 2011). Only lines that share such
a segment with another line emit variants, and only the variants that leave the segment intact.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.batches import map_batches, text_chunk_slices
from tallyrank.llm.documents import fetch_texts, with_doc_key
from tallyrank.llm.line_variants import variant_hashes, within_edit_distance
from tallyrank.operators.joins import salted_join
from tallyrank.scratch import Materializer, workspace, write_table

MAX_EDITS = 1
MIN_CHARS = 20

_LINES = r"split(row.text, '\n')"
_NOT_BLANK = r"RLIKE r'\S'"


def _segment_expressions(max_edits: int) -> list[tuple[str, str, str]]:
    """Return SQL for the hash, start and end of each segment that a ``line`` may share with a near duplicate.

    ``n_chars`` is the line's length. The shorter line is split evenly. In the longer line, a segment's offset
    shifts by at most the number of edits before it, and its distance from the end by at most the number after it.
    """
    segments = []
    for length_diff in range(max_edits + 1 if max_edits else 0):
        length = f"(n_chars - {length_diff})"
        for edits_before in range(max_edits + 1):
            edits_after = max_edits - edits_before
            for shift in range(
                max(-edits_before, length_diff - edits_after),
                min(edits_before, length_diff + edits_after) + 1,
            ):
                start, end = (
                    f"int({length} * {boundary}L DIV {max_edits + 1} + {shift})"
                    for boundary in (edits_before, edits_before + 1)
                )
                content = f"substr(line, {start} + 1, {end} - {start})"
                segments.append(
                    (f"xxhash64({length}, {edits_before}, {content})", start, end)
                )
    return segments


def _hashed_lines(keyed_docs: DataFrame, max_edits: int) -> DataFrame:
    """Return each non-blank line's position (``place``), 128-bit ``digest``, ``n_chars`` and hashed ``segments``."""
    lines = keyed_docs.selectExpr(
        "doc", f"posexplode({_LINES}) AS (line_no, line)"
    ).where(f"line {_NOT_BLANK}")
    return lines.withColumn("n_chars", F.length("line")).selectExpr(
        "struct(doc, line_no) AS place",
        "struct(xxhash64(line) AS high, xxhash64(n_chars, line) AS low) AS digest",
        "n_chars",
        f"CAST(array({', '.join(hash_sql for hash_sql, _, _ in _segment_expressions(max_edits))}) AS array<bigint>) AS segments",
    )


def _find_candidate_lines(
    keyed_docs: DataFrame,
    distinct_lines: DataFrame,
    max_edits: int,
    store: Materializer,
) -> DataFrame:
    """Return each distinct ``line`` with shared segments, its ``rank`` by position, and the segments' intersection."""
    segment_structs = (
        f"struct(segments[{i}], {start}, {end})"
        for i, (_, start, end) in enumerate(_segment_expressions(max_edits))
    )
    segments = distinct_lines.selectExpr(
        "line_id",
        f"inline(array({', '.join(segment_structs)})) AS (segment, start, end)",
    )
    shared_segments = store(segments.groupBy("segment").count().where("count > 1"))
    fixed_ranges = salted_join(
        segments, shared_segments, ["segment"], shared_segments, "left_semi"
    ).groupBy("line_id")
    fixed_ranges = fixed_ranges.agg(
        F.expr("max(start) AS fixed_start"), F.expr("min(end) AS fixed_end")
    )
    positions = store(
        distinct_lines.select("line_id", "first.*")
        .join(fixed_ranges.hint("shuffle_hash"), "line_id")
        .drop("line_id")
    )
    ranked = positions.orderBy("doc", "line_no").withColumn(
        "rank", F.monotonically_increasing_id()
    )
    to_fetch = ranked.groupBy("doc").agg(
        F.expr("collect_list(struct(line_no, rank, fixed_start, fixed_end)) AS wanted")
    )

    lines = fetch_texts(keyed_docs, store(to_fetch)).selectExpr(
        "doc", "wanted", r"split(text, '\n') AS lines"
    )
    candidate_lines_sql = "inline(transform(wanted, one -> struct(one, lines[one.line_no]))) AS (one, line)"
    return store(
        lines.selectExpr("doc", candidate_lines_sql).select("doc", "one.*", "line")
    )


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``doc`` and ``line_no`` of candidate lines that are within ``max_edits`` of an earlier candidate."""

    def emit_variants(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunk_slices(batch["line"]):
            rank, start, end = (
                batch[name][chunk].to_numpy()
                for name in ("rank", "fixed_start", "fixed_end")
            )
            for line_idx, hashes in variant_hashes(
                batch["line"][chunk].to_pylist(), start, end, max_edits
            ):
                yield pa.record_batch({"variant": hashes, "rank": rank[line_idx]})

    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            [
                within_edit_distance(*pair, max_edits)
                for pair in zip(left.to_pylist(), right.to_pylist())
            ]
        )

    variants = map_batches(
        candidates.drop("doc"), emit_variants, "variant bigint, rank bigint"
    )
    # Lines that share a variant are all near duplicates of each other, so compare each only with the earliest.
    earliest = variants.groupBy("variant").agg(
        F.expr("min(rank) AS earlier"), F.expr("max(rank) AS last")
    )
    matches = variants.join(
        earliest.where("earlier < last").hint("shuffle_hash"), "variant"
    )
    rank_pairs = (
        matches.where("earlier < rank")
        .select("rank", "earlier")
        .distinct()
        .hint("merge")
    )
    pairs = rank_pairs.join(
        candidates.selectExpr("rank AS earlier", "line AS other"), "earlier"
    ).join(candidates, "rank")
    return pairs.where(
        F.arrow_udf(is_near_duplicate, "boolean")("line", "other")
    ).select("doc", "line_no")


def _remove_duplicate_lines(
    docs: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return each input ``row`` with its ``n_lines``, ``dropped_lines`` indices and deduplicated ``text``."""
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and less than min_chars")
    keyed_docs = with_doc_key(docs)
    with workspace(docs.sparkSession) as store:
        lines = store(_hashed_lines(keyed_docs, max_edits))
        digest_aggs = (
            F.any_value(name).alias(name) for name in ("n_chars", "segments")
        )
        distinct_lines = lines.groupBy("digest").agg(
            F.expr("min(place) AS first"), F.expr("count(*) AS count"), *digest_aggs
        )
        distinct_lines = store(
            distinct_lines.withColumn("line_id", F.monotonically_increasing_id())
        )
        duplicate_digests = distinct_lines.where("count > 1").select("digest", "first")
        duplicates = salted_join(
            lines.select("digest", "place"),
            duplicate_digests,
            ["digest"],
            distinct_lines,
        )
        duplicates = duplicates.where("place <> first").select("place.*")
        if max_edits:
            candidates = _find_candidate_lines(
                keyed_docs,
                distinct_lines.where(f"n_chars >= {min_chars}"),
                max_edits,
                store,
            )
            duplicates = duplicates.union(_find_near_duplicates(candidates, max_edits))
        dropped = write_table(
            duplicates.groupBy("doc").agg(
                F.expr("sort_array(collect_set(line_no)) AS dropped")
            )
        )

    lines = keyed_docs.join(dropped, "doc", "left").selectExpr(
        "row", "dropped", f"{_LINES} AS lines"
    )
    retained_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), dropped), line_no -> lines[line_no])"
    output_exprs = (
        "bigint(coalesce(array_size(lines), 0)) AS n_lines",
        "coalesce(dropped, array()) AS dropped_lines",
        rf"IF(dropped IS NULL, row.text, array_join({retained_lines_sql}, '\n')) AS text",
    )
    # The inline generator prevents a downstream filter on the text from re-splitting it once per line.
    return lines.selectExpr("row", f"inline(array(struct({', '.join(output_exprs)})))")


def deduplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_lines``, zero-based ``dropped_lines`` indices and deduplicated ``text``.

    Lines are split on line feeds and ordered by ``doc_id`` and position. A line is dropped if it equals an
    earlier line, or if both have at least ``min_chars`` characters and are within ``max_edits`` edits. Blank
    lines are kept. Each line has roughly ``length ** max_edits`` variants.

    A null text has no lines and stays null. Null ids sort first, and different texts with the same id
    are ordered by hash. Duplicate rows are treated as one document and all receive the same result.
    """
    return _remove_duplicate_lines(docs, max_edits, min_chars).select(
        "row.doc_id", "n_lines", "dropped_lines", "text"
    )


def drop_duplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return ``docs`` with the texts from `deduplicate_lines`, dropping documents that deduplication made blank."""
    deduplicated = _remove_duplicate_lines(docs, max_edits, min_chars).where(
        f"size(dropped_lines) = 0 OR text {_NOT_BLANK}"
    )
    return deduplicated.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
