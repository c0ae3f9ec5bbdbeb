"""Detect benchmark contamination in a corpus using its positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.llm.phrase_index import PhraseIndex, build_postings, extract_words
from tallyrank.scratch import workspace, write_table

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5


def item_windows(
    benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the distinct n-grams of ``window_words`` ``words`` per ``item_id``. A shorter item is one n-gram."""
    items_df = benchmark_df.select(
        "item_id", extract_words("text").alias("words")
    ).where("size(words) > 0")
    starts_expr = f"sequence(1, greatest(size(words) - {window_words - 1}, 1))"
    ngrams_expr = (
        f"transform({starts_expr}, first -> slice(words, first, {window_words}))"
    )
    return items_df.selectExpr("item_id", f"explode({ngrams_expr}) AS words").distinct()


def contamination(
    index: PhraseIndex,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    min_hit_percent: float = MIN_HIT_PERCENT,
) -> DataFrame:
    """Report ``doc_id``, ``n_words``, ``n_hit``, sorted ``item_ids`` and ``contaminated`` for every indexed row.

    A word is a hit if it falls within any match of a benchmark n-gram, allowing up to ``slop`` inserted
    words. A document is contaminated if it has hits and they cover at least ``min_hit_percent`` of its
    words. Null and empty texts have no words, in both documents and benchmark items.
    Duplicate items count once. Items with a null id produce hits but are omitted from ``item_ids``.
    """
    matches_df = index.search(item_windows(benchmark_df, window_words), slop)
    preceding = (
        Window.partitionBy("segment", "slot")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_hits = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding)), F.lit(0)
    )
    by_doc = matches_df.withColumn("newly_hit", n_new_hits).groupBy("segment", "slot")
    hits_df = by_doc.agg(
        F.expr("sum(newly_hit) AS hit"),
        F.expr("sort_array(collect_set(item_id)) AS items"),
    )
    docs_df = index.documents().join(hits_df.hint("merge"), ["segment", "slot"], "left")
    return docs_df.selectExpr(
        "doc_id",
        "n_words",
        "coalesce(hit, 0) AS n_hit",
        "coalesce(items, array()) AS item_ids",
        f"coalesce(100 * hit >= {min_hit_percent} * n_words, false) AS contaminated",
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    min_hit_percent: float = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the documents flagged by `contamination`.

    Rows are keyed by a hash of id and text, so a clean row is kept even if its id is null or shared with
    a contaminated row. Duplicate rows are kept or dropped together, and texts without words are kept.
    """
    join_key = F.xxhash64(docs_df["doc_id"], docs_df["text"])
    with workspace(docs_df.sparkSession) as store:
        index = PhraseIndex(
            store(build_postings(docs_df.select(join_key.alias("doc_id"), "text")))
        )
        report_df = contamination(
            index, benchmark_df, window_words, slop, min_hit_percent
        )
        contaminated_df = write_table(
            report_df.where("contaminated").select("doc_id").distinct()
        )
    return docs_df.join(
        contaminated_df, join_key == contaminated_df["doc_id"], "left_anti"
    )
