"""Tests for scaled MinHash (FracMinHash) sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from tallyrank.llm import fingerprints as sketches
from tests.llm import brute_force as slow
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_text,
    normalize_rows,
)


def _make_single_row_df(spark, **texts):
    return spark.createDataFrame(
        [tuple(texts.values())], ", ".join(f"{name} string" for name in texts)
    )


def test_sketch_keeps_hashes_below_threshold_or_falls_back_to_minimum(spark):
    sketches_df = make_corpus_df(spark, EDGE_CASE_ROWS).select(
        "text", sketches.fingerprint("text", 1), sketches.fingerprint("text", 8)
    )
    for text, all_hashes, sketch in sketches_df.collect():
        assert len(set(all_hashes)) == len(all_hashes) == len(slow.shingles(text))
        assert sketch == (
            sorted(value for value in all_hashes if value < 2**60) or [min(all_hashes)]
        )


def test_edge_case_rows_get_one_fingerprint_per_distinct_shingle_set(spark):
    rows = sketches.fingerprint_documents(
        make_corpus_df(spark, EDGE_CASE_ROWS)
    ).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    pairs = {
        (slow.shingles(text), tuple(row.fingerprint))
        for (_, text), row in zip(EDGE_CASE_ROWS, rows)
    }
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert sketches.fingerprint_documents(make_corpus_df(spark, [])).collect() == []


def test_containment_detects_short_excerpt_in_long_text(spark):
    excerpt = " ".join(LONG_TEXT.split()[-600:])
    texts_df = _make_single_row_df(
        spark,
        book=LONG_TEXT,
        excerpt=excerpt,
        half=f"{excerpt} {generate_text(9, 600)}",
        word="word",
    )
    book_sketch, excerpt_sketch, half_sketch, word_sketch = map(
        sketches.fingerprint, texts_df.columns
    )
    scores = texts_df.select(
        *(
            sketches.containment(sketch, book_sketch)
            for sketch in (excerpt_sketch, half_sketch, word_sketch)
        )
    ).first()
    assert list(scores) == [1.0, pytest.approx(0.5, abs=0.12), None]
    assert texts_df.select(sketches.resemblance(excerpt_sketch, book_sketch)).first()[
        0
    ] == pytest.approx(0.01, abs=0.004)


def test_sketches_merge_and_downsample_without_source_text(spark):
    words = generate_text(5, 900).split()
    texts_df = _make_single_row_df(
        spark,
        whole=" ".join(words),
        front=" ".join(words[:504]),
        back=" ".join(words[500:]),
    )
    merged = sketches.merge(
        sketches.fingerprint("front", 4), sketches.fingerprint("back", 8), scale=16
    )
    assert texts_df.select(
        merged == sketches.fingerprint("whole", 16), F.size(merged) > 30
    ).first() == (True, True)


def test_corpus_containment_detects_text_spanning_multiple_documents(
    spark, either_size
):
    texts = [generate_text(seed, 700) for seed in range(3)]
    corpus_sketch = sketches.corpus_fingerprint(
        sketches.fingerprint_documents(make_corpus_df(spark, list(enumerate(texts))))
    )
    queries = [
        (1, " ".join(texts)),
        (2, generate_text(7, 300)),
        (None, "word"),
        *[(3, texts[0])] * 8,
    ]
    containment_df = sketches.containment_in_corpus(
        sketches.fingerprint_documents(make_corpus_df(spark, queries)), corpus_sketch
    )
    rounded_df = containment_df.select("doc_id", F.round("containment", 1))
    assert normalize_rows(rounded_df.collect()) == normalize_rows(
        [(1, 1.0), (2, 0.0), (None, None), *[(3, 1.0)] * 8]
    )
