"""Tests for phrase search and contamination detection against a brute-force word scan."""

import hashlib
import random

import pytest

from tallyrank.llm import jobs
from tallyrank.llm.decontamination import contamination, drop_contaminated
from tallyrank.llm.phrase_index import PhraseIndex
from tests.llm import brute_force as slow
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_corpus_df,
    generate_text,
    read_table_rows,
    normalize_rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force_across_segments_and_blocks(spark, tmp_path, slop):
    rng = random.Random(slop)
    rows = [
        (i, " ".join(rng.choices("aaabbcdé", k=rng.randrange(40)))) for i in range(60)
    ]
    phrases = [(i, rng.choices("abcdéz", k=rng.randint(1, 5))) for i in range(50)]
    PhraseIndex.build(
        make_corpus_df(spark, rows), str(tmp_path / "index"), segment_bytes=200
    )
    invalid_phrases = [(90, []), (91, None), (92, ["a", ""]), (93, ["a", None])]
    phrases_df = spark.createDataFrame(
        phrases + invalid_phrases, "phrase_id int, words array<string>"
    )
    matches_df = PhraseIndex.load(spark, str(tmp_path / "index")).search(
        phrases_df, slop, block_bytes=2000
    )
    expected = [
        (doc_id, start, end, phrase_id)
        for doc_id, text in rows
        for phrase_id, phrase in phrases
        for start, end in slow.find_phrase_matches(text.split(), phrase, slop)
    ]
    assert normalize_rows(
        matches_df.drop("segment", "slot").collect()
    ) == normalize_rows(expected)


def test_contamination_handles_edge_case_documents_and_items(spark):
    items = [
        (1, " ".join(LONG_TEXT.split()[-30:]).upper()),
        (2, ", ".join(generate_text(1, 80).split()[10:40])),
        (2, ", ".join(generate_text(1, 80).split()[10:40])),
        (10, " ".join(generate_text(1, 80).split()[25:50])),
        (None, generate_text(2, 50)),
        (3, "çödé 中文"),
        (4, "ÇÖDÉ"),
        (5, "ONE"),
        (6, None),
        (7, "?!"),
    ]
    report_df = contamination(
        PhraseIndex.build(make_corpus_df(spark, EDGE_CASE_ROWS)),
        make_corpus_df(spark, items, ITEMS_SCHEMA),
    )
    assert normalize_rows(report_df.collect()) == normalize_rows(
        slow.compute_contamination(EDGE_CASE_ROWS, items)
    )


def test_drops_at_five_percent_overlap_and_slop_allows_insertions(spark):
    item_words = generate_text("item", 13).split()
    prefixes = [(1, generate_text(1, 247)), (2, generate_text(2, 248)), (None, "")]
    rows = [(doc_id, f"{text} {' '.join(item_words)}") for doc_id, text in prefixes]
    docs_df = make_corpus_df(
        spark,
        [*rows, (3, " ".join([*item_words[:6], "indeed", *item_words[6:]])), (4, None)],
    )
    benchmark_df = spark.createDataFrame([(1, " ".join(item_words))], ITEMS_SCHEMA)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3, 4]
    assert_extra_columns_preserved(clean_df, docs_df)
    assert sorted(
        row.doc_id for row in drop_contaminated(docs_df, benchmark_df, slop=1).collect()
    ) == [2, 4]


def test_keeps_clean_rows_with_duplicate_or_null_ids(spark, either_size):
    item_text = generate_text("item", 20)
    clean_rows = [
        (1, generate_text(1, 30)),
        (None, generate_text(2, 30)),
        (None, generate_text(2, 30)),
        (None, None),
    ]
    docs_df = make_corpus_df(
        spark, [*clean_rows, (1, item_text), (1, item_text), (None, item_text)]
    )
    clean_df = drop_contaminated(
        docs_df, spark.createDataFrame([(1, item_text)], ITEMS_SCHEMA)
    )
    assert normalize_rows(
        clean_df.select("doc_id", "text").collect()
    ) == normalize_rows(clean_rows)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        drop_contaminated(
            make_corpus_df(spark, []),
            make_corpus_df(spark, [(1, "word")], ITEMS_SCHEMA),
        ).collect()
        == []
    )
    report_df = contamination(
        PhraseIndex.build(make_corpus_df(spark, [(1, "word")])),
        make_corpus_df(spark, [], ITEMS_SCHEMA),
    )
    assert report_df.collect() == [(1, 1, 0, [], False)]


def test_contamination_report_job_matches_brute_force(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    items = read_table_rows(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (
            *id_and_counts,
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            contaminated,
        )
        for *id_and_counts, item_ids, contaminated in slow.compute_contamination(
            rows, items
        )
    ]
    assert any(row[2] for row in expected)
    assert normalize_rows(
        jobs.contamination_report(spark, sample_dir).collect()
    ) == normalize_rows(expected)
