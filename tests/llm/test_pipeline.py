"""End-to-end tests for the pipeline stages, using a synthetic corpus with injected defects."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyrank.llm.tables import BENCHMARK, DOCUMENTS
from tallyrank.sources.versioned import VersionedFolder
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_corpus_df,
    generate_text,
)

BENCHMARK_TEXT = generate_text("item", 30)
FOOTER = generate_text("footer", 8)


@pytest.fixture
def data_dir(spark, tmp_path):
    spark.createDataFrame([(1, BENCHMARK_TEXT)], BENCHMARK.schema).write.parquet(
        BENCHMARK.path(str(tmp_path))
    )
    return str(tmp_path)


def test_each_stage_removes_its_target_defect_and_rerun_resumes(
    spark, data_dir, encode, monkeypatch
):
    alphabets = {"aj": "abcdefghij", "kt": "klmnopqrst"}
    clean_docs = {
        i: (generate_text(i, 100, alphabets[lang]), lang)
        for i, lang in enumerate(["aj", "kt"] * 10)
    }
    defective_texts = {
        20: f"{generate_text(20, 100)}\n{FOOTER}",
        21: f"{generate_text(21, 100)}\n{FOOTER}!",
        30: "1234 5678",
        31: clean_docs[0][0],
        32: f"{clean_docs[2][0]} and so on",
        33: f"{generate_text(33, 100)} {BENCHMARK_TEXT}",
    }
    all_docs = clean_docs | {
        doc_id: (text, "aj") for doc_id, text in defective_texts.items()
    }
    rows = [
        (doc_id, text, lang, "web", len(text))
        for doc_id, (text, lang) in all_docs.items()
    ]
    spark.createDataFrame(rows, DOCUMENTS.schema).write.parquet(
        DOCUMENTS.path(data_dir)
    )
    pieces_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")

    expected_ids = set(all_docs)
    for (name, _), dropped_id in zip(corpus_pipeline.STAGES, (30, 31, 32, 33)):
        stage_df = spark.read.parquet(
            VersionedFolder(spark, f"{data_dir}/out/{name}").versions()[0]
        )
        expected_ids.remove(dropped_id)
        assert sorted(row.doc_id for row in stage_df.collect()) == sorted(expected_ids)
        assert stage_df.dtypes == DOCUMENTS.read(spark, data_dir).dtypes
    assert stage_df.where("doc_id = 21").collect() == [
        (21, generate_text(21, 100), "aj", "web", len(generate_text(21, 100)))
    ]
    packed_counts = dict(pieces_df.groupBy("doc_id").sum("length").collect())
    assert packed_counts == {
        row.doc_id: len(encode(row.text)) + 1 for row in stage_df.collect()
    }

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert (
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").count()
        == pieces_df.count()
    )


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(spark, data_dir):
    lang = F.expr("IF(doc_id > 4, 'aj', NULL)")
    input_df = docs_df = make_corpus_df(spark, EDGE_CASE_ROWS).withColumns(
        {"lang": lang, "n_chars": F.expr("bigint(NULL)")}
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert_extra_columns_preserved(docs_df, input_df)
    assert docs_df.where("doc_id = 8").first().text == LONG_TEXT
    first_pieces_df = (
        pack_stage(spark, docs_df, data_dir).where("start = 0").orderBy("doc_id")
    )
    assert [row.doc_id for row in first_pieces_df.collect()] == [
        None,
        4,
        5,
        7,
        7,
        8,
        2**63 - 1,
    ]


def test_handles_empty_corpus(spark, data_dir):
    spark.createDataFrame([], DOCUMENTS.schema).write.parquet(DOCUMENTS.path(data_dir))
    assert corpus_pipeline.run(spark, data_dir).collect() == []
