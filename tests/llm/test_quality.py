"""Tests for the quality rule ensemble: text statistics, the compiled score and held-out accuracy."""

import math
import random

import pytest

from tallyrank.llm import jobs
from tallyrank.llm.quality import (
    STATISTICS,
    RuleEnsemble,
    fit_rule_ensemble,
    score_quality,
    text_statistics,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_text,
    read_table_rows,
)
from tests.sessions import get_executed_plan

LABELS_SCHEMA = "doc_id bigint, label int"


@pytest.fixture(scope="module")
def examples():
    """Return synthetic texts, labeled low quality only when both short and uppercase."""
    rng = random.Random(0)
    features = [(rng.random() < 0.5, rng.random() < 0.5) for _ in range(600)]
    texts = [
        generate_text(i, rng.randint(10, 30) if is_short else rng.randint(60, 90))
        for i, (is_short, _) in enumerate(features)
    ]
    return [
        (i, text.upper() if flags[1] else text, int(not all(flags)))
        for i, (text, flags) in enumerate(zip(texts, features))
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    labels = [(doc_id, label) for doc_id, _, label in examples[:400]] + [
        (None, 1),
        (500, None),
        (501, 7),
        (9999, 0),
    ]
    docs_df = make_corpus_df(spark, [row[:2] for row in examples + examples[:20]])
    return fit_rule_ensemble(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), sample_size=300
    )


def test_text_statistics_match_hand_computed_values(spark):
    null_stats, text_stats = text_statistics(
        make_corpus_df(spark, [(1, None), (2, "Éa 12.\nb b $\nÉa 12.")])
    ).collect()
    assert null_stats.asDict() == dict.fromkeys(STATISTICS, 0) | {
        "distinct_line_share": 1
    }
    assert text_stats == pytest.approx(
        (19, 7, 19 / 7, 7 / 3, 4 / 7, 2 / 3, 6 / 19, 2 / 6, 4 / 19, 1 / 19, 2 / 7)
    )


def test_model_learns_conjunction_with_few_rules(spark, examples, model):
    held_out = examples[400:]
    predictions = score_quality(
        make_corpus_df(spark, [row[:2] for row in held_out]), model
    ).collect()
    assert [row.predicted for row in predictions] == [label for *_, label in held_out]
    assert len(model.weights) < 15 and any(" AND " in rule for rule in model.weights)
    assert RuleEnsemble.from_rules(model.rules(spark)) == model


def test_score_is_sigmoid_of_summed_matching_rule_weights(spark):
    model = RuleEnsemble(
        {
            "true": -1.0,
            "n_words > 1.5D": 1.0,
            "n_words > 2.5D AND digit_share <= 0.1D": 2e-1,
        }
    )
    scored_df = score_quality(
        make_corpus_df(spark, [(1, None), (2, "a b"), (3, "a b c"), (4, "1 2 3")]),
        model,
    )
    log_odds = [math.log(row.score / (1 - row.score)) for row in scored_df.collect()]
    assert log_odds == pytest.approx([-1, 0, 0.2, 0])
    assert [row.predicted for row in scored_df.collect()] == [0, 1, 1, 1]
    plan = get_executed_plan(scored_df.where("predicted = 1"))
    assert (
        "Python" not in plan
        and "Exchange" not in plan
        and plan.count("array_remove(split(") == 1
    )


def test_scores_every_edge_case_row(spark, model):
    rows = score_quality(make_corpus_df(spark, EDGE_CASE_ROWS), model).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert all(0 < row.score < 1 for row in rows) and rows[0].score == rows[1].score
    assert score_quality(make_corpus_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "share"),
    [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4), ([(1, 1), (2, 0)], 1 / 2)],
)
def test_score_is_constant_without_informative_features(spark, labels, share):
    docs_df = make_corpus_df(spark, [(1, "same"), (2, "same")])
    model = fit_rule_ensemble(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [
        row.score for row in score_quality(docs_df, model).collect()
    ] == pytest.approx([share] * 2)


def test_held_out_recall_exceeds_80_percent_per_class(spark, generated_tables):
    data_dir = str(generated_tables / "sf0.01")
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "quality"))
    held_out = [
        row
        for row in jobs.quality_scores(spark, data_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    for label in (0, 1):
        predictions = [row.predicted for row in held_out if labels[row.doc_id] == label]
        assert predictions.count(label) > 0.8 * len(predictions)
