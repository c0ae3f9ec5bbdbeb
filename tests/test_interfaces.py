"""Tests for the CLI and the `pyspark.ml` estimators."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler

from tallyrank import cli
from tallyrank.functions.votes import FEATURES, PARTIES
from tallyrank.ml import GainRatioTreeClassifier, NearestNeighborClassifier
from tallyrank.operators.encoding import pattern_counts
from tallyrank.operators.resampling import split_counts_in_half
from tallyrank.plans import inputs, trees
from tests import brute_force as slow
from tests.handmade import SAMPLE_PAPERS


@pytest.mark.parametrize(
    "arguments",
    [[], ["citation-network"], ["citation-network", "dump.txt"], ["run", "nothing"]],
)
def test_missing_arguments_print_usage(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 2
    assert capsys.readouterr().err.startswith("usage: tallyrank")


def test_list_command_describes_every_job(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.table_jobs()) > 100
    assert all(line.endswith(".") for line in lines)


def test_citation_network_command_writes_reports(spark, tmp_path, capsys):
    (tmp_path / "dump.txt").write_text("".join(SAMPLE_PAPERS))
    cli.main(["citation-network", str(tmp_path / "dump.txt"), str(tmp_path / "out")])
    assert "Gamma" in capsys.readouterr().out
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "links",
        "indegreeDist",
        "topten",
    }


def test_run_command_writes_result_and_side_outputs(spark, odd_dir, tmp_path, capsys):
    cli.main(["run", "dump_quality_report", odd_dir, str(tmp_path)])
    report = spark.read.parquet(capsys.readouterr().out.strip()).first()
    assert (
        report.n_without_id == spark.read.parquet(str(tmp_path / "quarantine")).count()
    )


def _make_features_df(spark, members):
    rows = [
        (member.row_id, PARTIES.index(member.party), *map(member.value, FEATURES))
        for member in members
    ]
    return spark.createDataFrame(rows, ["row_id", "label", *FEATURES])


@pytest.mark.parametrize("learner", ["knn", "tree"])
def test_estimators_fit_save_load_and_predict(spark, odd_dir, tmp_path, learner):
    train_set, test_set = slow.holdout_split(slow.load_valid_members(odd_dir))
    if learner == "knn":
        estimator = NearestNeighborClassifier(k=3)
        expected = [
            slow.majority_party(slow.neighbors(member, train_set, 3))
            for member in test_set
        ]
    else:
        estimator = GainRatioTreeClassifier()
        expected = list(map(slow.fit_tree(train_set).predict, test_set))
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        estimator,
    ]
    Pipeline(stages=stages).fit(_make_features_df(spark, train_set)).save(
        str(tmp_path / "model")
    )
    scored_df = PipelineModel.load(str(tmp_path / "model")).transform(
        _make_features_df(spark, test_set)
    )
    assert [
        PARTIES[int(row.prediction)] for row in scored_df.orderBy("row_id").collect()
    ] == expected


@pytest.mark.parametrize(
    "features", ["array(1, NULL)", "array(1, 2)", "array_repeat(1, 64)"]
)
def test_non_binary_or_oversized_feature_vectors_are_rejected(spark, features):
    with pytest.raises(Exception, match="must be 0 or 1|at most 63"):
        NearestNeighborClassifier().fit(
            spark.range(1).selectExpr(f"{features} AS features", "0 AS label")
        )


def test_tree_estimator_selects_features_from_training_data(spark, odd_dir):
    train_set, test_set = slow.holdout_split(slow.load_valid_members(odd_dir))
    train_df = (
        inputs.read_holdout_rows(spark, odd_dir)
        .where("NOT is_test")
        .selectExpr("*", "1 AS fit_no")
    )
    selected_features = slow.winnow_features(
        *slow.expand_split_counts(
            split_counts_in_half(
                pattern_counts(train_df, ["fit_no"]), ["fit_no"]
            ).collect()
        )
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        GainRatioTreeClassifier(winnow=True),
    ]
    scored_df = (
        Pipeline(stages=stages)
        .fit(_make_features_df(spark, train_set))
        .transform(_make_features_df(spark, test_set))
    )
    predicted = [
        PARTIES[int(row.prediction)] for row in scored_df.orderBy("row_id").collect()
    ]
    assert predicted == list(
        map(slow.fit_tree(train_set, features=selected_features).predict, test_set)
    )
    assert predicted != list(map(slow.fit_tree(train_set).predict, test_set))
