"""Streaming jobs for vote file ingestion, vote sheet scoring and model quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.rates import rates
from tallyrank.functions.votes import FEATURES, VOTES, has_valid_votes, vote_pattern
from tallyrank.operators.encoding import (
    VOTE_COUNT_COLUMNS,
    parse_valid_lines,
    dummy_code,
    pattern_counts,
    count_votes,
)
from tallyrank.operators.metrics import binary_outcomes
from tallyrank.operators.neighbors import NeighborSearch
from tallyrank.plans.evaluation import IS_SCORED, MODEL_KEYS, POSITIVE_CLASS
from tallyrank.plans.inputs import read_labelled_rows
from tallyrank.plans.neighbors import classify_sheets
from tallyrank.scratch import new_scratch_path
from tallyrank.sources.tables import NEW_VOTES, PREDICTION_LOG, VOTE_LINES
from tallyrank.sources.versioned import KeyedTable, VersionedTable
from tallyrank.sources.vote_files import faulty_lines, located_lines
from tallyrank.streaming.inbox import LineInbox
from tallyrank.streaming.runner import StreamJob, deduplicate_by_id


class VoteIngestionJob(StreamJob):
    """Routes valid lines to ``features`` and invalid lines to ``quarantine``, and maintains running ``tallies``."""

    inbox_type = LineInbox

    def __init__(self, spark: SparkSession, out_dir: str, is_export: bool = False):
        """Set ``is_export`` for files exported from a table, so quarantined lines keep the table's original text."""
        super().__init__(spark, out_dir)
        self.is_export = is_export
        feature_schema = ", ".join(
            ["party string", *(f"{name} int" for name in FEATURES)]
        )
        quarantine_schema = "file string, line_no bigint, line_text string, n_fields int, fault string, field_no int, bad_value string"
        tally_schema = ", ".join(
            [
                "party string, vote_name string",
                *(f"{name} bigint" for name in VOTE_COUNT_COLUMNS),
            ]
        )
        self.features = VersionedTable(spark, f"{out_dir}/features", feature_schema)
        self.quarantine = VersionedTable(
            spark, f"{out_dir}/quarantine", quarantine_schema
        )
        self.tallies = VersionedTable(spark, f"{out_dir}/tallies", tally_schema)

    def transform(self, source: DataFrame) -> DataFrame:
        return located_lines(source)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        records = parse_valid_lines(batch)
        self.quarantine.write(
            faulty_lines(batch, self.is_export, per_file=True), batch_id
        )
        self.features.write(dummy_code(records, VOTES), batch_id)
        counts = (
            self.tallies.read(batch_id - 1)
            .unionByName(count_votes(records))
            .groupBy("party", "vote_name")
        )
        self.tallies.write(
            counts.agg(*(F.sum(name).alias(name) for name in VOTE_COUNT_COLUMNS)),
            batch_id,
        )


class SheetScoringJob(StreamJob):
    """Appends each valid sheet's k-NN prediction to ``predictions``, and each invalid sheet to ``quarantine``."""

    def __init__(self, spark: SparkSession, out_dir: str, training: DataFrame):
        """Index ``training``, the pattern counts of the labelled records, once for reuse across batches."""
        super().__init__(spark, out_dir)
        schema = (
            "sheet_id bigint, predicted string, n_democrat bigint, n_republican bigint"
        )
        self.predictions = VersionedTable(spark, f"{out_dir}/predictions", schema)
        self.quarantine = VersionedTable(
            spark, f"{out_dir}/quarantine", NEW_VOTES.schema
        )
        self._search = NeighborSearch.over(training)

    def transform(self, source: DataFrame) -> DataFrame:
        return deduplicate_by_id(source, "sheet_id")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.write(batch.where(~has_valid_votes()), batch_id)
        valid_sheets = batch.where(has_valid_votes()).select(
            "sheet_id", vote_pattern().alias("pattern")
        )
        self.predictions.write(classify_sheets(self._search, valid_sheets), batch_id)


class ModelQualityJob(StreamJob):
    """Upserts confusion counts, accuracy and kappa per model and scoring day into ``days``."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        schema = (
            "study_id bigint, learner string, setting int, score_day date, "
            "tp bigint, fp bigint, fn bigint, tn bigint, accuracy double, kappa double"
        )
        self.days = KeyedTable(
            spark, f"{out_dir}/daily_quality", schema, [*MODEL_KEYS, "score_day"]
        )

    def transform(self, source: DataFrame) -> DataFrame:
        scores = source.where(IS_SCORED).withColumn("score_day", F.to_date("scored_at"))
        scores = scores.select("score_id", *self.days.keys, "actual", "predicted")
        return binary_outcomes(
            deduplicate_by_id(scores, "score_id"), POSITIVE_CLASS, self.days.keys
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.days.upsert(batch.select("*", *rates("accuracy", "kappa")), batch_id)


def stream_vote_tallies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill `VoteIngestionJob` from the stored lines and return the vote tallies."""
    job = VoteIngestionJob(
        spark, out_dir or new_scratch_path(spark, "vote-intake"), is_export=True
    )
    job.backfill(VOTE_LINES, data_dir)
    return job.tallies.read()


def stream_knn_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill `SheetScoringJob` from the stored sheets, training on all labelled records, and return predictions."""
    training = pattern_counts(read_labelled_rows(spark, data_dir))
    job = SheetScoringJob(
        spark, out_dir or new_scratch_path(spark, "sheet-scoring"), training
    )
    job.backfill(NEW_VOTES, data_dir)
    return job.predictions.read_all()


def stream_model_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill `ModelQualityJob` from the stored prediction log and return the daily metrics."""
    job = ModelQualityJob(spark, out_dir or new_scratch_path(spark, "model-quality"))
    job.backfill(PREDICTION_LOG, data_dir)
    return job.days.read()
