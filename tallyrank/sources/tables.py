"""Input tables and their declared schemas. Timestamps have no time zone and represent UTC."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyrank.functions.votes import VOTES


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory named ``<name>.parquet`` inside a data directory."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table with its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


_VOTE_COLUMNS = ", ".join(f"{vote} string" for vote in VOTES)

BIB_DUMP = Table("bib_dump", "entry_no bigint, raw_text string")
BIB_UPDATES = Table(
    "bib_updates",
    "update_id bigint, issued_at timestamp_ntz, withdrawn boolean, raw_text string",
)
CITATION_LINKS = Table(
    "citation_links",
    "notice_id bigint, citing_id string, cited_id string, reported_at timestamp_ntz",
)
VOTE_LINES = Table("vote_lines", "line_no bigint, line_text string")
VOTE_RECORDS = Table(
    "vote_records", f"row_id bigint, chamber string, party string, {_VOTE_COLUMNS}"
)
NEW_VOTES = Table(
    "new_votes", f"sheet_id bigint, cast_at timestamp_ntz, {_VOTE_COLUMNS}"
)
PREDICTION_LOG = Table(
    "prediction_log",
    "score_id bigint, study_id bigint, learner string, setting int, resample_no int, case_id bigint, "
    "actual string, predicted string, scored_at timestamp_ntz",
)
TREE_NODES = Table(
    "tree_nodes",
    "node_id bigint, model_name string, trial_no int, trial_weight double, parent_id bigint, "
    "feature string, feature_value int, leaf_party string",
)
MODEL_RULES = Table(
    "model_rules",
    "rule_id bigint, model_name string, conditions array<struct<feature: string, feature_value: int>>, "
    "party string, confidence double",
)
