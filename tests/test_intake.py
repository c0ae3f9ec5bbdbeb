"""Tests for the side outputs of ingestion and streaming jobs. The invalid rows are synthetic."""

from pathlib import Path
from tallyrank.operators.encoding import pattern_counts
from tallyrank.plans import inputs
from tallyrank.sources.tables import BIB_UPDATES, NEW_VOTES
from tallyrank.streaming.citations import LinkLog
from tallyrank.streaming.votes import SheetScoringJob, stream_vote_tallies
from tests.handmade import EDGE_CASE_TABLES, write_rows, write_tables


def _replicate_to_three_files(data_dir, table_name):
    """Write ``table_name`` as three Parquet files, each with all of its rows, and return the data directory."""
    (data_dir / f"{table_name}.parquet").mkdir()
    for i in range(3):
        write_rows(
            data_dir / f"{table_name}.parquet" / f"{i}.parquet",
            table_name,
            EDGE_CASE_TABLES[table_name],
        )
    return str(data_dir)


def test_record_without_id_is_quarantined_once(spark, tmp_path):
    job = LinkLog(spark, str(tmp_path / "out"))
    job.backfill(BIB_UPDATES, _replicate_to_three_files(tmp_path, "bib_updates"))
    assert list(job.links.versions()) == [0, 1, 2]
    assert job.quarantine.read_all().collect() == [(7, 2, "no id\n#%a\n")]


def test_invalid_sheet_is_quarantined_once(spark, odd_dir, tmp_path):
    job = SheetScoringJob(
        spark,
        str(tmp_path / "out"),
        pattern_counts(inputs.read_labelled_rows(spark, odd_dir)),
    )
    job.backfill(NEW_VOTES, _replicate_to_three_files(tmp_path, "new_votes"))
    assert sorted(row.sheet_id for row in job.quarantine.read_all().collect()) == [1, 2]
    assert job.predictions.read_all().count() == 40
