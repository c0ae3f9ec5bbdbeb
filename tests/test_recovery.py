"""Tests for idempotency, out-of-order input and failure recovery in merges and streaming jobs."""

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from tallyrank.operators.graph import in_degrees
from tallyrank.operators.merging import (
    CitationStore,
    PaperStore,
    delivered_versions,
    dump_versions,
)
from tallyrank.plans import updates, updates_sql
from tallyrank.sources.reports import read_top_papers
from tallyrank.sources.tables import BIB_DUMP, BIB_UPDATES, CITATION_LINKS
from tallyrank.sources.versioned import (
    ConcurrentWriteError,
    KeyedTable,
    VersionedFolder,
)
from tallyrank.streaming import citations, votes
from tallyrank.streaming.runner import read_file_stream
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.handmade import EDGE_CASE_TABLES, day, write_rows, write_tables
from tests.sessions import count_scanned_rows


class Stopped(Exception):
    pass


@contextmanager
def stopped_while_writing(table, stop_at):
    """Fail the job after it writes version ``stop_at`` of ``table`` but before that version is committed."""
    original_commit = VersionedFolder.commit

    def failing_commit(folder, version, write):
        def write_and_fail(path):
            write(path)
            raise Stopped

        is_target = version == stop_at and folder.path.removesuffix(
            "/changes"
        ).endswith(f"/{table}")
        return original_commit(folder, version, write_and_fail if is_target else write)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (Stopped, StreamingQueryException)
    ) as exc_info:
        patch.setattr(VersionedFolder, "commit", failing_commit)
        yield
    assert "Stopped" in exc_info.exconly()


def test_keyed_table_keeps_latest_row_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path / "odd [name] {here}"),
        "id bigint, seen int",
        ["id"],
        snapshot_every=2,
    )
    assert table.read().collect() == []
    for version in range(3):
        table.upsert(
            spark.range(version, version + 2).selectExpr("id", f"{version} AS seen"),
            version,
        )
    table.upsert(spark.range(9).selectExpr("id", "99 AS seen"), 2)
    assert dict(table.read().collect()) == {0: 0, 1: 1, 2: 2, 3: 2}
    assert dict(table.read(as_of=1, matching=spark.range(1, 9)).collect()) == {
        1: 1,
        2: 1,
    }


def test_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    store = PaperStore(spark, str(tmp_path / "papers"))
    updates_df = BIB_UPDATES.read(spark, odd_dir)
    store.merge(dump_versions(BIB_DUMP.read(spark, odd_dir)))
    for batch_filter in ("issued_at >= '2025-01-03'", "issued_at < '2025-01-03'"):
        store.merge(delivered_versions(updates_df.where(batch_filter)))
    versions = store.table.changes.versions()
    assert_matches_sql(
        updates.paper_table_upsert(spark, odd_dir, str(tmp_path)),
        updates_sql.MERGED_PAPERS,
        odd_dir,
    )
    assert store.table.changes.versions() == versions


def test_failed_merge_preserves_previous_version(spark, odd_dir, tmp_path):
    with stopped_while_writing("papers", 1):
        updates.paper_table_upsert(spark, odd_dir, str(tmp_path))
    papers_df = PaperStore(spark, str(tmp_path / "papers")).papers()
    assert_same_rows(
        papers_df.collect(), dump_versions(BIB_DUMP.read(spark, odd_dir)).collect()
    )


def test_in_degrees_are_consistent_with_links_after_restart(spark, odd_dir, tmp_path):
    with stopped_while_writing("in_degrees", 1):
        updates.in_degree_refresh(spark, odd_dir, str(tmp_path))
    changed_df = updates.in_degree_refresh(spark, odd_dir, str(tmp_path))
    assert_matches_sql(changed_df, updates_sql.CHANGED_IN_DEGREES, odd_dir)
    store = CitationStore(spark, str(tmp_path))
    assert_same_rows(
        store.in_degrees.read().where("in_degree > 0").collect(),
        in_degrees(store.links()).collect(),
    )


def test_updated_top_papers_are_published_as_current_report(spark, odd_dir, tmp_path):
    top_df = updates.top_papers_after_updates(spark, odd_dir, str(tmp_path)).orderBy(
        "place"
    )
    report_dir = tmp_path / "reports" / (tmp_path / "reports" / "CURRENT").read_text()
    assert (
        read_top_papers(spark, str(report_dir)).collect()
        == top_df.select("title", "in_degree", "page_rank").collect()
    )

    written_paths = set(tmp_path.rglob("*"))
    assert (
        updates.top_papers_after_updates(spark, odd_dir, str(tmp_path))
        .orderBy("place")
        .collect()
        == top_df.collect()
    )
    assert set(tmp_path.rglob("*")) == written_paths


def test_incremental_refresh_parses_only_new_updates(
    spark, odd_dir, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path, bib_dump=EDGE_CASE_TABLES["bib_dump"])
    updates_dir = tmp_path / "bib_updates.parquet"
    updates_dir.mkdir()
    write_rows(
        updates_dir / "early.parquet",
        "bib_updates",
        EDGE_CASE_TABLES["bib_updates"][:7],
    )
    updates.in_degree_refresh(spark, data_dir, str(tmp_path / "out"))

    parsed_counts = []
    monkeypatch.delattr(updates, "dump_versions")
    monkeypatch.setattr(
        updates,
        "delivered_versions",
        lambda df: parsed_counts.append(df.count()) or delivered_versions(df),
    )
    write_rows(
        updates_dir / "late.parquet", "bib_updates", EDGE_CASE_TABLES["bib_updates"][7:]
    )
    changed_df = updates.in_degree_refresh(spark, data_dir, str(tmp_path / "out"))
    assert_matches_sql(changed_df, updates_sql.CHANGED_IN_DEGREES, odd_dir)
    assert parsed_counts == [len(EDGE_CASE_TABLES["bib_updates"]) - 7]


def test_key_lookup_prunes_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, twice bigint", ["id"])
    table.upsert(spark.range(1_000_000).selectExpr("id", "2 * id AS twice"), 0)
    matches_df = table.read(
        matching=spark.createDataFrame([(7,), (123_456,), (-1,)], "id int")
    )
    assert 0 < count_scanned_rows(matches_df) < 150_000
    assert dict(matches_df.collect()) == {7: 14, 123_456: 246_912}


def test_concurrent_write_to_same_version_raises(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(ConcurrentWriteError):
        folder.commit(0, lambda _: folder.commit(0, lambda _: None))
    assert list(folder.versions()) == [0]
    (tmp_path / "0000000000-rival").mkdir()
    (tmp_path / "0000000000-rival" / "_FINISHED").touch()
    with pytest.raises(ConcurrentWriteError):
        folder.versions()


def test_daily_top_cited_counts_late_events_and_ignores_duplicates(spark, tmp_path):
    (tmp_path / "in").mkdir()

    def ingest_file(filename, events):
        write_rows(tmp_path / "in" / filename, "citation_links", events)
        job = citations.DailyTopCited(spark, str(tmp_path / "out"), k=1)
        job.catch_up(
            read_file_stream(spark, str(tmp_path / "in"), CITATION_LINKS.schema)
        )
        return {
            row.report_day.month: (row.cited_id, row.n_citations)
            for row in job.lists().collect()
        }

    initial_events = [
        (1, "x", "a", day(0)),
        (2, "y", "a", day(0)),
        (3, "x", "b", day(0)),
        (4, "x", "c", day(360)),
    ]
    assert ingest_file("first.parquet", initial_events) == {1: ("a", 2), 12: ("c", 1)}
    late_events = [(5, "y", "b", day(0)), (6, "z", "b", day(0)), *initial_events[:2]]
    assert ingest_file("late.parquet", late_events) == {1: ("b", 3), 12: ("c", 1)}
