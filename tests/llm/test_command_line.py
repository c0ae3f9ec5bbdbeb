"""Tests for the corpus operator CLI. Archive corruption is simulated."""

from datetime import UTC, datetime

from tallyrank.llm.__main__ import main
from tallyrank.llm.token_store import TokenStore
from tallyrank.llm.warc import format_record


def test_run_command_writes_report_and_token_store(spark, sample_dir, tmp_path, capsys):
    assert main(["run", "token_store_manifest", sample_dir, str(tmp_path)]) == 0
    report_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert (
        report_df.count()
        == TokenStore(spark, str(tmp_path / "tokens")).read().count()
        > 0
    )


def test_audit_command_fails_on_corrupted_replica(spark, tmp_path, capsys):
    for replica, html in (("first", "good"), ("second", "g00d")):
        (tmp_path / replica).mkdir()
        (tmp_path / replica / "a.warc").write_bytes(
            format_record(1, None, html, datetime(2025, 1, 1, tzinfo=UTC))
        )
    assert (
        main(
            [
                "audit",
                str(tmp_path / "first"),
                str(tmp_path / "second"),
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert "altered" in capsys.readouterr().out
