"""Tests for dump parsing and the citation job's text input and output. All records are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from tallyrank.operators.papers import parse_papers
from tallyrank.plans import bibliography
from tallyrank.sources import reports
from tallyrank.sources.dump_files import read_records
from tests.comparison import assert_same_rows
from tests.handmade import SAMPLE_PAPERS
from tests.sessions import configured


def _read_output_lines(output_dir):
    return [
        line
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def test_parse_papers_handles_edge_cases(spark):
    expected = [
        ("Plain\n#@Someone\n#indexp1\n#%p2\n#%p2\n", "p1", "Plain", ["p2", "p2"]),
        ("C# notes\n#indexp2\n", "p2", "C", []),
        ("No id\n#%p1\n", None, "No id", ["p1"]),
        ("Spaced\n#index 7\n#index8\n", None, "Spaced", []),
        ("Bare\n#indexp3\n#%\n#%p1\n", "p3", "Bare", ["p1"]),
        ("Dash\n#indexp4-x\n#indexp5\n#%p1_y\n", "p4", "Dash", ["p1"]),
        ("\x00\t \r\n", None, "", []),
    ]
    records_df = spark.createDataFrame([row[:1] for row in expected], "record string")
    assert [tuple(row) for row in parse_papers(records_df).collect()] == expected


def test_records_do_not_depend_on_file_splits(spark, tmp_path):
    text = "".join(f"#*Title {i}{'#' * (i % 4)}" for i in range(120))
    (tmp_path / "dump.txt").write_text(text)
    with configured(
        spark,
        {"spark.sql.files.maxPartitionBytes": 37, "spark.sql.files.openCostInBytes": 1},
    ):
        records_df = read_records(spark, str(tmp_path / "dump.txt"))
        assert records_df.rdd.getNumPartitions() > 30
        assert sorted(row.record for row in records_df.collect()) == sorted(
            text.split("#*")
        )


def test_analyze_dump_writes_all_three_reports(spark, tmp_path):
    (tmp_path / "dump.txt").write_text("".join(SAMPLE_PAPERS))
    top_df = bibliography.analyze_dump(
        spark, str(tmp_path / "dump.txt"), str(tmp_path / "out")
    )

    expected_ranks = {
        "Gamma": 0.076292407029,
        "Alpha": 0.044550809005,
        "Beta": 0.044111687551,
    }
    assert {row.title: row.page_rank for row in top_df.collect()} == pytest.approx(
        expected_ranks, rel=1e-10
    )
    report_lines = _read_output_lines(tmp_path / "out/topten")
    link_lines = _read_output_lines(tmp_path / "out/links")
    assert [line.split("\t")[:2] for line in report_lines] == [
        ["Gamma", "3"],
        ["Alpha", "3"],
        ["Beta", "2"],
    ]
    assert sorted(link_lines) == [
        "\t".join(link) for link in "ab ac bc bd ca cb cx ea ea ec".split()
    ]
    distribution_df = reports.read_degree_distribution(spark, str(tmp_path / "out"))
    assert_same_rows(distribution_df.collect(), [(1, 2 / 6), (2, 1 / 6), (3, 2 / 6)])


def test_top_papers_round_trip_preserves_titles_and_order(spark, tmp_path):
    titles = [
        "\N{BYTE ORDER MARK}first",
        "tab\there",
        '"quoted"',
        'a "b',
        "two\nlines",
        "cr\rlf\r\nend",
    ]
    titles += ["back\\slash\\"]
    titles += [
        "",
        '""',
        "\N{NO-BREAK SPACE}padded\N{NO-BREAK SPACE}",
        "a,b",
        "null",
        "nul\x00byte",
        'x\\"y',
    ]
    rows = [
        (position, title, 7, 1 / position) for position, title in enumerate(titles, 1)
    ]
    report_df = spark.createDataFrame(
        rows[::-1], "place int, title string, in_degree bigint, page_rank double"
    )
    reports.write_top_papers(report_df, str(tmp_path))
    assert [
        tuple(row) for row in reports.read_top_papers(spark, str(tmp_path)).collect()
    ] == [row[1:] for row in rows]


def test_existing_report_is_not_overwritten(spark, odd_dir, tmp_path):
    (tmp_path / "links").mkdir()
    (tmp_path / "links/precious.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        bibliography.citation_link_export(spark, odd_dir, str(tmp_path))
    assert (tmp_path / "links/precious.txt").read_text() == "keep"


def test_loaded_papers_are_queryable_with_sql(spark, odd_dir):
    papers = bibliography.paper_table_load(spark, odd_dir).collect()
    assert spark.sql("SELECT * FROM papers").count() == len(papers)
    assert_same_rows(
        spark.sql("SELECT * FROM citing_papers").collect(),
        [p for p in papers if p.paper_references],
    )


def test_records_without_id_are_quarantined_unchanged(spark, odd_dir, tmp_path):
    report = bibliography.dump_quality_report(spark, odd_dir, str(tmp_path)).first()
    quarantined = [
        row.record for row in spark.read.parquet(str(tmp_path / "quarantine")).collect()
    ]
    assert len(quarantined) == report.n_without_id
    assert {" \n", " here\r\n#%b\r\n"} < set(quarantined)
