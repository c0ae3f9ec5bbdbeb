"""Parse tagged records into papers and citation edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.functions import bibliography


def split_entries(entries: DataFrame) -> DataFrame:
    """Explode ``raw_text`` into one row per ``record``, with a 1-based ``record_no`` within the entry."""
    records = entries.select(
        "*", F.posexplode(bibliography.records("raw_text")).alias("record_no", "record")
    )
    return records.withColumn("record_no", F.expr("record_no + 1")).drop("raw_text")


def drop_empty_records(records: DataFrame) -> DataFrame:
    """Drop empty records, such as the one before a file's first tag."""
    return records.where("record <> ''")


def extract_titles(records: DataFrame) -> DataFrame:
    """Add each record's ``title``, which may be empty but is never null."""
    return records.withColumn("title", bibliography.title("record"))


def extract_paper_ids(records: DataFrame) -> DataFrame:
    """Add each record's ``paper_id``, null if it has none."""
    return records.withColumn("paper_id", bibliography.paper_id("record"))


def extract_references(records: DataFrame) -> DataFrame:
    """Add ``refs``, the array of ids that each record cites."""
    return records.withColumn("refs", bibliography.references("record"))


def parse_papers(records: DataFrame) -> DataFrame:
    """Add ``paper_id``, ``title`` and ``refs``. Fields that a job does not select are never computed."""
    return extract_references(extract_titles(extract_paper_ids(records)))


def filter_citing_papers(papers: DataFrame) -> DataFrame:
    """Keep papers with at least one reference."""
    return papers.where("size(refs) > 0")


def build_citation_edges(papers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one ``(citing_id, cited_id)`` row per reference, skipping records without an id."""
    # A filter before the explode would be pushed below the parsing, and every record would be parsed twice.
    cited_id_sql = "explode_outer(IF(paper_id IS NULL, NULL, refs)) AS cited_id"
    return papers.selectExpr(*keep, "paper_id AS citing_id", cited_id_sql).where(
        "cited_id IS NOT NULL"
    )


def get_latest_per_paper(
    papers: DataFrame, order_by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return ``order_by`` and ``value_cols`` from each paper's latest record, using map-side partial aggregation."""
    latest = F.max_by(F.struct(*order_by, *value_cols), F.struct(*order_by)).alias(
        "last"
    )
    return (
        papers.where("paper_id IS NOT NULL")
        .groupBy("paper_id")
        .agg(latest)
        .select("paper_id", "last.*")
    )


def summarize_dump_quality(entries: DataFrame) -> DataFrame:
    """Return one row of data quality metrics: counts of entries, records and data lost in parsing."""
    records = entries.select(
        F.posexplode_outer(bibliography.records("raw_text")).alias("position", "record")
    )
    parsed = parse_papers(records).withColumns(
        {
            "n_refs": F.array_size("refs"),
            "n_id_tags": bibliography.id_tag_count("record"),
            "n_empty_refs": bibliography.empty_reference_count("record"),
        }
    )
    return parsed.selectExpr(
        "count_if(coalesce(position, 0) = 0) AS n_entries",
        "count_if(position IS NULL) AS n_empty_entries",
        "count(position) AS n_records",
        "count(position) - count(paper_id) AS n_without_id",
        "count_if(title = '') AS n_empty_titles",
        "count_if(n_id_tags > 1) AS n_several_ids",
        "count(DISTINCT paper_id) AS n_distinct_ids",
        "coalesce(sum(IF(paper_id IS NULL, 0, n_refs)), 0) AS n_links",
        "coalesce(sum(IF(paper_id IS NULL, n_refs, 0)), 0) AS n_lost_references",
        "coalesce(sum(n_empty_refs), 0) AS n_empty_references",
    )


def find_duplicate_ids(papers: DataFrame) -> DataFrame:
    """Return ids shared by multiple records, with counts of their distinct titles and reference lists."""
    id_stats = (
        papers.where("paper_id IS NOT NULL")
        .selectExpr(
            "paper_id",
            "title",
            "array_join(refs, ',') AS ref_list",
            "size(refs) AS n_refs",
            "entry_no",
        )
        .groupBy("paper_id")
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr("count(DISTINCT title) AS n_titles"),
            F.expr("count(DISTINCT ref_list) AS n_reference_lists"),
            F.expr("sum(n_refs) AS n_links"),
            F.expr("min(entry_no) AS first_entry_no"),
        )
    )
    return id_stats.where("n_records > 1")


def find_unresolved_ids(papers: DataFrame) -> DataFrame:
    """Return cited ids with no matching record, with counts of their citations and distinct citing papers."""
    citation_counts = (
        build_citation_edges(papers)
        .groupBy("cited_id")
        .agg(
            F.expr("count(*) AS in_degree"),
            F.expr("count(DISTINCT citing_id) AS n_citing_papers"),
        )
    )
    return citation_counts.join(
        papers.selectExpr("paper_id AS cited_id").distinct(), "cited_id", "left_anti"
    )
