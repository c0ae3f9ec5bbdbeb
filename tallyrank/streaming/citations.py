"""Streaming jobs for bibliography updates and citation notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions import bibliography
from tallyrank.operators.graph import degrees, valid_links
from tallyrank.operators.graph_statistics import normalize_histogram
from tallyrank.operators.numbering import top_k_per_group
from tallyrank.operators.papers import build_citation_edges, parse_papers, split_entries
from tallyrank.scratch import new_scratch_path
from tallyrank.sources.tables import BIB_UPDATES, CITATION_LINKS
from tallyrank.sources.versioned import KeyedTable, VersionedTable
from tallyrank.streaming.runner import StreamJob, deduplicate_by_id


class LinkLog(StreamJob):
    """Appends each update's citation edges to ``links``, and records without a paper ID to ``quarantine``."""

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        links_schema = "update_id bigint, citing_id string, cited_id string"
        quarantine_schema = "update_id bigint, record_no int, record string"
        self.links = VersionedTable(spark, f"{out_dir}/links", links_schema)
        self.quarantine = VersionedTable(
            spark, f"{out_dir}/quarantine", quarantine_schema
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return deduplicate_by_id(
            source.where("NOT withdrawn").select("update_id", "raw_text"), "update_id"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        papers = parse_papers(split_entries(batch))
        self.links.write(build_citation_edges(papers, ["update_id"]), batch_id)
        self.quarantine.write(papers.where("paper_id IS NULL"), batch_id)


class PaperVersions(StreamJob):
    """Upserts each paper's latest record and the number of updates containing the paper into ``papers``."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        schema = "paper_id string, update_id bigint, withdrawn boolean, title string, n_references int, n_updates bigint"
        self.papers = KeyedTable(spark, f"{out_dir}/papers", schema, ["paper_id"])

    def transform(self, source: DataFrame) -> DataFrame:
        def build_version(record: Column, position: Column) -> Column:
            title = bibliography.title(record)
            n_references = F.size(bibliography.references(record))
            fields = (
                position.alias("record_no"),
                "withdrawn",
                title.alias("title"),
                n_references.alias("n_references"),
            )
            return F.struct("issued_at", "update_id", *fields)

        # Explode each update into one row per record, followed by one null-version row per distinct paper.
        # Counting the null-version rows counts each update once, even if it has several records for a paper.
        updates = deduplicate_by_id(source, "update_id").withColumn(
            "records", bibliography.records("raw_text")
        )
        parsed = updates.select(
            F.transform("records", bibliography.paper_id).alias("ids"),
            F.transform("records", build_version).alias("versions"),
        )
        rows = parsed.selectExpr(
            "inline(arrays_zip(concat(ids, array_distinct(ids)), versions)) AS (paper_id, version)"
        )
        by_paper = rows.where("paper_id IS NOT NULL").groupBy("paper_id")
        latest = by_paper.agg(
            F.expr("max(version) AS latest"),
            F.expr("count_if(version IS NULL) AS n_updates"),
        )
        return latest.select("paper_id", "latest.*", "n_updates")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.papers.upsert(batch, batch_id)


class CitationCounts(StreamJob):
    """Upserts per-paper citation counts into ``in_degrees`` and writes their ``distribution`` after each batch."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        histogram_schema = "in_degree bigint, n_papers bigint"
        self.in_degrees = KeyedTable(
            spark,
            f"{out_dir}/in_degrees",
            "paper_id string, in_degree bigint",
            ["paper_id"],
        )
        self.distribution = VersionedTable(
            spark, f"{out_dir}/distribution", f"{histogram_schema}, fraction double"
        )
        self._histogram = VersionedTable(
            spark, f"{out_dir}/histogram", histogram_schema
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return degrees(
            deduplicate_by_id(valid_links(source).drop("reported_at"), "notice_id")
        ).drop("out_degree")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.in_degrees.upsert(batch, batch_id)
        # Only papers in this batch can change bins: decrement each one's old bin and increment its new bin.
        decrements = self.in_degrees.read(batch_id - 1, matching=batch).selectExpr(
            "in_degree", "-1L"
        )
        bin_counts = (
            self._histogram.read(batch_id - 1)
            .union(decrements)
            .union(batch.selectExpr("in_degree", "1L"))
        )
        histogram = (
            bin_counts.groupBy("in_degree")
            .agg(F.expr("sum(n_papers) AS n_papers"))
            .where("n_papers > 0")
        )
        self.distribution.write(
            normalize_histogram(self._histogram.write(histogram, batch_id)), batch_id
        )


class DailyTopCited(StreamJob):
    """Maintains the ``k`` most cited papers per day, updating a day's ranking when late notices change it."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, out_dir: str, k: int = 10):
        super().__init__(spark, out_dir)
        self.k = k
        schema = "report_day date, top array<struct<place int, cited_id string, n_citations bigint>>"
        self.days = KeyedTable(spark, f"{out_dir}/daily_top", schema, ["report_day"])

    def transform(self, source: DataFrame) -> DataFrame:
        dated_links = valid_links(source).where("reported_at IS NOT NULL")
        notices = dated_links.selectExpr(
            "notice_id", "date(reported_at) AS report_day", "cited_id"
        )
        by_day_and_paper = deduplicate_by_id(notices, "notice_id").groupBy(
            "report_day", "cited_id"
        )
        return by_day_and_paper.agg(F.expr("count(*) AS n_citations"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Counts never decrease, so the only candidates are the previous top k and the papers updated in this batch.
        previous_top = self.days.read(
            batch_id - 1, matching=batch.select("report_day").distinct()
        )
        candidates = (
            previous_top.selectExpr("report_day", "inline(top)")
            .drop("place")
            .unionByName(batch)
        )
        counts = candidates.groupBy("report_day", "cited_id").agg(
            F.expr("max(n_citations) AS n_citations")
        )
        top = top_k_per_group(
            counts, [F.desc("n_citations"), "cited_id"], self.k, ["report_day"]
        ).groupBy("report_day")
        rankings = top.agg(
            F.expr(
                "sort_array(collect_list(struct(place, cited_id, n_citations))) AS top"
            )
        )
        self.days.upsert(rankings, batch_id)

    def lists(self) -> DataFrame:
        """Return the rankings with one row per day and ranked paper."""
        return self.days.read().selectExpr("report_day", "inline(top)")


def stream_update_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill `LinkLog` from the stored bibliography updates and return the citation edges."""
    job = LinkLog(spark, out_dir or new_scratch_path(spark, "link-log"))
    job.backfill(BIB_UPDATES, data_dir)
    return job.links.read_all()


def stream_paper_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill `PaperVersions` from the stored bibliography updates and return each paper's latest version."""
    job = PaperVersions(spark, out_dir or new_scratch_path(spark, "paper-versions"))
    job.backfill(BIB_UPDATES, data_dir)
    return job.papers.read()


def stream_in_degree_distribution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill `CitationCounts` from the stored citation notices and return the latest in-degree distribution."""
    job = CitationCounts(spark, out_dir or new_scratch_path(spark, "citation-counts"))
    job.backfill(CITATION_LINKS, data_dir)
    return job.distribution.read()


def stream_daily_top_cited(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill `DailyTopCited` from the stored citation notices and return the daily rankings."""
    job = DailyTopCited(spark, out_dir or new_scratch_path(spark, "daily-top-cited"))
    job.backfill(CITATION_LINKS, data_dir)
    return job.lists()
