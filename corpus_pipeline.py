"""Build packed training sequences from raw documents: ``python corpus_pipeline.py TABLES OUT_DIR``.

Each stage consumes the full output of the previous stage. All stages except the last preserve
their input columns, and every stage handles an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.decontamination import drop_contaminated
from tallyrank.llm.jaccard_join import drop_near_duplicates
from tallyrank.llm.jobs import PACKING_END_ID, TOKENIZER
from tallyrank.llm.language_id import drop_unidentified, fit_language_model
from tallyrank.llm.line_dedup import drop_duplicate_lines
from tallyrank.llm.packing import pack_documents
from tallyrank.llm.tables import BENCHMARK, DOCUMENTS
from tallyrank.llm.tokens import resolve_tokenizer_path
from tallyrank.scratch import new_scratch_path
from tallyrank.session import build_session
from tallyrank.sources.versioned import VersionedFolder


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on labeled rows and drop documents whose text is null, ambiguous or has no letters."""
    return drop_unidentified(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop lines within edit distance 1 of an earlier line, drop documents left empty, and recompute ``n_chars``."""
    return drop_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their text matching benchmark passages. Documents with no words are kept."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token IDs into chunks packed into 1,024-token sequences, grouping similar documents."""
    return pack_documents(docs, resolve_tokenizer_path(TOKENIZER), PACKING_END_ID)


STAGES = [
    ("language_id", keep_clear_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run `STAGES` on the documents in ``sf_dir``, checkpoint each output as Parquet, and return the packed chunks.

    Rerunning with the same ``out_dir`` resumes after the last completed stage, so use a new one if the input changes.
    """
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        checkpoint = VersionedFolder(spark, f"{out_dir}/{name}")
        stage_path = checkpoint.versions().get(0) or checkpoint.commit(
            0, stage(spark, docs, sf_dir).write.parquet
        )
        docs = spark.read.parquet(stage_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="the folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables, arguments.out_dir).drop(
        "ids"
    ).show()
