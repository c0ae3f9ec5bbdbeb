"""Jobs that run the corpus operators on a directory of tables with production parameters.

Each job returns a report. Jobs that accept ``out_dir`` write their models, indexes or token files there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.decontamination import contamination
from tallyrank.llm.jaccard_join import similarity_classes
from tallyrank.llm.language_id import fit_language_model, identify_languages
from tallyrank.llm.line_dedup import deduplicate_lines
from tallyrank.llm.packing import pack_documents
from tallyrank.llm.phrase_index import PhraseIndex
from tallyrank.llm.quality import fit_rule_ensemble, score_quality
from tallyrank.llm.secret_scan import KINDS, find_secrets
from tallyrank.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tallyrank.llm.token_store import TokenStore
from tallyrank.llm.tokens import resolve_tokenizer_path
from tallyrank.scratch import new_scratch_path

TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
STORE_END_ID = 2

# Holdout sets, excluded from training so that classifier accuracy can be evaluated.
_LANGUAGE_HOLDOUT = "crc32(string(doc_id)) % 5 = 0"
_QUALITY_HOLDOUT = "crc32(string(doc_id)) % 3 = 1"


def language_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a language classifier on 80% of the documents and predict the language of every document."""
    docs = DOCUMENTS.read(spark, data_dir)
    model = fit_language_model(docs.where(f"NOT ({_LANGUAGE_HOLDOUT})"))
    if out_dir:
        model.save(spark, f"{out_dir}/model")
    predictions = identify_languages(docs, model)
    return predictions.selectExpr(
        "doc_id", f"{_LANGUAGE_HOLDOUT} AS held_out", "lang_pred", "score", "ambiguous"
    )


def quality_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit quality rules on two thirds of the labels and score every document."""
    docs = DOCUMENTS.read(spark, data_dir)
    labels = (
        LABELS.read(spark, data_dir)
        .where(f"NOT ({_QUALITY_HOLDOUT})")
        .selectExpr("doc_id", "quality AS label")
    )
    model = fit_rule_ensemble(docs, labels)
    if out_dir:
        model.rules(spark).write.parquet(f"{out_dir}/rules")
    return score_quality(docs, model).selectExpr(
        "doc_id", f"{_QUALITY_HOLDOUT} AS held_out", "score", "predicted"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts and positions of credentials in each document, without exposing their values."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    strong_kinds = [kind.name for kind in KINDS if kind.strong]
    return find_secrets(DOCUMENTS.read(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{name}'))) AS n_{name}"
            for name in strong_kinds
        ),
        f"sha2({format_spans_sql('filter(spans, span -> span.strong)')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        "bigint(size(filter(spans, span -> size(span.linked_starts) > 0))) AS n_linked",
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines of each document that are within one edit of an earlier line in the corpus."""
    return deduplicate_lines(DOCUMENTS.read(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link documents with Jaccard similarity >= 0.8 on five-word shingles, and return their classes and link counts."""
    return similarity_classes(DOCUMENTS.read(spark, data_dir))


def contamination_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index the documents and count the words in each that overlap with benchmark passages."""
    index = PhraseIndex.build(
        DOCUMENTS.read(spark, data_dir), out_dir and f"{out_dir}/index"
    )
    return contamination(index, BENCHMARK.read(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 1,024-token sequences and return each piece with a checksum of its token ids."""
    pieces = pack_documents(
        DOCUMENTS.read(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        PACKING_END_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def token_store_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids as ORC and read back each document's location and checksum."""
    path = f"{out_dir or new_scratch_path(spark, 'token-store')}/tokens"
    docs = DOCUMENTS.read(spark, data_dir)
    return TokenStore.write(
        docs, path, resolve_tokenizer_path(TOKENIZER, tokenizer_dir), STORE_END_ID
    ).manifest()
