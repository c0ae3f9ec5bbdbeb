"""An interpretable, rule-based quality classifier (RuleFit; Friedman and Popescu 2008).

A random forest of shallow trees is trained on text statistics. The decision path to each node is a
candidate rule, and lasso logistic regression shrinks most rule weights to zero. The remaining rules compile
into one column expression, so scoring a corpus needs no Python UDFs, shuffles or model files.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.documents import balanced_sample
from tallyrank.scratch import materialize_with_metrics

SAMPLE_SIZE = 10_000

STATISTICS = {
    "n_chars": "chars",
    "n_words": "size(words)",
    "chars_per_word": "chars / greatest(size(words), 1)",
    "words_per_line": "size(words) / size(lines)",
    "distinct_word_share": "size(array_distinct(words)) / greatest(size(words), 1)",
    "distinct_line_share": "size(array_distinct(lines)) / size(lines)",
    "letter_share": "(chars - length(non_letters)) / greatest(chars, 1)",
    "capital_share": "(length(non_lower) - length(non_letters)) / greatest(chars - length(non_letters), 1)",
    "digit_share": r"regexp_count(marks, r'\p{N}') / greatest(chars, 1)",
    "symbol_share": r"regexp_count(marks, r'[^\p{N}.,]') / greatest(chars, 1)",
    "stops_per_word": "regexp_count(marks, '[.]') / greatest(size(words), 1)",
}


def text_statistics(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` and the `STATISTICS` of each full text. Null text is treated as empty."""
    parsed = docs.select(
        *passthrough_cols, F.expr("coalesce(text, '') AS text")
    ).selectExpr(
        *passthrough_cols,
        "length(text) AS chars",
        r"array_remove(split(text, r'\s+'), '') AS words",
        r"split(text, '\n') AS lines",
        r"regexp_replace(text, r'[\p{Ll}\p{Lo}\p{Lm}\p{M}]+', '') AS non_lower",
        r"regexp_replace(non_lower, r'\p{L}+', '') AS non_letters",
        r"regexp_replace(non_letters, r'\s+', '') AS marks",
    )
    # The generator blocks pushdown of a later score filter, which would duplicate these expressions in every rule.
    fields = ", ".join(f"double({sql}) AS {name}" for name, sql in STATISTICS.items())
    return parsed.selectExpr(*passthrough_cols, f"inline(array(struct({fields})))")


@dataclass(frozen=True)
class RuleEnsemble:
    """SQL predicates on the `STATISTICS`, each with a log-odds weight. The ``true`` rule holds the intercept."""

    weights: dict[str, float]

    def score(self) -> Column:
        """Return the probability of label 1 as an expression over the columns of `text_statistics`."""
        log_odds = " + ".join(
            f"IF({rule}, {weight!r}D, 0D)"
            for rule, weight in sorted(self.weights.items())
        )
        return F.expr(f"1 / (1 + exp(-({log_odds})))")

    def rules(self, spark: SparkSession) -> DataFrame:
        """Export the model as a DataFrame of ``rule`` and ``weight`` for inspection or storage."""
        return spark.createDataFrame(
            list(self.weights.items()), "rule string, weight double"
        )

    @classmethod
    def from_rules(cls, rules: DataFrame) -> RuleEnsemble:
        """Load a model from a DataFrame produced by `rules`."""
        return cls(dict(rules.select("rule", "weight").collect()))


def _extract_path_rules(tree: DecisionTreeClassificationModel) -> Iterator[str]:
    """Yield the conjunction of split conditions on the path to each non-root node."""
    names, path = list(STATISTICS), []
    branches = re.findall(
        r"^  ( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$",
        tree.toDebugString,
        re.MULTILINE,
    )
    for indent, feature, comparison, threshold in branches:
        path[len(indent) :] = [((names[int(feature)], comparison), float(threshold))]
        # When two splits share a feature and operator, keep the deeper one because it is stricter.
        yield " AND ".join(
            f"{name} {op} {value!r}D"
            for (name, op), value in sorted(dict(path).items())
        )


def _assemble_features(sample: DataFrame, columns: list[str]) -> DataFrame:
    values = F.expr(f"array({', '.join(f'double({column})' for column in columns)})")
    return sample.select("label", "weight", array_to_vector(values).alias("features"))


def _deduplicate_rules(sample: DataFrame, rules: set[str]) -> list[str]:
    """Keep the shortest of any rules that match the same rows, so the lasso does not split a weight among them."""
    longest_first = sorted(rules, key=lambda rule: (-rule.count(" AND "), rule))
    evaluated = sample.selectExpr(
        "doc_id", f"posexplode(array({', '.join(longest_first)})) AS (rule_no, holds)"
    )
    coverage_hashes = (
        evaluated.where("holds")
        .groupBy("rule_no")
        .agg(F.expr("bit_xor(xxhash64(doc_id))"))
    )
    return sorted(
        {
            digest: longest_first[rule_no]
            for rule_no, digest in sorted(coverage_hashes.collect())
        }.values()
    )


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    n_trees: int = 24,
    depth: int = 3,
    l1_penalty: float = 0.004,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a model on at most ``sample_size`` documents, where ``labels`` maps ``doc_id`` to a ``label`` of 0 or 1.

    Each class gets half the sample and is reweighted to its true proportion. A larger ``l1_penalty``
    selects fewer rules. Other label values and null ids are ignored, and documents are deduplicated by id.
    If there are not two distinguishable classes, the model scores every text with the smoothed rate of label 1.
    """
    sampled_labels = balanced_sample(
        labels.where("label IN (0, 1)").select("doc_id", "label"), sample_size
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    features = text_statistics(labelled, "doc_id", "label", "weight")
    deduplicated = (
        features.groupBy("doc_id")
        .agg(F.min(F.struct("*")).alias("row"))
        .select("row.*")
    )
    # The random forest samples by row position, so sort the input for reproducible results.
    sample, metrics = materialize_with_metrics(
        deduplicated.repartition(1).sortWithinPartitions("doc_id"),
        n="count(*)",
        good="count_if(label = 1)",
    )

    rules: set[str] = set()
    if 0 < metrics["good"] < metrics["n"]:
        forest = RandomForestClassifier(
            numTrees=n_trees,
            maxDepth=depth,
            maxBins=128,
            minInstancesPerNode=2,
            seed=seed,
        )
        rules = {
            rule
            for tree in forest.fit(_assemble_features(sample, list(STATISTICS))).trees
            for rule in _extract_path_rules(tree)
        }
    if not rules:
        return RuleEnsemble(
            {
                "true": math.log(
                    (metrics["good"] + 1) / (metrics["n"] - metrics["good"] + 1)
                )
            }
        )

    candidates = _deduplicate_rules(sample, rules)
    lasso = LogisticRegression(
        regParam=l1_penalty,
        elasticNetParam=1.0,
        weightCol="weight",
        maxIter=100,
        tol=1e-5,
    )
    model = lasso.fit(_assemble_features(sample, candidates))
    nonzero_weights = {
        rule: weight
        for rule, weight in zip(candidates, model.coefficients.toArray().tolist())
        if weight
    }
    return RuleEnsemble({"true": model.intercept, **nonzero_weights})


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` for every row, including empty texts, duplicates and null ids.

    Null text is scored as empty, and a score of exactly 0.5 predicts label 1.
    """
    scored = text_statistics(docs, "doc_id").select(
        "doc_id", model.score().alias("score")
    )
    return scored.withColumn("predicted", F.expr("int(score >= 0.5)"))
