"""`pyspark.ml` estimators wrapping the classifiers, for use with Spark's evaluators, tuning and pipeline persistence.

Features must be a vector or array of at most 63 binary values, and labels must be 0 or 1. Any other
value, including null, fails the job rather than being coerced.
"""

from __future__ import annotations

from abc import abstractmethod
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.functions.subtrees import TreeOptions
from tallyrank.operators import boosting
from tallyrank.operators.encoding import pattern_counts
from tallyrank.operators.joins import Lookup
from tallyrank.operators.metrics import cohen_kappa
from tallyrank.operators.neighbors import NEIGHBORS, NeighborSearch
from tallyrank.operators.pattern_index import MAX_FEATURES
from tallyrank.operators.winnowing import kept_features, restrict_features
from tallyrank.scratch import checkpoint
from tallyrank.sources.models import load_model, save_model


def _as_bit(value: Column, field_name: str) -> Column:
    return F.when(value.isin(0, 1), value.cast("bigint")).otherwise(
        F.raise_error(f"{field_name} must be 0 or 1")
    )


class _ColumnParams(HasFeaturesCol, HasLabelCol, HasPredictionCol):
    def _pattern(self, dataset: DataFrame) -> Column:
        features = F.col(self.getFeaturesCol())
        if isinstance(dataset.schema[self.getFeaturesCol()].dataType, VectorUDT):
            features = vector_to_array(features)
        packed = F.aggregate(
            F.reverse(features),
            F.expr("0L"),
            lambda acc, x: 2 * acc + _as_bit(x, "features"),
        )
        size_error = F.raise_error(
            f"every row needs a list of at most {MAX_FEATURES} features"
        )
        return F.when(F.array_size(features) <= MAX_FEATURES, packed).otherwise(
            size_error
        )

    def _counts(self, dataset: DataFrame) -> DataFrame:
        label = _as_bit(F.col(self.getLabelCol()), "labels")
        return pattern_counts(
            dataset.select(
                self._pattern(dataset).alias("pattern"), label.alias("label")
            )
        )


class _NeighborParams(_ColumnParams):
    k = Param(
        Params._dummy(),
        "k",
        "the number of neighbours, before ties",
        TypeConverters.toInt,
    )

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(k=NEIGHBORS)._set(**params)


class _TreeParams(_ColumnParams):
    trials = Param(
        Params._dummy(),
        "trials",
        "the most trees to boost; 1 gives a single tree",
        TypeConverters.toInt,
    )
    rules = Param(
        Params._dummy(),
        "rules",
        "whether each tree is turned into a rule set",
        TypeConverters.toBoolean,
    )
    winnow = Param(
        Params._dummy(),
        "winnow",
        "whether unhelpful features are dropped first",
        TypeConverters.toBoolean,
    )
    minCases = Param(
        Params._dummy(),
        "minCases",
        "the rows needed on each side of a split",
        TypeConverters.toFloat,
    )
    confidence = Param(
        Params._dummy(),
        "confidence",
        "pruning confidence; less prunes more",
        TypeConverters.toFloat,
    )

    def __init__(self, **params: Any):
        super().__init__()
        defaults = TreeOptions()
        self._setDefault(minCases=defaults.min_cases, confidence=defaults.confidence)
        self._setDefault(trials=1, rules=False, winnow=False)._set(**params)


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(self.instance.table, f"{path}/data")


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> TableModel:
        model = super().load(path)
        model.table = load_model(self.sparkSession, f"{path}/data")
        return model


class TableModel(Model, _ColumnParams, MLWritable, MLReadable):
    """A fitted model whose state is the DataFrame ``table``."""

    table: DataFrame

    @abstractmethod
    def _predict(self, patterns: DataFrame) -> DataFrame:
        """Add a ``predicted`` column to a DataFrame of distinct patterns."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded = dataset.withColumn("_pattern", self._pattern(dataset))
        predictions = self._predict(
            encoded.selectExpr("_pattern AS pattern").distinct()
        )
        predictions = predictions.selectExpr(
            "pattern AS _pattern", f"double(predicted) AS `{self.getPredictionCol()}`"
        )
        return (
            Lookup.of(predictions)
            .join_to(encoded, ["_pattern"], "left")
            .drop("_pattern")
        )

    def write(self) -> _TableWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> _TableReader:
        return _TableReader(cls)


class NearestNeighborModel(_NeighborParams, TableModel):
    """A fitted k-NN model that stores the pattern counts of the training data."""

    def _predict(self, patterns: DataFrame) -> DataFrame:
        return NeighborSearch.over(self.table).classify(
            patterns, [self.getOrDefault("k")]
        )


class GainRatioTreeModel(_TreeParams, TableModel):
    """A fitted model that stores the leaves or rules of each boosting trial. See `tallyrank.operators.boosting`."""

    def _predict(self, patterns: DataFrame) -> DataFrame:
        return boosting.predict(self.table, patterns, [self.getOrDefault("trials")])


class NearestNeighborClassifier(
    _NeighborParams, Estimator, DefaultParamsReadable, DefaultParamsWritable
):
    """Exact k-nearest-neighbour classifier. All rows tied with the k-th neighbour are included in the vote."""

    def _fit(self, dataset: DataFrame) -> NearestNeighborModel:
        model = self._copyValues(NearestNeighborModel())
        model.table = checkpoint(self._counts(dataset))
        return model


class GainRatioTreeClassifier(
    _TreeParams, Estimator, DefaultParamsReadable, DefaultParamsWritable
):
    """Pruned gain-ratio tree or rule set classifier with optional boosting.

    Feature selection (winnowing) uses only the training data of each fit.
    """

    def _fit(self, dataset: DataFrame) -> GainRatioTreeModel:
        trials, rules, winnow, *limits = map(
            self.getOrDefault, ("trials", "rules", "winnow", "minCases", "confidence")
        )
        counts = self._counts(dataset)
        options = TreeOptions(*limits)
        if winnow:
            counts = checkpoint(counts.withColumn("fit_no", F.lit(1)))
            by = ["fit_no"]
            counts = restrict_features(
                counts, kept_features(counts, MAX_FEATURES, by, options), by
            )
        ensemble = boosting.boost(counts, trials=trials, options=options)
        model = self._copyValues(GainRatioTreeModel())
        model.table = ensemble.rule_sets() if rules else ensemble.trees
        return model


class KappaEvaluator(
    Evaluator,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Multiclass Cohen's kappa evaluator, for tuning any classifier with Spark's validators.

    Returns 0 (chance-level agreement) when kappa is undefined, for example with a single class.
    """

    def __init__(self, **params: Any):
        super().__init__()
        self._set(**params)

    def _evaluate(self, dataset: DataFrame) -> float:
        scored = dataset.select(
            *(
                F.col(name).cast("double")
                for name in (self.getLabelCol(), self.getPredictionCol())
            )
        )
        return (
            cohen_kappa(scored.toDF("actual", "predicted").dropna()).first().kappa
            or 0.0
        )
