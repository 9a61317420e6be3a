"""Train, save, apply and evaluate a binary classifier. Shared by all propensity models."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    greatest,
    lit,
    log1p,
    transform,
    when,
)

from shopstrata.functions.numbers import zero_if_null
from shopstrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_REGULARIZATION_WEIGHT = 1e-3


@dataclass(frozen=True)
class PredictionResult:
    """A model's saved predictions and evaluation metrics."""

    rows: DataFrame
    quality: Mapping[str, float | None]


def reported(name: str, rows: DataFrame, **metrics: float | None) -> PredictionResult:
    """Log a model's evaluation metrics and return them with its predictions."""
    log.info("Model %s: %s", name, metrics)
    return PredictionResult(rows, metrics)


def log_scale(value: Column | str) -> Column:
    """Apply ln(1 + x) to reduce skew in counts and amounts, treating nulls and negatives as 0."""
    return log1p(greatest(value, lit(0)))


def one_hot(value: Column, categories: Sequence[str | int]) -> list[Column]:
    """One-hot encode `value` as one boolean column per category."""
    return [value == category for category in categories]


@dataclass(frozen=True)
class Classifier:
    """Logistic regression that predicts the boolean `outcome` from numeric or boolean `features`.

    Null and non-finite feature values are imputed as 0, so every row gets a score.
    """

    name: str
    outcome: str
    features: Sequence[Column]

    def run(
        self,
        warehouse: Warehouse,
        train_df: DataFrame,
        test_df: DataFrame,
        keep: Sequence[str],
    ) -> PredictionResult:
        """Fit and save the model, then save and evaluate its predictions for `test_df`."""
        model_dir = warehouse.new_model_folder(self.name)
        self.fit(train_df).save(model_dir)
        predictions = self.score(model_dir, test_df).select(
            *keep, self.outcome, "score"
        )
        saved_df = warehouse.save(f"ml.{self.name}", predictions)
        return reported(
            self.name, saved_df, area_under_roc=self._area_under_roc(saved_df)
        )

    def fit(self, train_df: DataFrame) -> LogisticRegressionModel:
        """Fit the model with a weak uniform prior that keeps it defined if a class is missing."""
        examples = train_df.select(
            self._vector().alias("features"),
            col(self.outcome).cast("double").alias("label"),
            lit(1.0).alias("weight"),
        )
        prior = train_df.sparkSession.range(2, numPartitions=1).select(
            array_to_vector(array_repeat(lit(0.0), len(self.features))),
            col("id").cast("double"),
            lit(_REGULARIZATION_WEIGHT),
        )
        estimator = LogisticRegression(
            weightCol="weight", regParam=0.01, maxIter=30, tol=1e-4
        )
        return estimator.fit(examples.union(prior))

    def score(self, model_dir: str, rows: DataFrame) -> DataFrame:
        """Add a `score` column with the positive-class probability from a saved model."""
        model = LogisticRegressionModel.load(model_dir)
        scored = model.transform(rows.withColumn("features", self._vector()))
        return scored.select(
            *rows.columns, vector_to_array(col("probability"))[1].alias("score")
        )

    def _vector(self) -> Column:
        values = array(*(feature.cast("double") for feature in self.features))
        imputed = transform(
            values, lambda x: zero_if_null(when(F.abs(x) < float("inf"), x))
        )
        return array_to_vector(imputed)

    def _area_under_roc(self, predictions: DataFrame) -> float | None:
        if predictions.select(self.outcome).distinct().count() < 2:
            return None
        labelled = predictions.withColumn("label", col(self.outcome).cast("double"))
        return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
            labelled
        )
