"""Outlier-robust linear regression, with held-out tests excluded from training."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, percentile_approx, stddev_pop

from voltloom.operators.staging import pin

LABEL = "label"

_NUM_FOLDS = 4
_RIDGE_PENALTY = 1e-3
_REWEIGHT_ITERATIONS = 2
# A row's weight is halved when its error is this multiple of the median absolute error.
_OUTLIER_ERROR_FACTOR = 2.0


def held_out() -> Column:
    """Flag one test in four for validation. Split by test, since a test's cells are correlated."""
    return (col("test_id") % _NUM_FOLDS == 0).alias("held_out")


@dataclass(frozen=True)
class Regression:
    """Wrapper for a fitted MLlib pipeline, which is None if there was no training data."""

    pipeline: PipelineModel | None

    @classmethod
    def train(cls, examples: DataFrame, features: list[str]) -> "Regression":
        """Train on the rows that have a non-null `LABEL` and are not held out.

        Outages and faulty probes cause gross errors in the labels, so the fit uses iteratively
        reweighted least squares to downweight rows with large residuals.
        """
        assembler = VectorAssembler(inputCols=features, outputCol="features")
        train_df = assembler.transform(examples.where(~held_out() & isnotnull(LABEL)))
        (label_stddev,) = train_df.agg(stddev_pop(LABEL)).first()
        if label_stddev is None:
            return cls(None)
        estimator = LinearRegression(
            solver="normal", regParam=_RIDGE_PENALTY * label_stddev, weightCol="weight"
        )
        model = estimator.fit(train_df.withColumn("weight", lit(1.0)))
        for _ in range(_REWEIGHT_ITERATIONS):
            error = F.abs(_linear_prediction(model, features) - col(LABEL))
            (median_error,) = train_df.agg(percentile_approx(error, 0.5)).first()
            if median_error == 0:
                break
            weight = 1 / (1 + (error / (_OUTLIER_ERROR_FACTOR * median_error)) ** 2)
            model = estimator.fit(train_df.withColumn("weight", weight))
        return cls(PipelineModel([assembler, model]))

    @classmethod
    def load(cls, path: str) -> "Regression":
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the pipeline to a new directory. Does nothing if the model is untrained."""
        if self.pipeline is not None:
            self.pipeline.save(path)

    def prediction(self) -> Column:
        """Return the prediction as an expression over the feature columns, or null if untrained."""
        if self.pipeline is None:
            return lit(None).cast("double")
        assembler, model = self.pipeline.stages
        return _linear_prediction(model, assembler.getInputCols())


def train_regression(
    df: DataFrame,
    passthrough_cols: list[str | Column],
    features: Mapping[str, Column],
    label: Column,
) -> tuple[DataFrame, Regression]:
    """Materialize the features, label and `passthrough_cols` once, then train a model on them."""
    feature_cols = [
        feature.cast("double").alias(name) for name, feature in features.items()
    ]
    examples = pin(df.select(*passthrough_cols, *feature_cols, label.alias(LABEL)))
    return examples, Regression.train(examples, [*features])


def _linear_prediction(model: LinearRegressionModel, features: list[str]) -> Column:
    terms = (
        col(name) * float(weight) for name, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))
