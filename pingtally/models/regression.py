"""Fit, save and apply ridge regressions on categorical features with Spark ML.

Features are hashed, so no vocabulary is collected to the driver. Nulls have no effect, and neither
do unseen values unless they collide with a seen one. Identical examples are aggregated into one
weighted row, so the optimizer iterates over feature combinations rather than clients.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtally.sinks.scratch import checkpointed

# The hash space scales with cardinality, so about one value in this many collides at any size.
SLOTS_PER_VALUE = 128

# L2 regularization strength, expressed as the precision of each coefficient's normal prior.
PRIOR_PRECISION = 10.0

# Stop when the loss changes by less than this; further iterations do not improve predictions.
_CONVERGENCE_TOLERANCE = 1e-4

# Predicted probabilities are clipped to [_MARGIN, 1 - _MARGIN].
_MARGIN = 1e-6


def fit_logistic_regression(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, path: str
) -> None:
    """Fit a logistic regression of boolean ``label_col``; save it to the new folder ``path``."""
    label = F.col(label_col).cast("double").alias("label")
    weighted_examples = examples.groupBy(*feature_cols, label).agg(
        F.count("*").alias("weight")
    )
    _fit_and_save(
        LogisticRegression(family="binomial"),
        weighted_examples,
        feature_cols,
        [0.0, 1.0],
        path,
    )


def fit_linear_regression(
    examples: DataFrame, feature_cols: Sequence[str], label: Column, path: str
) -> None:
    """Fit a linear regression of ``label`` and save it to the new folder ``path``."""
    weighted_examples = examples.groupBy(*feature_cols).agg(
        F.avg(label).alias("label"), F.count("*").alias("weight")
    )
    _fit_and_save(
        LinearRegression(solver="l-bfgs"), weighted_examples, feature_cols, [0.0], path
    )


def with_predicted_probability(df: DataFrame, path: str, output_col: str) -> DataFrame:
    """Add the probability predicted by a model saved with ``fit_logistic_regression``."""
    probability = vector_to_array(F.col("probability"))[1]
    clipped = F.least(F.greatest(probability, F.lit(_MARGIN)), F.lit(1 - _MARGIN))
    return (
        PipelineModel.load(path)
        .transform(df)
        .select(*df.columns, clipped.alias(output_col))
    )


def with_predicted_value(df: DataFrame, path: str, output_col: str) -> DataFrame:
    """Add the value predicted by a model saved with ``fit_linear_regression``."""
    scored = PipelineModel.load(path).transform(df)
    return scored.select(*df.columns, F.col("prediction").alias(output_col))


def _fit_and_save(
    estimator: Estimator,
    weighted_examples: DataFrame,
    feature_cols: Sequence[str],
    dummy_labels: list[float],
    path: str,
) -> None:
    # Featureless rows of negligible weight keep the fit defined on empty or single-label input.
    dummy_examples = weighted_examples.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(dummy_labels)).alias("label"), F.lit(0.01).alias("weight")
    )
    training = checkpointed(
        weighted_examples.unionByName(dummy_examples, allowMissingColumns=True)
    )
    total_weight, *cardinalities = training.agg(
        F.sum("weight"), *map(F.count_distinct, feature_cols)
    ).first()
    num_features = 1 << (SLOTS_PER_VALUE * sum(cardinalities)).bit_length()
    estimator.setParams(
        weightCol="weight",
        regParam=PRIOR_PRECISION / total_weight,
        standardization=False,
        tol=_CONVERGENCE_TOLERANCE,
    )
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=num_features
    )
    Pipeline(stages=[hasher, estimator]).fit(training).save(path)
