"""Logistic regression over named feature columns, shared by the risk and turnout models."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.functions import ColumnLike
from caderneta.functions.amounts import zero_if_null
from caderneta.operators.bounded import collect_distinct_values
from caderneta.session import materialize
from caderneta.sources.stored import read_dataset, write_dataset

INTERCEPT = "(intercept)"

# Model coefficients keyed by feature name, including the intercept.
Weights = Mapping[str, float]

_REG_PARAM = 1e-3


def smoothed_rate(
    successes: ColumnLike, trials: ColumnLike, prior: float, strength: float = 2.0
) -> Column:
    """Return `successes / trials` smoothed towards `prior` with `strength` pseudo-observations. Never null."""
    return (zero_if_null(successes) + prior * strength) / (
        zero_if_null(trials) + strength
    )


def fit_logistic(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    bin_width: float = 0.05,
) -> Weights:
    """Fit a logistic regression for the boolean `label_col` on non-null numeric features.

    The input is scanned once. Features are rounded to multiples of `bin_width` so that similar samples collapse into
    one weighted row, and the solver iterates over those rows. One all-zero sample per class acts as a prior,
    which keeps the fit well defined when the input is empty or contains only one class.
    """
    binned_features = F.array(
        *(F.rint(F.col(name) / bin_width) * bin_width for name in feature_cols)
    )
    aggregated = train_df.groupBy(binned_features.alias("point")).agg(
        F.avg(F.col(label_col).cast("int")).alias("label"), F.count("*").alias("cases")
    )
    prior = train_df.sparkSession.range(1, numPartitions=1).select(
        F.lit([0.0] * len(feature_cols)), F.lit(0.5), F.lit(2)
    )
    weighted_df = materialize(
        aggregated.union(prior)
        .withColumn("features", array_to_vector(F.col("point")))
        .drop("point")
    )
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="cases", regParam=_REG_PARAM
    ).fit(weighted_df)
    return {
        INTERCEPT: model.intercept,
        **dict(zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)),
    }


def predict_probability(weights: Weights) -> Column:
    """Return the predicted probability, computed from the feature columns named in `weights`."""
    terms = (
        F.lit(weight) if name == INTERCEPT else F.col(name) * weight
        for name, weight in weights.items()
    )
    return 1 / (1 + F.exp(-sum(terms)))


def store_weights(spark: SparkSession, weights: Weights, root: str, name: str) -> None:
    """Store a fitted model as a table with one row per feature."""
    weights_table = pa.table(
        {"feature": list(weights), "weight": list(weights.values())}
    )
    write_dataset(spark.createDataFrame(weights_table), root, name)


def load_weights(spark: SparkSession, root: str, name: str) -> Weights:
    """Load model weights written by `store_weights`."""
    return dict(
        collect_distinct_values(read_dataset(spark, root, name), "feature", "weight")
    )
