"""K-means segmentation of students by attendance rate, amount paid and amount overdue."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta import rules
from caderneta.functions.amounts import decimal_sum
from caderneta.functions.cells import parse_number
from caderneta.operators.aggregates import aggregate_by, union_by_name
from caderneta.operators.columns import cast_decimals_to_double
from caderneta.plans.selections import (
    confirmed,
    has_attendance_status,
    filter_standard_statuses,
    exclude_interest,
)
from caderneta.schemas import STUDENT_KEYS
from caderneta.session import materialize, run_concurrently
from caderneta.sources.feeds import read_tables

_SEEDS = (1, 2, 3)
_FITTING_PARTITIONS = 4


def build_student_profiles(
    attendance: DataFrame, payment_detail: DataFrame, debts: DataFrame
) -> DataFrame:
    """Compute the attendance rate, amount paid and amount overdue for each student with an attendance record."""
    facts = union_by_name(
        filter_standard_statuses(attendance).select(
            *STUDENT_KEYS,
            has_attendance_status(rules.PRESENT).cast("int").alias("came")
        ),
        confirmed(payment_detail).select(
            *STUDENT_KEYS, parse_number("valor").alias("paid")
        ),
        exclude_interest(debts).select(
            *STUDENT_KEYS, parse_number("valor_divida").alias("overdue")
        ),
    )
    aggregations = {
        "presence_rate": F.avg("came"),
        "paid": decimal_sum("paid"),
        "overdue": decimal_sum("overdue"),
    }
    return cast_decimals_to_double(
        aggregate_by(facts, STUDENT_KEYS, aggregations)
    ).filter(F.col("presence_rate").isNotNull())


def assign_student_segments(
    profiles: DataFrame, num_segments: int = 5, cell_size: float = 0.05
) -> DataFrame:
    """Add each student's `segment`. Segments are numbered in ascending order of attendance.

    Amounts are log-scaled so that a few very large accounts do not form their own clusters.
    Centroids are fitted to the non-empty cells of a grid with a spacing of `cell_size` standard deviations, weighted
    by student count. The number of cells levels off as the data grows, so k-means iterations stay cheap.
    """
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    log_amounts = [
        F.log1p(F.greatest(name, F.lit(0.0))) for name in ("paid", "overdue")
    ]
    scaled_df = profiles.withColumn(
        "point", _standardize(profiles, [F.col("presence_rate"), *log_amounts])
    )

    centres = sorted(
        centre.tolist()
        for centre in _fit_best_kmeans(
            scaled_df, num_segments, cell_size
        ).clusterCenters()
    )
    distances = F.array(*map(_squared_distance, centres))
    nearest_cluster = F.array_position(distances, F.array_min(distances)) - 1
    return scaled_df.select(
        *profiles.columns, nearest_cluster.cast("int").alias("segment")
    )


def _standardize(df: DataFrame, features: list[Column]) -> Column:
    """Return an array of the features' z-scores, using 0 for constant features."""
    stats = df.agg(
        *(
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        )
    ).first()
    feature_stats = zip(features, stats, strict=True)
    return F.array(
        *(
            (col - mean) / stddev if has_variance else F.lit(0.0)
            for col, (mean, stddev, has_variance) in feature_stats
        )
    )


def _squared_distance(centre: list[float]) -> Column:
    return sum((F.col("point")[i] - value) ** 2 for i, value in enumerate(centre))


def _fit_best_kmeans(
    scaled_df: DataFrame, num_segments: int, cell_size: float
) -> KMeansModel:
    """Fit k-means once per seed and return the lowest-cost model. Cells are sorted to make seeding deterministic."""
    cell = F.transform(
        "point", lambda value: F.rint(value / cell_size) * cell_size
    ).alias("cell")
    cell_counts = (
        scaled_df.groupBy(cell)
        .count()
        .repartition(_FITTING_PARTITIONS, "cell")
        .sortWithinPartitions("cell")
    )
    train_df = materialize(
        cell_counts.select(array_to_vector(F.col("cell")).alias("features"), "count")
    )
    # The block solver fails when there are fewer distinct points than clusters.
    k_means = partial(
        KMeans, k=num_segments, weightCol="count", maxIter=50, tol=5e-3, solver="row"
    )
    fit_tasks = (partial(k_means(seed=seed).fit, train_df) for seed in _SEEDS)
    return min(
        run_concurrently(scaled_df.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )


def student_segments_job(
    spark: SparkSession, data_dir: str, num_segments: int = 5
) -> DataFrame:
    """Cluster students into segments (five by default) by attendance rate, amount paid and amount overdue."""
    profiles = build_student_profiles(
        *read_tables(spark, data_dir, "attendance", "payment_detail", "debts")
    )
    return assign_student_segments(profiles, num_segments)
