"""Exact per-group quantiles, computed from value counts without collecting the values."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.operators.joins import lookup_join
from caderneta.operators.running import with_running_aggregates

MEDIAN = Fraction(1, 2)


def rank_histogram(
    histogram: DataFrame, keys: Sequence[str], column: str, count_column: str
) -> DataFrame:
    """Add the cumulative counts and group sizes required by `quantile`.

    `histogram` must have one row per group and distinct value. It is read several times, so it should be materialized.
    """
    sizes = histogram.groupBy(*keys).agg(F.sum(count_column).alias("_size"))
    return lookup_join(
        with_running_aggregates(
            histogram, keys, [column], sums={"_reached": F.col(count_column)}
        ),
        sizes,
        keys,
    )


def quantile(column: str, q: Fraction) -> Column:
    """Build a nearest-rank quantile aggregate over the output of `rank_histogram`.

    Selects the value at rank ceil(q * n) of n, without interpolation.
    """
    return F.min(
        F.when(
            F.col("_reached") * q.denominator >= F.col("_size") * q.numerator,
            F.col(column),
        )
    )
