"""Grouped aggregations for reports. Rows with a null grouping key are excluded.

Each aggregation uses fixed-size state per group and is partially aggregated before the shuffle, so a hot key
contributes only one row per task.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.functions.amounts import decimal_sum
from caderneta.operators.bounded import collect_distinct_values
from caderneta.operators.columns import fill_zero, alias_columns

_PIVOT_LIMIT_CONF_KEY = "spark.sql.pivotMaxValues"


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any key is null. Unlike `dropna`, this filter is pushed down to the Parquet scan."""
    return df.filter(
        reduce(lambda acc, key: acc & F.col(key).isNotNull(), keys, F.lit(True))
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    A union followed by one aggregation can replace a chain of full outer joins with a single shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_by(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Group by `keys` and compute the named aggregates in `measures`."""
    return drop_null_keys(df, keys).groupBy(*keys).agg(*alias_columns(measures))


def group_count(
    df: DataFrame, keys: Sequence[str], column: str, name: str | None = None
) -> DataFrame:
    """Count the non-null values per group, including duplicates."""
    return aggregate_by(df, keys, {name or column: F.count(column)})


def group_sum(
    df: DataFrame, keys: Sequence[str], column: str, name: str | None = None
) -> DataFrame:
    """Return the exact sum per group cast to double, or 0 if all values are null."""
    return aggregate_by(df, keys, {name or column: decimal_sum(column).cast("double")})


def group_max(
    df: DataFrame, keys: Sequence[str], column: str, name: str | None = None
) -> DataFrame:
    """Return the maximum value or latest date per group."""
    return aggregate_by(df, keys, {name or column: F.max(column)})


def group_min(
    df: DataFrame, keys: Sequence[str], column: str, name: str | None = None
) -> DataFrame:
    """Return the minimum value or earliest date per group."""
    return aggregate_by(df, keys, {name or column: F.min(column)})


def most_frequent(value_column: str, count_column: str) -> Column:
    """Build an aggregate for the mode of pre-counted values. Nulls are ignored and ties go to the smallest value."""
    sort_key = F.struct(
        (-F.col(count_column)).alias("rarity"), F.col(value_column).alias("value")
    )
    return F.min(F.when(F.col(value_column).isNotNull(), sort_key))["value"]


def group_mode(
    df: DataFrame, keys: Sequence[str], column: str, name: str | None = None
) -> DataFrame:
    """Return the most frequent non-null value per group (the smallest on a tie), or null if all values are null.

    Values are counted first, because Spark's `mode` holds all of a group's distinct values in memory.
    """
    counts_df = df.groupBy(*keys, column).agg(F.count("*").alias("_rows"))
    return aggregate_by(
        counts_df, keys, {name or column: most_frequent(column, "_rows")}
    )


def global_max(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the maximum of `column`, which is null if there are no non-null values."""
    return df.agg(F.max(column).alias(column))


def value_counts(
    df: DataFrame, keys: Sequence[str], column: str, name: str = "count"
) -> DataFrame:
    """Count the occurrences of each non-null value per group."""
    return aggregate_by(df, [*keys, column], {name: F.count("*")})


def get_pivot_limit(spark: SparkSession) -> int:
    """Return the session's limit on the number of columns a pivot can create."""
    return int(spark.conf.get(_PIVOT_LIMIT_CONF_KEY))


def build_pivot_column_names(
    df: DataFrame, column: str, first_rank: int = 1
) -> dict[str, str]:
    """Map each distinct non-null value of a string column to a pivot column name.

    Values may be empty, differ only in case or contain any character, so each name is suffixed with the value's
    rank to keep it unique. Raises `ValueError` if the number of values exceeds `get_pivot_limit`.
    """
    values = [
        row[0]
        for row in collect_distinct_values(
            drop_null_keys(df, [column]),
            column,
            max_rows=get_pivot_limit(df.sparkSession),
        )
    ]
    ranked = enumerate(values, first_rank)
    return {
        value: f"{re.sub('[^0-9A-Za-z]+', '_', value) or 'blank'}_{rank}"
        for rank, value in ranked
    }


def pivot_counts(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    values: Mapping[str, str] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Pivot `column` into one zero-filled count column per value, omitting groups with only null values.

    `values` maps pivot values to output column names and defaults to all values in the data. If `weight` is given,
    that column is summed instead of counting rows.
    """
    values = build_pivot_column_names(df, column) if values is None else values
    non_null_df = drop_null_keys(df, [*keys, column])
    if not values:
        return distinct_rows(non_null_df, keys)
    indexed_df = non_null_df.withColumn(
        "_place", F.array_position(F.lit(list(values)), F.col(column))
    )
    wide_df = (
        indexed_df.groupBy(*keys)
        .pivot("_place", list(range(1, len(values) + 1)))
        .agg(F.sum(weight or F.lit(1)))
    )
    return fill_zero(wide_df.toDF(*keys, *values.values()), values.values())


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of `columns`. Nulls are kept and compare as equal."""
    return df.select(*columns).distinct()
