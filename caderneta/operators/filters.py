"""Row filters. Null values never match and never fail a job."""

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta import rules
from caderneta.errors import FeedError
from caderneta.functions.dates import subtract_days
from caderneta.operators.aggregates import global_max
from caderneta.operators.columns import with_columns_no_pushdown


def filter_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep rows where `column` equals `value`."""
    return df.filter(F.col(column) == value)


def exclude_value(df: DataFrame, column: str, value: str) -> DataFrame:
    """Drop rows where `column` equals `value`. Unlike SQL's `<>`, this keeps nulls."""
    return df.filter(~F.col(column).eqNullSafe(value))


def filter_contains(df: DataFrame, column: str, substring: str) -> DataFrame:
    """Keep rows where `column` contains `substring` (case-sensitive)."""
    return df.filter(F.col(column).contains(substring))


def filter_regex(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows where `column` contains a match for `pattern`, ignoring case. A dot matches all but a line feed."""
    return df.filter(F.col(column).rlike(f"(?iud){pattern}"))


def filter_all(df: DataFrame, *predicates: Column) -> DataFrame:
    """Keep rows that satisfy every predicate."""
    return df.filter(reduce(operator.and_, predicates, F.lit(True)))


def filter_date_range(
    df: DataFrame, column: str, start_date: date, end_date: date
) -> DataFrame:
    """Keep rows dated between `start_date` and `end_date`, inclusive."""
    return df.filter(F.col(column).between(start_date, end_date))


def filter_trailing_days(
    df: DataFrame, column: str, days: int = rules.RECENT_DAYS
) -> DataFrame:
    """Keep rows dated at most `days` before the latest date in `column`, regardless of the current date."""
    return df.filter(
        F.col(column) >= subtract_days(global_max(df, column).scalar(), days)
    )


def filter_after_max(
    df: DataFrame, column: str, reference_df: DataFrame, reference_column: str
) -> DataFrame:
    """Keep rows dated strictly after the latest date in `reference_df`. If it has no dates, the result is empty."""
    return df.filter(
        F.col(column) > global_max(reference_df, reference_column).scalar()
    )


def filter_parseable(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace parsed columns and keep the rows where all of them are non-null."""
    return filter_all(
        with_columns_no_pushdown(df, **columns),
        *(F.col(name).isNotNull() for name in columns),
    )


def require_empty(invalid_df: DataFrame, message: str, max_examples: int = 3) -> None:
    """Raise `FeedError` with example rows if `invalid_df` is not empty."""
    examples = [row.asDict() for row in invalid_df.take(max_examples)]
    if examples:
        raise FeedError(f"{message}, for example {examples}")
