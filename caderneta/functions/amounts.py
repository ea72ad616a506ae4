"""Arithmetic on monetary amounts and counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caderneta.functions import ColumnLike, as_column
from caderneta.functions.cells import DECIMAL_TYPE


def zero_if_null(value: ColumnLike) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def decimal_sum(amount: ColumnLike, where: Column | None = None) -> Column:
    """Sum as decimals so the result is independent of row order. Return 0 if there are no values to sum."""
    amount = as_column(amount).cast(DECIMAL_TYPE)
    return zero_if_null(F.sum(amount if where is None else F.when(where, amount)))


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def net_change(gains: ColumnLike, losses: ColumnLike) -> Column:
    """Return gains minus losses."""
    return as_column(gains) - as_column(losses)


def floor_divide(value: ColumnLike, divisor: int) -> Column:
    """Integer-divide a non-negative value by `divisor` without converting to floating point."""
    value = as_column(value)
    # Decimal division is slow, so use it only for values that overflow a long.
    return F.coalesce(
        *(
            F.call_function("div", number, F.lit(divisor))
            for number in (value.try_cast("long"), value)
        )
    )
