"""Operators for time series with one row per key and day or month.

The size of each series is bounded by its date range, regardless of key skew in the source, so a plain window is safe.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from caderneta.operators.aggregates import distinct_rows, union_by_name
from caderneta.operators.joins import salted_lookup_join


def cumulative_window(keys: Sequence[str], *order_by: Column | str) -> WindowSpec:
    """Return a window from the first row of each partition up to and including the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    step_col: str,
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Add a zero-filled row for each missing value of the integer column `step_col`.

    Each key's series runs from `first` to `last`. These default to the key's minimum and maximum step and must
    cover its existing range.
    """
    measure_cols = [name for name in df.columns if name not in (*keys, step_col)]
    window = Window.partitionBy(*keys).orderBy(step_col)
    current_step = F.col(step_col)
    start = (
        current_step
        if first is None
        else F.when(F.lag(step_col).over(window).isNull(), first).otherwise(
            current_step
        )
    )
    stop = F.coalesce(
        F.lead(step_col).over(window) - 1, current_step if last is None else last
    )
    ranges = df.withColumns({"_start": start, "_stop": stop})
    dense = ranges.withColumn("_step", F.explode(F.sequence("_start", "_stop")))
    filled_cols = [
        F.when(F.col("_step") == current_step, F.col(name)).otherwise(0).alias(name)
        for name in measure_cols
    ]
    return dense.select(*keys, F.col("_step").alias(step_col), *filled_cols)


def as_of_join(
    df: DataFrame, series: Mapping[str, DataFrame], keys: Sequence[str], date_col: str
) -> DataFrame:
    """Join each row to the latest record for its key in each series, dated on or before the row's `date_col`.

    `series` maps each series' date column name to its DataFrame. Only the distinct keys and dates of `df` are
    sorted with the series records, so heavily repeated keys in `df` do not skew the window.
    """
    records = {
        f"_{series_date_col}": series_df.select(
            *keys,
            F.col(series_date_col).alias(date_col),
            F.struct(*series_df.drop(*keys).columns).alias(f"_{series_date_col}"),
        )
        for series_date_col, series_df in series.items()
    }
    lookup_dates = distinct_rows(df, [*keys, date_col]).withColumn(
        "_asked", F.lit(True)
    )
    forward_fill = {
        name: F.last(name, ignorenulls=True).over(
            cumulative_window(keys, date_col, "_asked")
        )
        for name in records
    }
    matches = (
        union_by_name(*records.values(), lookup_dates)
        .withColumns(forward_fill)
        .filter("_asked")
    )
    return salted_lookup_join(
        df,
        matches.select(*keys, date_col, *(f"{name}.*" for name in records)),
        [*keys, date_col],
    )
