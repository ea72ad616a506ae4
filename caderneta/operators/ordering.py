"""Deduplicate rows by key and sort reports for export."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`. Null is treated as a regular key value.

    Uses an aggregate instead of a window, so each task shuffles only one row per key.
    """
    return _dedup_by_key(df, keys, order_by, F.min_by)


def dedup_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row by `order_by`."""
    return _dedup_by_key(df, keys, order_by, F.max_by)


def sort_report(
    df: DataFrame, keys: Sequence[str], descending: bool = False
) -> DataFrame:
    """Sort a report with null as the lowest value. Range partitioning keeps output files in order by file name."""
    return df.orderBy(*keys, ascending=not descending)


def _dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    row = F.struct(*(name for name in df.columns if name not in keys))
    deduped_df = df.groupBy(*keys).agg(agg_func(row, F.struct(*order_by)).alias("_row"))
    return deduped_df.select(
        *(
            name if name in keys else F.col("_row")[name].alias(name)
            for name in df.columns
        )
    )
