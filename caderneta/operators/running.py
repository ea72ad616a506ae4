"""Running aggregates and lag for groups that may be too large for one task.

A window processes each group in a single task. Here, skewed groups are range-partitioned into blocks by their
sort order, the window runs within each block, and the results are combined with those of the preceding blocks.

In all functions, the `order_by` columns sort ascending with nulls first and must have no ties within a group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caderneta.functions.amounts import zero_if_null
from caderneta.operators.columns import alias_columns
from caderneta.operators.joins import lookup_join
from caderneta.operators.skew import find_skewed_groups


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima per group, up to and including the current row.

    Sums treat nulls as 0. A running sum of the constant 1 gives the row number.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = {
        **{name: F.sum(name) for name in sums},
        **{name: F.max(name) for name in maxima},
    }
    values_df = df.withColumns(
        {**{name: zero_if_null(value) for name, value in sums.items()}, **maxima}
    )

    def accumulate(input_df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return input_df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    blocks = _split_skewed_groups(values_df, keys, order_by)
    if blocks is None:
        return accumulate(values_df, keys)

    block_keys = [*keys, "_block"]
    block_totals = (
        blocks.filter("_is_cut").groupBy(*block_keys).agg(*alias_columns(aggregates))
    )
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = F.struct(
        *(
            aggregate.over(prefix_window).alias(name)
            for name, aggregate in aggregates.items()
        )
    )
    # Safe to broadcast: c split points give c + 1 blocks, so there are at most about 2 * MAX_SPLIT_POINTS rows.
    prefix_df = F.broadcast(
        block_totals.select(*block_keys, prefix_aggregates.alias("_carry"))
    )
    joined_df = lookup_join(
        accumulate(blocks.drop("_is_cut", "_before"), block_keys), prefix_df, block_keys
    )
    merged_aggregates = {
        **{name: F.col(name) + zero_if_null(F.col("_carry")[name]) for name in sums},
        **{name: F.greatest(name, F.col("_carry")[name]) for name in maxima},
    }
    return joined_df.withColumns(merged_aggregates).drop("_block", "_carry")


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add a `previous` struct with `order_by` and `columns` from the preceding row, or null for a group's first row."""
    fields = [*order_by, *columns]
    lag_expr = F.lag(F.struct(*fields))
    blocks = _split_skewed_groups(df, keys, fields)
    if blocks is None:
        return df.withColumn(
            "previous", lag_expr.over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    previous_in_block = lag_expr.over(
        Window.partitionBy(*keys, "_block").orderBy(*order_by)
    )
    return blocks.select(
        *df.columns, F.coalesce(previous_in_block, "_before").alias("previous")
    )


def _split_skewed_groups(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame | None:
    """Split skewed groups into blocks, or return None if no group is skewed.

    Adds `_is_cut` (whether the group was split), `_block` (the block index) and `_before` (the last row of the
    previous block).
    """
    sort_key = F.struct(*fields)
    skewed_groups = find_skewed_groups(df, keys, fields)
    if skewed_groups is None:
        return None

    # A row's block index is the number of split points before it, found by bitwise binary search.
    rows = lookup_join(df, skewed_groups.table, keys).withColumn("_block", F.lit(0))
    block = F.col("_block")
    for bit in reversed(range(skewed_groups.most_cuts.bit_length())):
        candidate = block + (1 << bit)
        rows = rows.withColumn(
            "_block",
            F.when(F.get("_cuts", candidate - 1) < sort_key, candidate).otherwise(
                block
            ),
        )
    return rows.withColumns(
        {"_is_cut": F.col("_cuts").isNotNull(), "_before": F.get("_cuts", block - 1)}
    ).drop("_cuts")
