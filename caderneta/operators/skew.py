"""Detect skewed groups that are too large for one task.

As in Spark's range partitioning, sampling only determines how work is partitioned. Every row is still processed,
and the result does not depend on which rows are sampled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.session import materialize

# Groups with fewer rows than this setting are not worth splitting.
MIN_BLOCK_ROWS_CONF_KEY = "spark.caderneta.minBlockRows"
MAX_SPLIT_POINTS = 16_384

_MIN_BLOCK_ROWS = 32_768
_BLOCKS_PER_PARTITION = 4
_SAMPLES_PER_BLOCK = 32


@dataclass(frozen=True)
class SkewedGroups:
    """A broadcast `table` of skewed group keys and their split points (`_cuts`), at most `most_cuts` per group."""

    table: DataFrame
    most_cuts: int


def get_block_count(spark: SparkSession) -> int:
    """Return the number of blocks used to balance rows across shuffle partitions, capped at `MAX_SPLIT_POINTS`."""
    return min(
        _BLOCKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
        MAX_SPLIT_POINTS,
    )


def find_skewed_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> SkewedGroups | None:
    """Find skewed groups and the sorted `order_by` values that split each into evenly sized blocks.

    Returns None if no group is skewed. There are at most about `MAX_SPLIT_POINTS` split points in total, regardless
    of the size of `df`. They are computed eagerly, so rows recomputed after executor loss get the same block.
    """
    block_rows = int(
        df.sparkSession.conf.get(MIN_BLOCK_ROWS_CONF_KEY, str(_MIN_BLOCK_ROWS))
    )
    block_count = get_block_count(df.sparkSession)
    stride = min(_SAMPLES_PER_BLOCK, block_rows)

    sample = bounded_sample(
        df,
        [*keys, F.struct(*order_by).alias("_position")],
        block_rows // stride,
        block_count * stride,
    )
    split_points = F.filter(
        F.sort_array(F.collect_list("_position")), lambda _, i: i % stride == stride - 1
    )
    skewed_df = (
        sample.groupBy(*keys)
        .agg(split_points.alias("_cuts"))
        .filter(F.size("_cuts") > 0)
    )

    arrow_table = skewed_df.toArrow()
    if arrow_table.num_rows == 0:
        return None
    max_splits_per_group = pc.max(pc.list_value_length(arrow_table["_cuts"])).as_py()
    return SkewedGroups(
        F.broadcast(df.sparkSession.createDataFrame(arrow_table, skewed_df.schema)),
        max_splits_per_group,
    )


def bounded_sample(
    df: DataFrame, columns: Sequence[Column | str], one_in: int, most_rows: int
) -> DataFrame:
    """Sample `columns` at a rate of 1 / `one_in` without a shuffle, downsampling to about `most_rows` rows if needed.

    The initial sample is materialized, so `df` is evaluated only once even though downsampling needs a row count.
    """
    sample = materialize(_sample_one_in_n(df, one_in).select(*columns))
    return sample.sample(min(1.0, most_rows / max(sample.count(), 1)), seed=1)


def _sample_one_in_n(df: DataFrame, n: int) -> DataFrame:
    # A filter on a raw feed's `row_id` is pushed down to the scan, so only the sampled rows are parsed.
    return (
        df.filter(F.xxhash64("row_id") % n == 0)
        if "row_id" in df.columns
        else df.sample(1 / n, seed=0)
    )
