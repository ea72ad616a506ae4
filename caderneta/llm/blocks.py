"""Range partitioning of a sort key into balanced blocks, to parallelize order-dependent work."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.llm.arrays import count_at_most

MAX_BLOCKS = 16_384


def compute_block_boundaries(
    df: DataFrame, sort_key: Column, blocks_per_partition: int = 8
) -> Column:
    """Return a sorted array literal of the minimum `sort_key` (a long) in each roughly equal-sized block.

    A row's 1-based block index is `count_at_most(boundaries, sort_key)`. Boundaries only affect work distribution.
    They are computed eagerly, so a row recomputed after executor loss is assigned to the same block.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = min(blocks_per_partition * num_partitions, MAX_BLOCKS)
    probabilities = _array_literal(
        [i / num_blocks for i in range(num_blocks)], "double"
    )
    (quantiles,) = df.agg(
        F.percentile_approx(sort_key, probabilities, 4 * num_blocks)
    ).first()
    # Quantiles are computed as doubles, so very large ones can lose precision and differ from the actual key.
    approx_blocks = df.groupBy(
        count_at_most(_array_literal(quantiles or [0], "long"), sort_key).alias("block")
    )
    boundaries = approx_blocks.agg(F.min(sort_key).alias("start")).dropna().collect()
    return _array_literal(sorted(row.start for row in boundaries) or [0], "long")


def _array_literal(values: list, element_type: str) -> Column:
    # Use a single string literal; `lit` on a list costs one JVM call and one plan node per element.
    return F.split(F.lit(" ".join(map(str, values))), " ").cast(
        f"array<{element_type}>"
    )
