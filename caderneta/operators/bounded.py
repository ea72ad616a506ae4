"""Broadcast and collect helpers that limit the number of rows sent to the driver."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000
MAX_COLLECT_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Evaluate a narrow lookup table once and mark it for broadcast if it has at most `max_rows` rows.

    Larger tables are returned unchanged, so joins against them shuffle.
    """
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def collect_distinct_values(
    df: DataFrame, *columns: str, max_rows: int = MAX_COLLECT_ROWS
) -> list[Row]:
    """Collect the sorted distinct values of non-null columns used for job control, such as run dates.

    Raises `ValueError` instead of truncating if there are more than `max_rows`.
    """
    rows = df.select(*columns).distinct().limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"Expected at most {max_rows} distinct values of {', '.join(columns)}"
        )
    return sorted(rows)
