"""Helpers for running this package's Python functions over Arrow batches on the executors."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20

_LIBRARY_PARENT = str(Path(__file__).resolve().parents[2])


def configure_workers() -> None:
    """Configure the active session for this package's Python UDFs.

    Adds the driver's library path to the workers' PYTHONPATH, so a checkout runs without installation. Limits Arrow
    batches to `BATCH_BYTES` unless the session already sets a limit: each task holds several off-heap copies of a
    batch, and full documents would fill Spark's much larger default.
    """
    spark = SparkSession.active()
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _LIBRARY_PARENT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _LIBRARY_PARENT])


def map_column(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply `func` to Arrow batches of one column. The other columns stay in the JVM."""

    def process_batch(values: pa.Array) -> pa.Array:
        return func(values)

    configure_workers()
    return F.arrow_udf(process_batch, return_type)(column)


def chunk_by_cost(costs: np.ndarray, max_cost: int) -> Iterator[slice]:
    """Yield consecutive slices whose total cost is at most `max_cost`. An oversized item gets its own slice."""
    cum_costs = np.cumsum(costs, dtype=np.int64)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cum_costs, cum_costs[start] - costs[start] + max_cost, side="right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one array."""
    positions = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    positions += np.arange(len(positions))
    return positions
