"""Helpers for reading raw tables as streams and processing micro-batches with `foreachBatch`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caderneta.schemas import TABLE_SCHEMAS
from caderneta.sources.files import Folder
from caderneta.sources.stored import StoredTable

ApplyBatch = Callable[[DataFrame, int], None]

BATCHES_PER_MERGE = 100

_BATCH_PART_PREFIX = "batch-"


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read `<name>.parquet` as a file stream with the table's declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so the source can also be a single file; a plain path must be a directory.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def read_available_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch-read the rows currently available to `read_stream`, or return an empty DataFrame if no file has arrived."""
    if not Folder(spark, data_dir).exists(f"{name}.parquet"):
        return spark.createDataFrame([], TABLE_SCHEMAS[name]).limit(0)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def checkpoint_dir(root: str, name: str) -> str:
    """Return the checkpoint location for a stream's offsets and state."""
    return f"{root}/progress/{name}"


def start_stream(
    stream: DataFrame,
    root: str,
    name: str,
    apply_batch: ApplyBatch,
    every: str | None = None,
    mode: str = "update",
) -> StreamingQuery:
    """Start a query with trigger interval `every`, such as "1 minute"; if unset, process available data and stop.

    Spark replays an unfinished batch after a restart, so `apply_batch` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_dir(root, name)
    )
    return writer.trigger(**trigger).foreachBatch(apply_batch).start()


def batch_part_name(batch_id: int) -> str:
    """Return the name of a batch's table partition. Any later batch may compact that partition."""
    return f"{_BATCH_PART_PREFIX}{batch_id}"


def append_batch(table: StoredTable, batch_id: int, rows: DataFrame) -> None:
    """Append rows idempotently by writing a per-batch partition that a retry overwrites.

    Earlier batch partitions are periodically compacted, each only once, to limit the number of folders.
    """
    partition = batch_part_name(batch_id)
    earlier_partitions = [
        name
        for name in table.current.parts
        if name.startswith(_BATCH_PART_PREFIX) and name != partition
    ]
    if len(earlier_partitions) >= BATCHES_PER_MERGE:
        table.put(
            f"before-{batch_id}",
            table.read(earlier_partitions),
            instead_of=earlier_partitions,
        )
    table.put(partition, rows)
