"""Store token ids as Parquet list columns, laid out for column pruning and predicate pushdown.

A token folder contains `tokens`, with one file per shard and one row per document in ascending `doc_id` order, and
`shards`, which records each shard's offset in the global token stream. Metadata can be read without scanning the
`ids` column, and document ranges are located using row group statistics and the page index.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caderneta.llm.batches import map_column, configure_workers
from caderneta.llm.corpus import text_or_empty
from caderneta.llm.tokenizing import Vocabulary, ids_checksum
from caderneta.operators.bounded import broadcast_if_small

_TOKEN_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, ids array<int>"
)
_SHARD_SCHEMA = "shard int, shard_start long, shard_tokens long, documents long"


@dataclass(frozen=True)
class FileLayout:
    """Parquet encoding, row group size and page size settings. A page is the smallest unit a reader can fetch."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_documents: int = 256

    def writer_options(self) -> dict[str, str]:
        """Return Spark Parquet writer options. The v2 writer delta-encodes integers that are not dictionary-encoded."""
        return {
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": {
                "dictionary": "true",
                "delta": "false",
            }[self.encoding],
            "parquet.dictionary.page.size": str(4 << 20),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_documents),
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": str(self.page_documents),
        }


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    layout: FileLayout = FileLayout(),
) -> None:
    """Tokenize each text in full and write a new token folder. Fail without overwriting if it already exists.

    Null or empty text produces only the end id. All rows are written, including duplicates. Null ids sort first, and
    ties on id are broken by text hash. Pages grow to fit very long documents. Other columns are ignored, and empty
    input gives a folder with no rows. `shards` is written last, so the output of an interrupted write cannot be read
    by mistake.
    """
    sort_keys = ["doc_id", "text_hash"]
    texts = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    sharded = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("shard", F.spark_partition_id())
    )
    configure_workers()
    tokens = sharded.mapInArrow(
        partial(_encode_shard, vocabulary=vocabulary), _TOKEN_SCHEMA
    )
    tokens.write.options(**layout.writer_options()).parquet(f"{folder}/tokens")

    written_tokens = docs.sparkSession.read.schema(_TOKEN_SCHEMA).parquet(
        f"{folder}/tokens"
    )
    shards = written_tokens.groupBy("shard").agg(
        F.sum("n_tokens").alias("shard_tokens"), F.count("*").alias("documents")
    )
    # The unpartitioned window is safe because it holds only one row per file.
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
        "shard_tokens"
    )
    shards.withColumn("shard_start", shard_start).write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document with `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    Filtering on `doc_id` skips row groups and pages, and pruning `ids` avoids nearly all I/O.
    """
    tokens = spark.read.schema(_TOKEN_SCHEMA).parquet(f"{folder}/tokens")
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    joined = tokens.join(
        broadcast_if_small(shards.select("shard", "shard_start")), "shard"
    )
    return joined.select(
        "doc_id",
        (F.col("shard_start") + F.col("shard_offset")).alias("start"),
        "n_tokens",
        "ids",
    )


def ids_checksum_column(ids: Column) -> Column:
    """Apply `ids_checksum` to a column of token id arrays."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [ids_checksum(id_list.values.to_numpy()) for id_list in id_lists],
            pa.int64(),
        )

    return map_column(compute_checksums, ids, "long")


def _encode_shard(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    shard_offset = 0
    for batch, ids in vocabulary.encode(batches):
        offsets = shard_offset + ids.offsets.to_numpy().astype(np.int64)
        columns = {
            "shard_offset": offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": ids,
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "shard": batch["shard"], **columns}
        )
        shard_offset = offsets[-1]
