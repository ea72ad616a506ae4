"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caderneta.llm.batches import BATCH_BYTES, BATCH_BYTES_CONF_KEY, map_column
from tests.support import changed_settings

TEXT_BYTES = 100_000


@pytest.mark.parametrize(
    ("settings", "limit"), [({}, BATCH_BYTES), ({BATCH_BYTES_CONF_KEY: "8m"}, 8 << 20)]
)
def test_batches_respect_default_or_session_byte_limit(spark, settings, limit):
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    texts = spark.range(200, numPartitions=1).select(
        F.lpad(F.col("id").cast("string"), TEXT_BYTES, "x").alias("text")
    )
    with changed_settings(spark, settings):
        sizes = [
            size
            for (size,) in texts.select(
                map_column(get_batch_bytes, F.col("text"), "long")
            ).collect()
        ]
    assert len(sizes) == 200 and abs(max(sizes) - limit) < 2 * TEXT_BYTES
