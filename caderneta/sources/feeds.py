"""Read the raw tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from caderneta.errors import FeedError
from caderneta.operators.bounded import broadcast_if_small
from caderneta.schemas import TABLE_SCHEMAS
from caderneta.session import run_concurrently


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema.

    Raises `FeedError` on a missing column or a mismatch between string and non-string types.
    Every report joins to `branches`, so that table gets a broadcast hint if it is small enough.
    """
    expected_schema = TABLE_SCHEMAS[name]
    path = f"{data_dir}/{name}.parquet"
    actual_schema = spark.read.parquet(path).schema
    is_string = {field.name: field.dataType == StringType() for field in actual_schema}
    invalid_fields = [
        field.simpleString()
        for field in expected_schema
        if is_string.get(field.name) != (field.dataType == StringType())
    ]
    if invalid_fields:
        raise FeedError(
            f"The table '{name}' lacks the declared columns {invalid_fields}; it is {actual_schema.simpleString()}"
        )
    df = spark.read.schema(expected_schema).parquet(path)
    return broadcast_if_small(df) if name == "branches" else df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple raw tables and return them in the order of `names`."""
    return run_concurrently(
        spark, (partial(read_table, spark, data_dir, name) for name in names)
    )


def read_feeds(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read multiple raw tables into a dict keyed by table name."""
    return dict(zip(names, read_tables(spark, data_dir, *names), strict=True))


def build_branch_table(spark: SparkSession, labels: Mapping[int, str]) -> DataFrame:
    """Build a DataFrame with the `branches` schema from a mapping of branch codes to labels."""
    if len(set(labels.values())) < len(labels):
        raise FeedError(
            "Reports are keyed by branch label, so no two branches may share one"
        )
    return broadcast_if_small(
        spark.createDataFrame(list(labels.items()), TABLE_SCHEMAS["branches"])
    )
