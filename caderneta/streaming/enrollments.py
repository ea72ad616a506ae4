"""Maintain daily enrollment and withdrawal counts from a stream of enrollment records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caderneta.functions.amounts import net_change
from caderneta.functions.cells import parse_date_lenient
from caderneta.plans.enrollments.headcount import COURSE_DAY_KEYS, count_daily_events
from caderneta.session import resolve_output_dir
from caderneta.sources.keyed import KeyedTable
from caderneta.streaming.runner import read_stream, start_stream

LIVE_FLOW = "live_enrollment_flow"


def enrollment_flow_table(spark: SparkSession, root: str) -> KeyedTable:
    """Open the enrollment flow table, keyed by branch, course and day."""
    return KeyedTable(spark, root, LIVE_FLOW, COURSE_DAY_KEYS)


def start_enrollment_flow(
    enrollments: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Count enrollments and withdrawals per course and day in Spark's state store, and upsert each batch's changes."""
    events = count_daily_events(
        enrollments,
        parse_date_lenient("data_matricula"),
        parse_date_lenient("data_baixa"),
    )
    flow = events.withColumn("net_change", net_change("enrolled", "withdrawn"))
    enrollment_flow_table(enrollments.sparkSession, root).create_if_missing(flow.schema)

    def apply_batch(updates: DataFrame, _batch_id: int) -> None:
        enrollment_flow_table(updates.sparkSession, root).upsert(updates)

    return start_stream(flow, root, LIVE_FLOW, apply_batch, every)


def stream_enrollment_flow_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream daily enrollment and withdrawal counts, including days with only withdrawals."""
    root = resolve_output_dir(spark, out_dir)
    start_enrollment_flow(
        read_stream(spark, data_dir, "enrollments", files_per_batch), root, every
    ).awaitTermination()
    return enrollment_flow_table(spark, root).read()
