"""Streaming jobs that ingest landed responses and monitor the health of a refresh.

Both deduplicate against a log of processed pages. Spark's streaming `dropDuplicates` would instead shuffle
every delivery of a page to one task and keep every page ID in state indefinitely.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caderneta.functions.amounts import zero_if_null
from caderneta.operators.aggregates import distinct_rows, aggregate_by, union_by_name
from caderneta.operators.columns import array_to_columns
from caderneta.schemas import FEED_COLUMNS, FETCH_KEYS
from caderneta.session import materialize, resolve_output_dir, run_concurrently
from caderneta.sources.keyed import KeyedTable
from caderneta.sources.pages import (
    deduplicate_pages,
    is_valid_page,
    validate_pages,
    page_rows,
    parse_bodies,
    keep_rows_or_body,
    unsound_pages,
)
from caderneta.sources.stored import StoredTable, read_dataset
from caderneta.streaming.runner import (
    append_batch,
    batch_part_name,
    read_stream,
    start_stream,
)

INGESTED_PAGES = "ingested_pages"
INGEST_QUARANTINE = "quarantine/ingested_pages"
WATCHED_PAGES = "watched_pages"
LANDING_HEALTH = "landing_health"

_WINDOW_MINUTES, _SLIDE_MINUTES = 30, 10
_FAILURE_ALERT_PERCENT = 10
_FEED_WINDOW_KEYS = ["feed", "window_start"]


def raw_table_name(feed: str) -> str:
    """Return the name of the raw table that a feed is ingested into."""
    return f"raw_{feed}"


def start_page_ingest(
    pages: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Append the rows of each valid page to its feed's raw table and quarantine invalid pages, exactly once."""
    outputs: dict[str, Callable[[DataFrame], DataFrame]] = {
        **{
            raw_table_name(feed): partial(_extract_feed_rows, feed)
            for feed in FEED_COLUMNS
        },
        INGEST_QUARANTINE: unsound_pages,
    }
    validated_stream = validate_pages(pages)
    for name, transform in {**outputs, INGESTED_PAGES: _build_log_entries}.items():
        StoredTable(pages.sparkSession, root, name).create_if_missing(
            transform(validated_stream).schema
        )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        page_log = StoredTable(spark, root, INGESTED_PAGES)
        if batch_part_name(batch_id) in page_log.current.parts:
            return
        validated = materialize(
            keep_rows_or_body(validate_pages(_filter_new_pages(batch, page_log)))
        )

        def append_to(name: str) -> None:
            append_batch(
                StoredTable(spark, root, name), batch_id, outputs[name](validated)
            )

        run_concurrently(spark, (partial(append_to, name) for name in outputs))
        # Commit the log last: until then, a retry treats the same pages as new and overwrites the batch's partitions.
        append_batch(page_log, batch_id, _build_log_entries(validated))

    return start_stream(pages, root, INGESTED_PAGES, apply_batch, every)


def ingest_totals(spark: SparkSession, root: str) -> DataFrame:
    """Count ingested pages, quarantined pages, and raw table rows and null cells per fetch."""
    null_counts = [
        read_dataset(spark, root, raw_table_name(feed)).select(
            F.lit(feed).alias("feed"),
            "branch_code",
            "run_date",
            sum(F.col(column).isNull().cast("int") for column in columns).alias(
                "null_cells"
            ),
        )
        for feed, columns in FEED_COLUMNS.items()
    ]
    measures = {
        "sound_pages": F.count_if(is_valid_page()),
        "bad_pages": F.count_if(~is_valid_page()),
        "stored_rows": F.count("null_cells"),
        "null_cells": zero_if_null(F.sum("null_cells")),
    }
    return aggregate_by(
        union_by_name(read_dataset(spark, root, INGESTED_PAGES), *null_counts),
        FETCH_KEYS,
        measures,
    )


def landing_health_table(spark: SparkSession, root: str) -> KeyedTable:
    """Open the landing health metrics table, keyed by feed and window."""
    return KeyedTable(spark, root, LANDING_HEALTH, _FEED_WINDOW_KEYS)


def start_landing_health(
    pages: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain page, branch, failure and volume metrics per feed in 30-minute windows that slide every 10 minutes.

    Each batch recomputes only the windows that contain its new pages.
    """
    spark = pages.sparkSession
    StoredTable(spark, root, WATCHED_PAGES).create_if_missing(
        _compute_page_metrics(pages).schema
    )
    landing_health_table(spark, root).create_if_missing(
        _aggregate_window_metrics(_assign_windows(_compute_page_metrics(pages))).schema
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        page_log = StoredTable(batch.sparkSession, root, WATCHED_PAGES)
        partition = batch_part_name(batch_id)
        if partition not in page_log.current.parts:
            append_batch(
                page_log,
                batch_id,
                _filter_new_pages(_compute_page_metrics(batch), page_log),
            )
        new_pages = page_log.read([partition])
        nearby_pages = _filter_pages_near_batch(
            page_log.read(), new_pages, timedelta(minutes=_WINDOW_MINUTES)
        )
        affected_windows = distinct_rows(_assign_windows(new_pages), _FEED_WINDOW_KEYS)
        totals = _aggregate_window_metrics(_assign_windows(nearby_pages)).join(
            affected_windows, _FEED_WINDOW_KEYS
        )
        landing_health_table(batch.sparkSession, root).upsert(totals)

    return start_stream(pages, root, LANDING_HEALTH, apply_batch, every)


def _filter_new_pages(batch: DataFrame, page_log: StoredTable) -> DataFrame:
    processed_pages = _filter_pages_near_batch(page_log.read(), batch, timedelta())
    return deduplicate_pages(batch).join(
        processed_pages.select("page_id"), "page_id", "anti"
    )


def _filter_pages_near_batch(
    logged_pages: DataFrame, batch: DataFrame, margin: timedelta
) -> DataFrame:
    """Return logged pages within `margin` of the batch's `fetched_at` range. Redeliveries keep their `fetched_at`."""
    min_fetched_at, max_fetched_at = (
        batch.agg(agg_func("fetched_at")).scalar() for agg_func in (F.min, F.max)
    )
    return logged_pages.filter(
        F.col("fetched_at").between(min_fetched_at - margin, max_fetched_at + margin)
    )


def _extract_feed_rows(feed: str, judged: DataFrame) -> DataFrame:
    return array_to_columns(
        page_rows(judged.filter(F.col("feed") == feed)).drop("feed"), FEED_COLUMNS[feed]
    )


def _build_log_entries(judged: DataFrame) -> DataFrame:
    return judged.select("page_id", *FETCH_KEYS, "fetched_at", "verdict")


def _compute_page_metrics(pages: DataFrame) -> DataFrame:
    is_failed = F.col("widths").isNull().alias("failed")
    char_count = zero_if_null(F.length("body")).alias("chars")
    return parse_bodies(pages).select(
        "page_id", "feed", "branch_code", "fetched_at", is_failed, char_count
    )


def _assign_windows(page_metrics: DataFrame) -> DataFrame:
    window = F.window(
        "fetched_at", f"{_WINDOW_MINUTES} minutes", f"{_SLIDE_MINUTES} minutes"
    )
    return page_metrics.withColumn("window_start", window["start"])


def _aggregate_window_metrics(windowed: DataFrame) -> DataFrame:
    measures = {
        "pages": F.count("*"),
        "branch_count": F.count_distinct("branch_code"),
        "failed": F.count_if("failed"),
        "body_chars": F.sum("chars"),
    }
    totals = aggregate_by(windowed, _FEED_WINDOW_KEYS, measures)
    return totals.withColumn(
        "alert", F.col("failed") * 100 > F.col("pages") * _FAILURE_ALERT_PERCENT
    )


def stream_page_ingest_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest landed responses into one raw table per feed and return the ingestion totals."""
    root = resolve_output_dir(spark, out_dir)
    start_page_ingest(
        read_stream(spark, data_dir, "report_pages", files_per_batch), root, every
    ).awaitTermination()
    return ingest_totals(spark, root)


def stream_landing_health_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track responses, failures and volume per feed in sliding 30-minute windows, alerting above a 10% failure rate."""
    root = resolve_output_dir(spark, out_dir)
    start_landing_health(
        read_stream(spark, data_dir, "report_pages", files_per_batch), root, every
    ).awaitTermination()
    return landing_health_table(spark, root).read()
