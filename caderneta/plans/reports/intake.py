"""Ingest landed responses and resolve the current rows of each feed.

A run's pages for one feed and branch form a full snapshot. The current snapshot comes from the latest run with a
valid page, so a failed fetch falls back to an earlier run, while an empty fetch yields no rows.

Each landed file is parsed once, without a shuffle, into a stored table partitioned by feed and run. A refresh
opens only files that have not been ingested, and reads rows only from the current runs. The landing directory
remains the source of truth: pages from files that were later modified or deleted are excluded.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from caderneta.operators.aggregates import distinct_rows, group_max, aggregate_by
from caderneta.operators.bounded import broadcast_if_small, collect_distinct_values
from caderneta.operators.columns import array_to_columns
from caderneta.operators.joins import lookup_join
from caderneta.plans.reports.run import INVALID_PAGES
from caderneta.schemas import FEED_COLUMNS, FETCH_KEYS
from caderneta.session import run_concurrently
from caderneta.sources.landing import Layout, list_landed_files, read_landed_files
from caderneta.sources.pages import (
    deduplicate_pages,
    is_valid_page,
    validate_pages,
    page_rows,
    keep_rows_or_body,
    unsound_pages,
)
from caderneta.sources.stored import StoredTable, write_dataset

INGEST_TABLE = "intake"
# Maximum number of current fetches to select with a filter instead of a join. A filter avoids a broadcast on every
# feed read, and lets the scan skip the other branches of an older run when one branch falls back to it.
FILTERED_FETCHES = 2_000

_INVALID = "unsound"


@dataclass(frozen=True)
class IngestResult:
    """The ingested pages, and the IDs of files since modified or deleted (`withdrawn`, None on the initial load)."""

    table: StoredTable
    withdrawn: DataFrame | None

    def unsound(self) -> DataFrame:
        """Return the deduplicated invalid pages across all feeds, branches and runs."""
        return deduplicate_pages(self._pages(_INVALID))

    def current_feeds(
        self,
        feeds: Collection[str],
        branches: DataFrame,
        since: date | None = None,
        until: date | None = None,
    ) -> dict[str, DataFrame]:
        """Return the current rows of the given feeds and branches, using page ID and row position as `row_id`."""
        fetches = filter_report_pages(self._pages(*feeds), branches, since, until)
        latest_runs = broadcast_if_small(
            group_max(fetches, ["feed", "branch_code"], "run_date")
        )
        runs = collect_distinct_values(
            latest_runs, "feed", "run_date", max_rows=len(self.table.current.parts)
        )
        latest_fetches = latest_runs.take(FILTERED_FETCHES + 1)

        def read_current_pages(*feed_names: str) -> DataFrame:
            pages = self._pages(
                *(
                    f"{run.feed}.{run.run_date}"
                    for run in runs
                    if run.feed in feed_names
                )
            )
            if len(latest_fetches) > FILTERED_FETCHES:
                return pages.join(latest_runs, FETCH_KEYS, "semi")
            return pages.filter(
                _is_in_fetches(
                    fetch for fetch in latest_fetches if fetch.feed in feed_names
                )
            )

        aggregations = {"first": F.min("delivery"), "times": F.count("*")}
        delivery_stats = aggregate_by(
            read_current_pages(*feeds), ["page_id"], aggregations
        )
        duplicate_pages = broadcast_if_small(
            delivery_stats.filter(F.col("times") > 1).drop("times")
        )

        def read_feed(feed: str) -> tuple[str, DataFrame]:
            current_pages = lookup_join(
                read_current_pages(feed), duplicate_pages, ["page_id"]
            )
            rows = page_rows(
                current_pages.filter(
                    F.col("delivery") == F.coalesce("first", "delivery")
                )
            )
            rows_with_id = rows.select(
                F.struct("page_id", "row_pos").alias("row_id"), "branch_code", "cells"
            )
            return feed, array_to_columns(rows_with_id, FEED_COLUMNS[feed])

        return dict(
            run_concurrently(
                self.table.spark, (partial(read_feed, feed) for feed in feeds)
            )
        )

    def _pages(self, *prefixes: str) -> DataFrame:
        partition_prefixes = tuple(f"{prefix}." for prefix in prefixes)
        pages = self.table.read(
            part
            for part in self.table.current.parts
            if part.startswith(partition_prefixes)
        )
        return (
            pages
            if self.withdrawn is None
            else pages.join(self.withdrawn, "file_id", "anti")
        )


def ingest_new_files(
    spark: SparkSession, landing: str, layout: Layout, root: str, feeds: Collection[str]
) -> IngestResult:
    """Parse and store new files for the given feeds and for any unrecognized feed."""
    table = StoredTable(spark, root, INGEST_TABLE)
    feed_filter = ~F.col("feed").isin(
        [feed for feed in FEED_COLUMNS if feed not in feeds]
    )
    if not table.exists or "file_id" not in table.schema.names:
        table.replace(
            *_parse_deliveries(
                read_landed_files(spark, landing, layout).filter(feed_filter),
                table.current.version + 1,
            )
        )
        return IngestResult(table, None)

    landed_files = list_landed_files(spark, landing, layout)
    ingested_files = distinct_rows(table.read(), ["file_id"])
    # Safe to collect: these paths are a subset of the listing Spark holds on the driver for any read of the directory.
    new_paths = [
        path
        for (path,) in landed_files.filter(feed_filter)
        .join(ingested_files, "file_id", "anti")
        .select("path")
        .collect()
    ]
    if new_paths:
        table.replace_parts(
            *_parse_deliveries(
                read_landed_files(spark, landing, layout, new_paths),
                table.current.version + 1,
            ),
            [],
        )
    return IngestResult(
        table, broadcast_if_small(ingested_files.join(landed_files, "file_id", "anti"))
    )


def quarantine_unsound(intake: IngestResult, root: str) -> None:
    """Quarantine the invalid pages, which must be fetched again."""
    write_dataset(unsound_pages(intake.unsound()), root, INVALID_PAGES)


def filter_report_pages(
    pages: DataFrame, branches: DataFrame, since: date | None, until: date | None = None
) -> DataFrame:
    """Filter pages to the listed branches and to run dates from `since` to `until`, both inclusive and optional."""
    filtered = pages.join(branches, "branch_code", "semi")
    filtered = filtered.filter(F.col("run_date") >= since) if since else filtered
    return filtered.filter(F.col("run_date") <= until) if until else filtered


def _is_in_fetches(fetches: Iterable[Row]) -> Column:
    """Return a predicate matching pages from any of the given fetches."""
    branches_by_run = defaultdict(list)
    for fetch in fetches:
        branches_by_run[fetch.feed, fetch.run_date].append(fetch.branch_code)
    run_conditions = [
        (F.col("feed") == feed)
        & (F.col("run_date") == run_date)
        & F.col("branch_code").isin(branch_codes)
        for (feed, run_date), branch_codes in branches_by_run.items()
    ]
    return _any_of(run_conditions or [F.lit(False)])


def _any_of(conditions: list[Column]) -> Column:
    # Build a balanced tree, since a long chain of ORs would overflow the planner's stack.
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )


def _parse_deliveries(deliveries: DataFrame, version: int) -> tuple[DataFrame, Column]:
    """Return the parsed pages, each with a unique `delivery` ID, and the partition name expression."""
    delivery_id = F.struct(
        F.lit(version).alias("version"), F.monotonically_increasing_id().alias("place")
    )
    partition_prefix = F.when(
        is_valid_page(), F.concat_ws(".", "feed", "run_date")
    ).otherwise(_INVALID)
    return keep_rows_or_body(validate_pages(deliveries)).withColumn(
        "delivery", delivery_id
    ), F.concat(partition_prefix, F.lit(f".{version}"))
