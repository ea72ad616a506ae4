"""Read and write the landing directory, where responses arrive as JSON files partitioned by feed and branch.

A landing directory uses one of two layouts:

    bundles    feed=<feed>/branch_code=<code>/<any name>.json
               JSON Lines, one line per response, with `page_id`, `run_date`, `fetched_at` and `body`
    responses  feed=<feed>/branch_code=<code>/run_date=<yyyy-mm-dd>/<page_id>.json
               one raw, unmodified response per file

Bundles suit large volumes because they are splittable and reduce the file count. `body` may contain anything,
but a bundle line that is not valid JSON fails the read, since there is then no page to quarantine.
"""

import re
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.functions.cells import raise_invalid_value
from caderneta.schemas import FETCH_KEYS, TABLE_SCHEMAS
from caderneta.session import resolve_output_dir
from caderneta.sources.files import Folder
from caderneta.sources.pages import (
    deduplicate_pages,
    fail_on_invalid_pages,
    validate_pages,
    page_rows,
)

Layout = Literal["bundles", "responses"]

_PAGE_SCHEMA = TABLE_SCHEMAS["report_pages"]
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def land_pages(pages: DataFrame, landing_dir: str | None = None) -> str:
    """Write archived responses to a new landing directory as bundles, and return its path."""
    landing_dir = resolve_output_dir(pages.sparkSession, landing_dir)
    pages.write.partitionBy("feed", "branch_code").option(
        "timestampNTZFormat", _TIME_FORMAT
    ).json(landing_dir)
    return landing_dir


def read_landing(
    spark: SparkSession, landing_dir: str, layout: Layout = "bundles"
) -> DataFrame:
    """Read all responses in a landing directory. Filters on `feed` and `branch_code` use partition pruning."""
    return read_landed_files(spark, landing_dir, layout).drop("file_id")


def list_landed_files(
    spark: SparkSession, landing_dir: str, layout: Layout
) -> DataFrame:
    """List each file's `path`, `feed` and `file_id` without opening it. Modifying a file changes its `file_id`."""
    files = spark.read.load(landing_dir, "binaryFile", recursiveFileLookup=True)
    listing = files.select("path", _partition_value("feed"), _file_id())
    if layout == "bundles":
        return listing
    return listing.unionByName(
        _list_empty_responses(spark, landing_dir).select(*listing.columns)
    )


def read_landed_files(
    spark: SparkSession,
    landing_dir: str,
    layout: Layout,
    paths: Sequence[str] | None = None,
) -> DataFrame:
    """Read responses with their `file_id` from `paths`, or from all landed files if `paths` is None."""
    reader = spark.read.option("basePath", landing_dir)
    globs = (
        landing_dir
        if paths is None
        else [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    )
    if layout == "bundles":
        return (
            reader.schema(_PAGE_SCHEMA)
            .json(globs, mode="FAILFAST")
            .select(*_PAGE_SCHEMA.names, _file_id())
        )

    files = reader.schema(
        "value string, feed string, branch_code bigint, run_date date"
    ).text(globs, wholetext=True)
    fetched_at = (
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at")
    )
    page_id = _page_id(F.col("_metadata.file_name"))
    body = F.col("value").alias("body")
    empty_responses = _list_empty_responses(spark, landing_dir, paths).drop("path")
    return files.select(page_id, *FETCH_KEYS, fetched_at, body, _file_id()).unionByName(
        empty_responses
    )


def read_landing_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream responses from a landing directory of bundles, for page ingestion and health monitoring."""
    return (
        spark.readStream.schema(_PAGE_SCHEMA)
        .json(landing_dir, mode="FAILFAST")
        .select(*_PAGE_SCHEMA.names)
    )


def scan_report_json(
    spark: SparkSession,
    landing_dir: str,
    layout: Layout = "bundles",
    strict: bool = False,
) -> DataFrame:
    """Return the positional rows of all valid pages. Sort by `page_id`, then `row_pos`, to get payload order.

    Invalid pages are skipped unless `strict` is set, which raises an error listing them.
    """
    validated_pages = validate_pages(
        deduplicate_pages(read_landing(spark, landing_dir, layout))
    )
    if strict:
        fail_on_invalid_pages(validated_pages)
    return page_rows(validated_pages)


def _file_id() -> Column:
    return F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("file_id")


def _partition_value(name: str) -> Column:
    return (
        F.regexp_extract("path", f".*/{name}=([^/]*)/", 1)
        .cast(_PAGE_SCHEMA[name].dataType)
        .alias(name)
    )


def _page_id(file_name: Column) -> Column:
    parsed_id = F.substring_index(file_name, ".", 1).try_cast("long")
    return F.coalesce(
        parsed_id, raise_invalid_value(file_name, "a file named <page_id>.json")
    ).alias("page_id")


def _list_empty_responses(
    spark: SparkSession, landing_dir: str, paths: Sequence[str] | None = None
) -> DataFrame:
    """Build rows for zero-byte files from the directory listing. Spark skips them, but they count as failed fetches."""
    empty_files = Folder(spark, landing_dir).empty_files(
        "feed=*/branch_code=*/run_date=*/[!_.]*"
    )
    requested_paths = set(paths or ())
    rows = [
        (path, mtime_ms)
        for path, mtime_ms in empty_files
        if paths is None or path in requested_paths
    ]
    return (
        spark.createDataFrame(rows, "path string, millis long")
        .limit(len(rows))
        .select(
            "path",
            _page_id(F.substring_index("path", "/", -1)),
            *map(_partition_value, FETCH_KEYS),
            F.timestamp_millis("millis").cast("timestamp_ntz").alias("fetched_at"),
            F.lit("").alias("body"),
            F.xxhash64("path", "millis").alias("file_id"),
        )
    )
