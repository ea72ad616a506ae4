"""Row extraction, validation, freshness and column alignment checks for landed responses."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caderneta.functions.cells import NUMBER_PATTERN, is_non_empty, parse_date_lenient
from caderneta.operators.aggregates import global_max, aggregate_by
from caderneta.operators.columns import fill_zero
from caderneta.operators.ordering import dedup_keep_last
from caderneta.schemas import FEED_COLUMNS, FETCH_KEYS
from caderneta.session import materialize, resolve_output_dir
from caderneta.sources.feeds import read_table, read_tables
from caderneta.sources.landing import land_pages, scan_report_json
from caderneta.sources.pages import (
    deduplicate_pages,
    is_valid_page,
    validate_pages,
    page_rows,
    keep_rows_or_body,
    unsound_pages,
)
from caderneta.sources.stored import write_dataset

AUDIT_QUARANTINE = "quarantine/audited_pages"

# Sorted alphabetically; this order also breaks ties.
_VALUE_TYPES = ("date", "number", "text")


def audit_landing_pages(pages: DataFrame) -> DataFrame:
    """Return one row per page with its validation result and delivery count; invalid pages keep their `body`.

    Pages are validated before grouping, so the bodies of valid pages are never shuffled.
    """
    validated = keep_rows_or_body(validate_pages(pages)).drop("rows")
    return validated.groupBy(*validated.columns).agg(F.count("*").alias("deliveries"))


def feed_freshness(audit: DataFrame, branches: DataFrame) -> DataFrame:
    """Return the run that a refresh would publish for each listed branch and feed, with its freshness status.

    A refresh can fall back to an older run or skip an invalid page without any indication in the reports.
    `status` is `missing` if there is no valid page, `stale` if any feed has a later run, `doubtful` if the
    published run also had invalid pages (which may or may not have been refetched), and `fresh` otherwise.
    """
    counts = {
        "sound_pages": F.count_if(is_valid_page()),
        "bad_pages": F.count_if(~is_valid_page()),
        "row_count": F.sum(F.when(is_valid_page(), F.col("row_count"))),
    }
    fetches = aggregate_by(audit, FETCH_KEYS, counts)
    keys = ["branch_code", "feed"]
    published = dedup_keep_last(
        fetches.filter(F.col("sound_pages") > 0), keys, ["run_date"]
    )
    expected = branches.withColumn("feed", F.explode(F.lit(list(FEED_COLUMNS))))
    days_behind = F.datediff(global_max(audit, "run_date").scalar(), "run_date")
    status = (
        F.when(F.col("run_date").isNull(), "missing")
        .when(F.col("days_behind") > 0, "stale")
        .when(F.col("bad_pages") > 0, "doubtful")
        .otherwise("fresh")
    )
    freshness = fill_zero(expected.join(published, keys, "left"), counts).withColumn(
        "days_behind", days_behind
    )
    return freshness.select(
        "unidade", "feed", "run_date", "days_behind", *counts, status.alias("status")
    )


def misbound_column_check(df: DataFrame, min_cells: int = 5) -> DataFrame:
    """Find column positions whose most common inferred type in a fetch differs from that of the whole feed.

    Cells are mapped to columns by position, so swapped fields pass column count checks but show up as type mismatches.
    """
    cell = F.col("cell")
    is_date = parse_date_lenient(cell).isNotNull()
    inferred_type = (
        F.when(is_date, "date")
        .when(cell.rlike(NUMBER_PATTERN), "number")
        .otherwise("text")
    )
    cells = df.select(
        *FETCH_KEYS, F.posexplode("cells").alias("cell_pos", "cell")
    ).filter(is_non_empty(cell))
    type_counts = (
        cells.withColumn("shape", inferred_type)
        .groupBy(*FETCH_KEYS, "cell_pos")
        .agg(
            F.count("*").alias("filled_cells"),
            *(F.count_if(F.col("shape") == name).alias(name) for name in _VALUE_TYPES),
        )
    )
    feed_window = Window.partitionBy("feed", "cell_pos")
    dominant_types = type_counts.select(
        *FETCH_KEYS,
        "cell_pos",
        _most_common_type(
            [F.sum(name).over(feed_window) for name in _VALUE_TYPES]
        ).alias("usual_shape"),
        _most_common_type([F.col(name) for name in _VALUE_TYPES]).alias("found_shape"),
        "filled_cells",
        F.greatest(*_VALUE_TYPES).alias("found_cells"),
    )
    return dominant_types.filter(
        (F.col("filled_cells") >= min_cells)
        & (F.col("usual_shape") != F.col("found_shape"))
    )


def _most_common_type(counts: list[Column]) -> Column:
    return F.get(
        F.lit(list(_VALUE_TYPES)),
        F.array_position(F.array(*counts), F.greatest(*counts)).cast("int") - 1,
    )


def scan_report_pages_job(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Restore the archived responses to a landing directory and parse them into positional rows."""
    return scan_report_json(
        spark, land_pages(read_table(spark, data_dir, "report_pages")), strict=strict
    )


def landing_page_audit_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every response and quarantine those that must be refetched."""
    audit = materialize(
        audit_landing_pages(read_table(spark, data_dir, "report_pages"))
    )
    write_dataset(
        unsound_pages(audit), resolve_output_dir(spark, out_dir), AUDIT_QUARANTINE
    )
    return audit.select(
        "page_id", *FETCH_KEYS, "deliveries", "verdict", "row_count", "bad_rows"
    )


def feed_freshness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the source run for each branch's reports, flagging stale, possibly incomplete or missing runs."""
    pages, branches = read_tables(spark, data_dir, "report_pages", "branches")
    return feed_freshness(
        materialize(audit_landing_pages(pages).drop("body")), branches
    )


def column_misalignment_check_job(
    spark: SparkSession, data_dir: str, min_cells: int = 5
) -> DataFrame:
    """Find fetches whose columns appear to be out of order."""
    pages = deduplicate_pages(read_table(spark, data_dir, "report_pages"))
    return misbound_column_check(page_rows(validate_pages(pages)), min_cells)
