"""Maintain the kitchen attendance summary and absence alerts from a stream of attendance records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caderneta import rules
from caderneta.functions.dates import subtract_days
from caderneta.operators.aggregates import aggregate_by, union_by_name
from caderneta.operators.columns import alias_columns
from caderneta.plans.reports.attendance import (
    build_kitchen_counts,
    recent_aggregates,
    select_summary_columns,
    count_aggregates,
)
from caderneta.plans.reports.normalize import Branches, normalize_attendance
from caderneta.plans.selections import (
    attended,
    filter_dated_attendance,
    filter_kitchen_lessons,
    has_attendance_status,
)
from caderneta.schemas import REPORT_STUDENT_CLASS_KEYS, STUDENT_CLASS_KEYS
from caderneta.session import materialize, resolve_output_dir
from caderneta.sources.feeds import read_table
from caderneta.sources.keyed import KeyedTable
from caderneta.streaming.runner import read_stream, start_stream

LIVE_SUMMARY = "live_attendance_summary"
LIVE_COUNTS = "live_attendance_tallies"
RECENT_COUNTS = "live_attendance_recent_days"
ABSENCE_ALERTS = "absence_alerts"


def open_attendance_summary_table(spark: SparkSession, root: str) -> KeyedTable:
    """Open the attendance summary table, keyed by student and class."""
    return KeyedTable(spark, root, LIVE_SUMMARY, REPORT_STUDENT_CLASS_KEYS)


def start_attendance_summary(
    attendance: DataFrame, branches: Branches, root: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that incrementally maintains the output of `build_attendance_summary`.

    Spark's state store holds the counts and the anchor date (the latest lesson date). Each batch upserts only the
    groups it affects, reading just the recent daily counts. The summary is fully rebuilt only when the anchor date
    advances, which changes every row. Update mode emits only changed groups, so counts are also stored for rebuilds.
    """
    spark = attendance.sparkSession
    counts = _aggregate_attendance(normalize_attendance(attendance, branches))
    for table in _attendance_count_tables(spark, root):
        table.create_if_missing(counts.schema)
    open_attendance_summary_table(spark, root).create_if_missing(
        _build_summary(counts, counts, _anchor_date_literal(None)).schema
    )

    def apply_batch(batch: DataFrame, _batch_id: int) -> None:
        updates = materialize(batch)
        summary = open_attendance_summary_table(batch.sparkSession, root)
        anchor_row = (
            updates.filter(F.col("grain") == "anchor")
            .select(F.col("latest").cast("string"))
            .first()
        )
        if anchor_row is None:
            return
        (anchor_date,), (totals, recent) = anchor_row, _attendance_count_tables(
            batch.sparkSession, root
        )
        is_recent = F.col("DataAula") >= subtract_days(
            _anchor_date_literal(anchor_date), rules.RECENT_DAYS
        )
        updated_totals = updates.filter(F.col("grain") == "total")
        totals.upsert(updated_totals)
        recent.upsert(updates.filter(is_recent))
        if summary.notes.get("anchor") == anchor_date:
            summary.upsert(
                _build_summary(
                    updated_totals, recent.read(), _anchor_date_literal(anchor_date)
                ),
                anchor=anchor_date,
            )
        else:
            recent.replace(recent.read().filter(is_recent))
            summary.replace(
                _build_summary(
                    totals.read(), recent.read(), _anchor_date_literal(anchor_date)
                ),
                anchor=anchor_date,
            )

    return start_stream(counts, root, LIVE_SUMMARY, apply_batch, every)


def _attendance_count_tables(
    spark: SparkSession, root: str
) -> tuple[KeyedTable, KeyedTable]:
    """Open the tables of all-time counts and recent daily counts per student and class."""
    totals = KeyedTable(spark, root, LIVE_COUNTS, REPORT_STUDENT_CLASS_KEYS)
    return totals, KeyedTable(
        spark, root, RECENT_COUNTS, [*REPORT_STUDENT_CLASS_KEYS, "DataAula"]
    )


def _aggregate_attendance(attendance: DataFrame) -> DataFrame:
    """Compute three grains in one streaming aggregation: group (`total`), group and date (`day`), global (`anchor`)."""
    with_grain = build_kitchen_counts(attendance).withColumn(
        "grain", F.explode(F.lit(["total", "day"]))
    )
    counts = with_grain.withColumn(
        "DataAula", F.when(F.col("grain") == "day", F.col("DataAula"))
    )
    lesson_dates = attendance.select(
        F.lit("anchor").alias("grain"), F.col("DataAula").alias("latest")
    )
    groups = union_by_name(counts, lesson_dates).groupBy(
        "grain", *REPORT_STUDENT_CLASS_KEYS, "DataAula"
    )
    return groups.agg(*alias_columns({**count_aggregates(), "latest": F.max("latest")}))


def _build_summary(
    totals: DataFrame, recent: DataFrame, anchor_date: Column
) -> DataFrame:
    counts = aggregate_by(
        recent, REPORT_STUDENT_CLASS_KEYS, recent_aggregates(F.lit(True))
    )
    return select_summary_columns(
        totals.join(counts, REPORT_STUDENT_CLASS_KEYS, "left"), anchor_date
    )


def _anchor_date_literal(iso_date: str | None) -> Column:
    return F.lit(iso_date).cast("date")


def absence_alerts_table(spark: SparkSession, root: str) -> KeyedTable:
    """Open the table of active absence alerts, keyed by student and class."""
    return KeyedTable(spark, root, ABSENCE_ALERTS, STUDENT_CLASS_KEYS)


def start_absence_alerts(
    attendance: DataFrame, root: str, every: str | None = None, min_days: int = 3
) -> StreamingQuery:
    """Maintain an alert for each student and class with at least `min_days` kitchen days missed since last attending.

    Spark's state store holds the last attended date and the set of absence dates, bounded by one entry per day.
    Neither depends on arrival order, so a late-arriving presence record clears an alert just as an on-time one does.
    """
    lesson_date = F.col("data_aula")
    last_presence = F.col("last_presence")
    attendance_state = aggregate_by(
        filter_dated_attendance(
            filter_kitchen_lessons(attendance).filter(
                attended() | has_attendance_status(rules.ABSENT)
            )
        ),
        STUDENT_CLASS_KEYS,
        {
            "last_presence": F.max(F.when(attended(), lesson_date)),
            "absences": F.collect_set(
                F.when(has_attendance_status(rules.ABSENT), lesson_date)
            ),
        },
    )
    missed_dates = F.filter(
        "absences", lambda absence: last_presence.isNull() | (absence > last_presence)
    )
    absence_streaks = attendance_state.withColumn(
        "missed", F.sort_array(missed_dates)
    ).select(
        *STUDENT_CLASS_KEYS,
        last_presence,
        F.array_size("missed").cast("long").alias("missed_days"),
        F.get("missed", min_days - 1).alias("raised_on"),
        F.array_max("missed").alias("last_missed"),
    )
    absence_alerts_table(attendance.sparkSession, root).create_if_missing(
        absence_streaks.schema
    )

    def apply_batch(updates: DataFrame, _batch_id: int) -> None:
        absence_alerts_table(updates.sparkSession, root).upsert(
            updates, deleted=F.col("missed_days") < min_days
        )

    return start_stream(absence_streaks, root, ABSENCE_ALERTS, apply_batch, every)


def stream_attendance_summary_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream attendance records into the kitchen attendance summary, with its rolling 30-day window."""
    root = resolve_output_dir(spark, out_dir)
    attendance = read_stream(spark, data_dir, "attendance", files_per_batch)
    start_attendance_summary(
        attendance, read_table(spark, data_dir, "branches"), root, every
    ).awaitTermination()
    return open_attendance_summary_table(spark, root).read()


def stream_absence_alerts_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain alerts for students who have missed at least three kitchen days since they last attended."""
    root = resolve_output_dir(spark, out_dir)
    start_absence_alerts(
        read_stream(spark, data_dir, "attendance", files_per_batch), root, every
    ).awaitTermination()
    return absence_alerts_table(spark, root).read()
