"""The attendance report and the kitchen attendance summary. `attendance` is the normalized feed.

"Recent" is relative to the anchor date: the latest lesson date in the whole table, across all rooms and branches.
The current date is not used because attendance records often arrive late and reruns should be reproducible.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta import rules
from caderneta.functions.dates import subtract_days
from caderneta.functions.lessons import parse_start_hour
from caderneta.operators.aggregates import (
    distinct_rows,
    global_max,
    group_max,
    aggregate_by,
    drop_null_keys,
    pivot_counts,
)
from caderneta.operators.columns import try_cast_columns, select_columns
from caderneta.operators.filters import filter_contains, filter_trailing_days
from caderneta.operators.joins import with_scalar_column
from caderneta.plans.reports.normalize import (
    Branches,
    normalize_attendance,
    normalized_attendance_job,
    with_branch_label,
)
from caderneta.plans.reports.run import (
    ATTENDANCE,
    ATTENDANCE_SUMMARY,
    UNPARSEABLE_HOURS,
    ReportRun,
)
from caderneta.schemas import FEED_COLUMNS, REPORT_STUDENT_CLASS_KEYS, report_name
from caderneta.session import run_concurrently
from caderneta.sources.stored import write_dataset

# Output column name for each status; dashboards depend on these exact spellings.
TOTAL_COLUMNS = {status: status for status in rules.STANDARD_STATUSES}
RECENT_COLUMNS = {
    rules.ABSENT: "Ausente_30",
    rules.EXCUSED: "Jutif_30",
    rules.PRESENT: "Presente_30",
}


def build_attendance_report(attendance: DataFrame) -> DataFrame:
    """Select the published columns for all attendance records, regardless of room or status."""
    return select_columns(
        attendance, [*map(report_name, FEED_COLUMNS["attendance"]), "Turno", "Unidade"]
    )


def last_presence(attendance: DataFrame, room: str = rules.KITCHEN) -> DataFrame:
    """Return the date of the last kitchen lesson attended per student and class, with the anchor date."""
    attended = filter_contains(
        filter_contains(attendance, "SalaAula", room), "Presente", rules.PRESENT
    )
    latest = group_max(
        attended, REPORT_STUDENT_CLASS_KEYS, "DataAula", "UltimaPresenca"
    )
    return with_scalar_column(
        latest, "UltimaFreqLancada", global_max(attendance, "DataAula")
    )


def attendance_totals(attendance: DataFrame, room: str = rules.KITCHEN) -> DataFrame:
    """Count kitchen attendance records by status for each student and class."""
    return pivot_counts(
        filter_contains(attendance, "SalaAula", room),
        REPORT_STUDENT_CLASS_KEYS,
        "Presente",
        TOTAL_COLUMNS,
    )


def attendance_recent(
    attendance: DataFrame, days: int = rules.RECENT_DAYS, room: str = rules.KITCHEN
) -> DataFrame:
    """Count kitchen attendance records by status for each student and class, starting `days` before the anchor date."""
    recent = filter_contains(
        filter_trailing_days(attendance, "DataAula", days), "SalaAula", room
    )
    return pivot_counts(recent, REPORT_STUDENT_CLASS_KEYS, "Presente", RECENT_COLUMNS)


def build_attendance_summary(
    attendance: DataFrame,
    days: int = rules.RECENT_DAYS,
    room: str = rules.KITCHEN,
    class_column: str = "NomeTurma",
) -> DataFrame:
    """Compute the columns of `last_presence`, `attendance_totals` and `attendance_recent` in a single aggregation.

    `class_column` is the column that holds the class name, for sources that send it in the term column.
    """
    counts = build_kitchen_counts(
        attendance.withColumn("NomeTurma", F.col(class_column)), room
    )
    return summarize_counts(counts, global_max(attendance, "DataAula").scalar(), days)


def build_attendance_summary_from_feed(raw: DataFrame, branches: Branches) -> DataFrame:
    """Build the attendance summary from the raw feed, deriving the anchor date from the few distinct date strings."""
    distinct_dates = with_branch_label(
        distinct_rows(raw, ["branch_code", "data_aula"]), branches
    )
    anchor_date = global_max(
        try_cast_columns(distinct_dates, {"data_aula": "date"}), "data_aula"
    ).scalar()
    return summarize_counts(
        build_kitchen_counts(normalize_attendance(raw, branches)), anchor_date
    )


def build_kitchen_counts(attendance: DataFrame, room: str = rules.KITCHEN) -> DataFrame:
    """Map each kitchen attendance record to its group keys, lesson date and partial counts for `count_aggregates`."""
    status = F.col("Presente")
    is_present = status.contains(rules.PRESENT)
    records = drop_null_keys(
        filter_contains(attendance, "SalaAula", room),
        [*REPORT_STUDENT_CLASS_KEYS, "Presente"],
    )
    return records.select(
        *REPORT_STUDENT_CLASS_KEYS,
        "DataAula",
        F.when(is_present, F.col("DataAula")).alias("UltimaPresenca"),
        is_present.alias("ever_came"),
        *(
            (status == value).cast("long").alias(name)
            for value, name in TOTAL_COLUMNS.items()
        ),
    )


def count_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions that merge partial attendance counts."""
    totals = {name: F.sum(name) for name in TOTAL_COLUMNS.values()}
    return {
        "UltimaPresenca": F.max("UltimaPresenca"),
        "ever_came": F.bool_or("ever_came"),
        **totals,
    }


def summarize_counts(
    counts: DataFrame, anchor_date: Column, days: int = rules.RECENT_DAYS
) -> DataFrame:
    """Aggregate partial counts into one summary row per student and class.

    Dates are null for groups that never attended; recent counts are null for groups with no recent records.
    """
    flagged = counts.withColumn(
        "recent", F.col("DataAula") >= subtract_days(anchor_date, days)
    )
    aggregates = {**count_aggregates(), **recent_aggregates(F.col("recent"))}
    return select_summary_columns(
        aggregate_by(flagged, REPORT_STUDENT_CLASS_KEYS, aggregates), anchor_date
    )


def recent_aggregates(is_recent: Column) -> dict[str, Column]:
    """Return the aggregate expressions that sum partial counts where `is_recent` is true."""
    return {
        name: F.sum(F.when(is_recent, F.col(TOTAL_COLUMNS[status])))
        for status, name in RECENT_COLUMNS.items()
    }


def select_summary_columns(aggregated: DataFrame, anchor_date: Column) -> DataFrame:
    """Select the published columns from rows aggregated with `count_aggregates` and `recent_aggregates`."""
    last_recorded_date = F.when(F.col("ever_came"), anchor_date).alias(
        "UltimaFreqLancada"
    )
    count_columns = [*TOTAL_COLUMNS.values(), *RECENT_COLUMNS.values()]
    return aggregated.select(
        *REPORT_STUDENT_CLASS_KEYS, "UltimaPresenca", last_recorded_date, *count_columns
    )


def list_unreadable_hours(run: ReportRun) -> None:
    """Write the attendance records that are published without a shift, so that their lesson time can be corrected."""
    unparseable = run.feeds["attendance"].filter(
        parse_start_hour("horario_aula").isNull()
    )
    labeled = with_branch_label(
        unparseable.select("row_id", "branch_code", "horario_aula"), run.branches
    )
    write_dataset(labeled, run.root, UNPARSEABLE_HOURS)


def publish_attendance(run: ReportRun) -> DataFrame:
    """Publish the attendance report from the run's feed, and list the records with an unparseable lesson time."""
    report = build_attendance_report(
        normalize_attendance(run.feeds["attendance"], run.branches, run.strict)
    )
    writes = partial(run.publish, report, ATTENDANCE), partial(
        list_unreadable_hours, run
    )
    published, _ = run_concurrently(run.spark, writes)
    return published


def publish_attendance_summary(
    run: ReportRun, stored_report: DataFrame | None = None
) -> DataFrame:
    """Publish the summary from the stored attendance report (cheaper to read), falling back to the run's feed."""
    if stored_report is None:
        return run.publish(
            build_attendance_summary_from_feed(run.feeds["attendance"], run.branches),
            ATTENDANCE_SUMMARY,
        )
    return run.publish(build_attendance_summary(stored_report), ATTENDANCE_SUMMARY)


def attendance_report_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish every attendance record with its lesson date, shift and branch."""
    return publish_attendance(
        ReportRun.over_tables(spark, data_dir, ["attendance"], out_dir, strict)
    )


def attendance_summary_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each student's kitchen attendance per class, overall and for the last 30 days."""
    return publish_attendance_summary(
        ReportRun.over_tables(spark, data_dir, ["attendance"], out_dir)
    )


def last_presence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of the last kitchen lesson that each student attended in each class."""
    return last_presence(normalized_attendance_job(spark, data_dir))


def attendance_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kitchen attendance records per student, class and status."""
    return attendance_totals(normalized_attendance_job(spark, data_dir))


def attendance_recent_job(
    spark: SparkSession, data_dir: str, days: int = rules.RECENT_DAYS
) -> DataFrame:
    """Count recent kitchen attendance records per student, class and status."""
    return attendance_recent(normalized_attendance_job(spark, data_dir), days)
