"""Attendance marks: on-demand extracts, counts by status and data quality checks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caderneta.functions.cells import parse_date_lenient
from caderneta.operators.aggregates import (
    distinct_rows,
    group_max,
    aggregate_by,
    drop_null_keys,
    build_pivot_column_names,
    pivot_counts,
    get_pivot_limit,
    value_counts,
)
from caderneta.operators.bounded import broadcast_if_small, collect_distinct_values
from caderneta.operators.columns import alias_columns, select_columns, select_existing
from caderneta.operators.filters import filter_parseable, filter_date_range
from caderneta.operators.joins import join_fill_zero, lookup_join, salted_lookup_join
from caderneta.operators.running import with_running_aggregates
from caderneta.operators.timeline import cumulative_window
from caderneta.plans.reports.normalize import with_branch_label
from caderneta.plans.selections import (
    attended,
    filter_dated_attendance,
    filter_kitchen_lessons,
)
from caderneta.schemas import STUDENT_KEYS, STUDENT_CLASS_KEYS
from caderneta.session import materialize, resolve_output_dir
from caderneta.sources.feeds import read_table, read_tables
from caderneta.sources.stored import StoredTable, scan_branches, write_dataset

ATTENDANCE_BY_BRANCH = "attendance_by_branch"
STATUS_COUNTS = "attendance_status_counts"
LONG_STATUS_COUNTS = "attendance_status_counts_long"

_MAX_TABLE_COLUMNS = 1_000
_LESSON_KEYS = [*STUDENT_CLASS_KEYS, "data_aula", "horario_aula"]
# Further from the Unix epoch, in either direction, than any date the source data can hold.
_SENTINEL_DAYS = 10_000_000


def extract_branch_attendance(
    root: str,
    branches: DataFrame,
    start_date: date,
    end_date: date,
    fields: Sequence[str],
    strict: bool = False,
) -> DataFrame:
    """Select `fields` for the given branches and date range from the branch-partitioned feed under `root`.

    Missing fields are skipped, or raise an error if `strict` is set.
    """
    branch_codes = [
        row.branch_code for row in collect_distinct_values(branches, "branch_code")
    ]
    marks = filter_dated_attendance(
        scan_branches(branches.sparkSession, root, ATTENDANCE_BY_BRANCH, branch_codes)
    )
    labelled = with_branch_label(
        filter_date_range(marks, "data_aula", start_date, end_date), branches, "unidade"
    )
    return (select_columns if strict else select_existing)(
        labelled, ["row_id", "unidade", *fields]
    )


def write_status_counts(attendance: DataFrame, root: str) -> DataFrame:
    """Count kitchen marks per student, class and observed status, including zeros, and write them as a wide table.

    Statuses are free text and may exceed a table's column limit. In that case the columns are split across
    several tables, named by `status_counts_table_name`. Each table records its `status_columns` as metadata. The
    first table is committed last and records the number of `column_groups`.
    """
    spark = attendance.sparkSession
    raw_counts = value_counts(
        filter_kitchen_lessons(attendance), STUDENT_CLASS_KEYS, "presente", "marks"
    )
    counts = write_dataset(
        raw_counts.withColumnRenamed("presente", "status"), root, LONG_STATUS_COUNTS
    ).read()
    distinct_statuses = materialize(
        distinct_rows(counts, ["status"]).withColumn("everything", F.lit(0))
    )
    statuses = materialize(
        with_running_aggregates(
            distinct_statuses, ["everything"], ["status"], {"number": F.lit(1)}
        ).drop("everything")
    )

    num_statuses = statuses.count()
    group_size = min(get_pivot_limit(spark), _MAX_TABLE_COLUMNS)
    group_starts = range(1, max(num_statuses, 1) + 1, group_size)
    for group, start in reversed(list(enumerate(group_starts))):
        columns = build_pivot_column_names(
            statuses.filter(F.col("number").between(start, start + group_size - 1)),
            "status",
            start,
        )
        pivoted = pivot_counts(
            counts, STUDENT_CLASS_KEYS, "status", columns, weight="marks"
        )
        table = StoredTable(spark, root, status_counts_table_name(group))
        table.replace(pivoted, status_columns=columns, column_groups=len(group_starts))

    grid = distinct_rows(counts, STUDENT_CLASS_KEYS).withColumn(
        "number", F.explode(F.sequence(F.lit(1), F.lit(num_statuses)))
    )
    labelled = lookup_join(
        grid, broadcast_if_small(statuses), ["number"], "inner"
    ).drop("number")
    return join_fill_zero(labelled, counts, [*STUDENT_CLASS_KEYS, "status"])


def status_counts_table_name(column_group: int) -> str:
    """Return the table name for a zero-indexed group of status columns."""
    return f"{STATUS_COUNTS}_{column_group}" if column_group else STATUS_COUNTS


def attendance_mark_conflicts(attendance: DataFrame) -> DataFrame:
    """Find lessons with multiple marks for one student. The last mark entered determines the final status."""
    marks = filter_dated_attendance(drop_null_keys(attendance, ["presente"]))
    status_measures = {
        "marks": F.count("*"),
        "first_row": F.min("row_id"),
        "last_row": F.max("row_id"),
    }
    lesson_measures = {
        "marks": F.sum("marks"),
        "statuses": F.count("*"),
        "first_status": F.min_by("presente", "first_row"),
        "final_status": F.max_by("presente", "last_row"),
        "final_row_id": F.max("last_row"),
    }
    lessons = aggregate_by(
        aggregate_by(marks, [*_LESSON_KEYS, "presente"], status_measures),
        _LESSON_KEYS,
        lesson_measures,
    )
    return lessons.filter(F.col("marks") > 1)


def attendance_outside_enrollment(
    attendance: DataFrame, enrollments: DataFrame
) -> DataFrame:
    """Find days on which a student attended lessons without an active enrollment.

    Marks are joined to each student's few enrollment gaps rather than to every enrollment, which limits fan-out.
    Only marks outside an enrollment are aggregated.
    """
    marks = filter_dated_attendance(
        drop_null_keys(attendance.filter(attended()), STUDENT_KEYS)
    )
    in_gap = F.col("reason").isNull() | F.unix_date("data_aula").between(
        F.col("first_day"), F.col("last_day")
    )
    unenrolled_marks = salted_lookup_join(
        marks, _find_enrollment_gaps(enrollments), STUDENT_KEYS
    ).filter(in_gap)
    reason = F.coalesce("reason", F.lit("never_enrolled")).alias("reason")
    return unenrolled_marks.groupBy(*STUDENT_KEYS, "data_aula", reason).agg(
        F.count("*").alias("marks")
    )


def _find_enrollment_gaps(enrollments: DataFrame) -> DataFrame:
    """Return the epoch-day intervals before, between and after each student's enrollments."""
    start, end = F.col("start"), F.col("end")
    withdrawal_day = F.coalesce(
        F.unix_date(parse_date_lenient("data_baixa")), F.lit(_SENTINEL_DAYS)
    )
    parsed = filter_parseable(
        enrollments, start=F.unix_date(parse_date_lenient("data_matricula"))
    )
    periods = group_max(
        parsed.withColumn("end", F.greatest(withdrawal_day, start - 1)),
        [*STUDENT_KEYS, "start"],
        "end",
    )

    window = Window.partitionBy(*STUDENT_KEYS).orderBy("start")
    gap_before = {
        "reason": F.lit("before_enrollment"),
        "first_day": F.when(F.row_number().over(window) == 1, -_SENTINEL_DAYS),
        "last_day": start - 1,
    }
    gap_after = {
        "reason": F.lit("after_withdrawal"),
        "first_day": F.max(end).over(cumulative_window(STUDENT_KEYS, "start")) + 1,
        "last_day": F.lead(start, default=_SENTINEL_DAYS).over(window) - 1,
    }
    gaps = periods.withColumn(
        "gaps",
        F.array(
            F.struct(*alias_columns(gap_before)), F.struct(*alias_columns(gap_after))
        ),
    )
    return gaps.select(*STUDENT_KEYS, F.inline("gaps")).filter(
        F.col("first_day") <= F.col("last_day")
    )


def branch_attendance_extract_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    labels: Sequence[str] = ("Serra Brumel", "Campo Ituvel"),
    start_date: date = date(2024, 1, 1),
    end_date: date = date(2024, 12, 31),
    fields: Sequence[str] = (
        "data_aula",
        "nome_turma",
        "codigo_aluno",
        "email",
        "nome",
        "presente",
    ),
    strict: bool = False,
) -> DataFrame:
    """Write the attendance feed partitioned by branch, then extract the requested branches, dates and fields."""
    attendance, branches = read_tables(spark, data_dir, "attendance", "branches")
    root = resolve_output_dir(spark, out_dir)
    write_dataset(attendance, root, ATTENDANCE_BY_BRANCH, by="branch_code")
    return extract_branch_attendance(
        root,
        branches.filter(F.col("unidade").isin(*labels)),
        start_date,
        end_date,
        fields,
        strict,
    )


def attendance_status_pivot_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count kitchen marks per student, class and status, including statuses that the summary omits."""
    return write_status_counts(
        read_table(spark, data_dir, "attendance"), resolve_output_dir(spark, out_dir)
    )


def attendance_mark_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lessons with multiple marks for one student, which the summary does not deduplicate."""
    return attendance_mark_conflicts(read_table(spark, data_dir, "attendance"))


def attendance_outside_enrollment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report students who attended lessons without being enrolled at the time."""
    return attendance_outside_enrollment(
        *read_tables(spark, data_dir, "attendance", "enrollments")
    )
