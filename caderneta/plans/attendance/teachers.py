"""Workload and student attendance rates by teacher."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caderneta import rules
from caderneta.functions.cells import is_non_empty
from caderneta.functions.dates import month_start
from caderneta.functions.lessons import is_valid_lesson_slot, parse_lesson_slot
from caderneta.operators.aggregates import distinct_rows, aggregate_by
from caderneta.operators.effects import compute_adjusted_means
from caderneta.operators.filters import filter_parseable
from caderneta.plans.selections import (
    filter_dated_attendance,
    has_attendance_status,
    filter_standard_statuses,
)
from caderneta.schemas import STUDENT_KEYS
from caderneta.sources.feeds import read_table

_TEACHER_MONTH_KEYS = ["branch_code", "professor", "month"]


def teacher_workload(attendance: DataFrame) -> DataFrame:
    """Compute the time slots taught per teacher and month, and their minutes with and without overlaps."""
    marks = attendance.filter(is_non_empty("professor"))
    raw_slots = distinct_rows(
        marks, ["branch_code", "professor", "data_aula", "horario_aula"]
    )
    parsed = filter_parseable(
        _with_month(raw_slots), slot=parse_lesson_slot("horario_aula")
    )
    slots = distinct_rows(
        parsed, [*_TEACHER_MONTH_KEYS, "data_aula", "slot.start", "slot.end"]
    )

    start, end = F.col("start"), F.col("end")
    day_window = Window.partitionBy(*_TEACHER_MONTH_KEYS, "data_aula").orderBy(
        start, end
    )
    max_previous_end = F.max(end).over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    workload = aggregate_by(
        slots.withColumn(
            "new_minutes",
            F.greatest(end - F.greatest(start, max_previous_end), F.lit(0)),
        ),
        _TEACHER_MONTH_KEYS,
        {
            "slots": F.count("*"),
            "teaching_days": F.count_distinct("data_aula"),
            "booked_minutes": F.sum(end - start),
            "worked_minutes": F.sum("new_minutes"),
        },
    )
    valid_marks = _with_month(marks.filter(is_valid_lesson_slot("horario_aula")))
    student_counts = aggregate_by(
        valid_marks, _TEACHER_MONTH_KEYS, {"students": F.count_distinct("codigo_aluno")}
    )
    return workload.join(student_counts, _TEACHER_MONTH_KEYS)


def estimate_teacher_attendance_effects(
    attendance: DataFrame, penalty: float = 2.0
) -> DataFrame:
    """Estimate the attendance rate for each teacher, both raw and adjusted for student effects.

    Each student-teacher pair is one observation regardless of its lesson count, so no single student can dominate.
    """
    marks = filter_standard_statuses(attendance).filter(is_non_empty("professor"))
    pair_rates = aggregate_by(
        marks,
        [*STUDENT_KEYS, "professor"],
        {"rate": F.avg(has_attendance_status(rules.PRESENT).cast("int"))},
    )
    fitted = compute_adjusted_means(
        pair_rates.toDF("group", "control", "subject", "value"), penalty
    )
    return fitted.toDF(
        "branch_code", "professor", "students", "raw_rate", "adjusted_rate"
    )


def _with_month(marks: DataFrame) -> DataFrame:
    return filter_dated_attendance(marks).withColumn("month", month_start("data_aula"))


def teacher_workload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly teaching time per teacher for payroll, counting overlapping time once."""
    return teacher_workload(read_table(spark, data_dir, "attendance"))


def teacher_attendance_effects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare attendance rates across teachers, controlling for student mix."""
    return estimate_teacher_attendance_effects(
        read_table(spark, data_dir, "attendance")
    )
