"""Attendance trends: absence streaks, rolling class attendance and distinct student counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caderneta import rules
from caderneta.functions.amounts import zero_if_null, safe_divide
from caderneta.functions.dates import month_start
from caderneta.operators.aggregates import aggregate_by, drop_null_keys, union_by_name
from caderneta.operators.timeline import cumulative_window
from caderneta.plans.selections import (
    attended,
    filter_dated_attendance,
    filter_kitchen_lessons,
    has_attendance_status,
    filter_standard_statuses,
)
from caderneta.schemas import STUDENT_KEYS, STUDENT_CLASS_KEYS
from caderneta.session import resolve_output_dir
from caderneta.sources.feeds import read_table
from caderneta.sources.stored import write_dataset

STUDENT_SKETCHES = "attending_student_sketches"

_CLASS_KEYS = ["branch_code", "nome_turma"]
_WINDOW_COUNTS = {
    "present_30": rules.PRESENT,
    "absent_30": rules.ABSENT,
    "excused_30": rules.EXCUSED,
}
# 2^14 buckets: at most about 10 kB per sketch, with a standard error below 1%.
_SKETCH_BITS = 14


def absence_streaks(attendance: DataFrame, min_days: int = 3) -> DataFrame:
    """Find each student's streaks of unexcused absences and the lesson day that ended each streak.

    The last mark of a day determines its status. Missed days are grouped into streaks by the next day not missed.
    """
    day, missed = F.col("data_aula"), F.col("missed")
    daily_status = aggregate_by(
        filter_dated_attendance(drop_null_keys(attendance, ["presente"])),
        [*STUDENT_CLASS_KEYS, "data_aula"],
        {"missed": F.max_by(has_attendance_status(rules.ABSENT), "row_id")},
    )
    resumed_on = F.min(F.when(~missed, day)).over(
        cumulative_window(STUDENT_CLASS_KEYS, day.desc())
    )
    streaks = (
        daily_status.withColumn("resumed_on", resumed_on)
        .filter(missed)
        .groupBy(*STUDENT_CLASS_KEYS, "resumed_on")
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.count("*").alias("missed_days"),
        )
    )
    long_streaks = streaks.filter(F.col("missed_days") >= min_days)
    return long_streaks.select(
        *STUDENT_CLASS_KEYS, "first_day", "last_day", "missed_days", "resumed_on"
    )


def rolling_class_attendance(
    attendance: DataFrame, lookback_days: int = rules.RECENT_DAYS
) -> DataFrame:
    """Compute rolling counts of marks and distinct students present per class and kitchen lesson day.

    The window covers the lesson day and the `lookback_days` before it. A student adds +1 on entering the window
    and -1 when their latest presence expires. The running sum of these deltas gives the exact distinct count
    without duplicating marks for every window.
    """
    kitchen_marks = drop_null_keys(
        filter_standard_statuses(filter_kitchen_lessons(attendance)), STUDENT_CLASS_KEYS
    )
    marks = filter_dated_attendance(kitchen_marks).withColumn(
        "day", F.unix_date("data_aula")
    )
    counts = {
        name: F.count_if(has_attendance_status(status))
        for name, status in _WINDOW_COUNTS.items()
    }
    class_days = aggregate_by(
        union_by_name(
            marks,
            _active_student_deltas(
                marks.filter(has_attendance_status(rules.PRESENT)), lookback_days
            ),
        ),
        [*_CLASS_KEYS, "day"],
        {
            **counts,
            "marks": F.count("presente"),
            "change": zero_if_null(F.sum("change")),
        },
    )
    with_student_counts = class_days.withColumn(
        "students_30", F.sum("change").over(cumulative_window(_CLASS_KEYS, "day"))
    )
    rolling_window = (
        Window.partitionBy(*_CLASS_KEYS).orderBy("day").rangeBetween(-lookback_days, 0)
    )
    sums = {name: F.sum(name).over(rolling_window) for name in (*counts, "marks")}
    totals = with_student_counts.filter(F.col("marks") > 0).withColumns(sums)
    rate = safe_divide("present_30", "marks").alias("presence_rate")
    return totals.select(
        *_CLASS_KEYS,
        F.date_from_unix_date("day").alias("data_aula"),
        *counts,
        rate,
        "students_30"
    )


def _active_student_deltas(presences: DataFrame, lookback_days: int) -> DataFrame:
    """Emit a `change` of +1 on the day a student enters a class's rolling window and -1 on the day they leave it.

    The set of days collected per student is bounded by the date range, regardless of the number of marks.
    """
    student_days = aggregate_by(
        presences, STUDENT_CLASS_KEYS, {"days": F.sort_array(F.collect_set("day"))}
    )

    def find_boundary_days(direction: int) -> Column:
        return F.filter(
            "days",
            lambda day, index: ~(
                F.abs(F.get("days", index + direction) - day) <= lookback_days
            ).eqNullSafe(True),
        )

    def build_deltas(days: Column, offset_days: int, delta: int) -> Column:
        return F.transform(
            days,
            lambda day: F.struct(
                (day + offset_days).alias("day"), F.lit(delta).alias("change")
            ),
        )

    entries = build_deltas(find_boundary_days(-1), 0, 1)
    exits = build_deltas(find_boundary_days(1), lookback_days + 1, -1)
    return student_days.select(*_CLASS_KEYS, F.inline(F.concat(entries, exits)))


def attending_student_sketches(attendance: DataFrame) -> DataFrame:
    """Compute the mark count and a HyperLogLog sketch of attending students per branch and month."""
    marks = filter_dated_attendance(
        drop_null_keys(attendance.filter(attended()), STUDENT_KEYS)
    )
    hashed = marks.select(
        "branch_code",
        month_start("data_aula").alias("month"),
        F.xxhash64(*STUDENT_KEYS).alias("student"),
    )
    measures = {
        "marks": F.count("*"),
        "sketch": F.hll_sketch_agg("student", _SKETCH_BITS),
    }
    return aggregate_by(hashed, ["branch_code", "month"], measures)


def approx_attending_students(sketches: DataFrame) -> DataFrame:
    """Cube mark counts and approximate distinct students by branch and month; a null dimension means all values."""
    student_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.cube("branch_code", "month").agg(
        F.sum("marks").alias("marks"), student_count.alias("students")
    )


def absence_streaks_job(
    spark: SparkSession, data_dir: str, min_days: int = 3
) -> DataFrame:
    """Report streaks of unexcused absences lasting at least `min_days` lesson days."""
    return absence_streaks(read_table(spark, data_dir, "attendance"), min_days)


def rolling_class_attendance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each class's rolling 30-day kitchen attendance as of every lesson day."""
    return rolling_class_attendance(read_table(spark, data_dir, "attendance"))


def approx_attending_students_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a compact sketch of attending students per branch and month, then merge them to estimate all totals."""
    sketches = attending_student_sketches(read_table(spark, data_dir, "attendance"))
    return approx_attending_students(
        write_dataset(
            sketches, resolve_output_dir(spark, out_dir), STUDENT_SKETCHES
        ).read()
    )
