"""Room utilization: scheduling conflicts and kitchen load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta import rules
from caderneta.functions.amounts import zero_if_null, safe_divide, floor_divide
from caderneta.functions.cells import is_non_empty
from caderneta.functions.dates import iso_weekday
from caderneta.functions.lessons import (
    parse_start_hour,
    parse_lesson_slot,
    shift_of_day,
)
from caderneta.operators.aggregates import distinct_rows, aggregate_by, drop_null_keys
from caderneta.operators.columns import alias_columns
from caderneta.operators.filters import filter_parseable
from caderneta.operators.joins import lookup_join
from caderneta.plans.selections import (
    filter_dated_attendance,
    filter_kitchen_lessons,
    has_attendance_status,
)
from caderneta.schemas import STUDENT_KEYS
from caderneta.session import materialize
from caderneta.sources.feeds import read_table

_ROOM_DAY_KEYS = ["branch_code", "sala_aula", "data_aula"]
_LOAD_DIMENSIONS = ["branch_code", "weekday", "turno"]
_BUCKET_MINUTES = 60


def room_double_bookings(attendance: DataFrame) -> DataFrame:
    """Find pairs of different classes booked into the same room at overlapping times.

    Two bookings overlap if the later one starts during the earlier one. The range join is therefore bucketed by
    hour: each booking is exploded into the hours it covers and joined only to bookings that start in those
    hours, so each pair matches once.
    """
    booking_cols = [*_ROOM_DAY_KEYS, "codigo_turma", "horario_aula"]
    raw_bookings = distinct_rows(
        attendance.filter(is_non_empty("sala_aula") & is_non_empty("codigo_turma")),
        booking_cols,
    )
    parsed = filter_parseable(
        filter_dated_attendance(raw_bookings), slot=parse_lesson_slot("horario_aula")
    )
    booking = F.struct("codigo_turma", "horario_aula", "slot.start", "slot.end").alias(
        "booking"
    )
    bookings = materialize(parsed.select(*_ROOM_DAY_KEYS, booking).distinct())

    first_hour = floor_divide("booking.start", _BUCKET_MINUTES)
    hours = F.sequence(
        first_hour, floor_divide(F.col("booking.end") - 1, _BUCKET_MINUTES)
    )
    by_active_hour = bookings.select(
        *_ROOM_DAY_KEYS,
        F.explode(hours).alias("hour"),
        F.col("booking").alias("earlier"),
    )
    by_start_hour = bookings.select(
        *_ROOM_DAY_KEYS, first_hour.alias("hour"), F.col("booking").alias("later")
    )

    earlier, later = F.col("earlier"), F.col("later")
    is_ordered = (later["start"] > earlier["start"]) | (
        (later["start"] == earlier["start"]) & (later > earlier)
    )
    conflicts = by_active_hour.join(by_start_hour, [*_ROOM_DAY_KEYS, "hour"]).filter(
        is_ordered
        & (later["start"] < earlier["end"])
        & (later["codigo_turma"] != earlier["codigo_turma"])
    )
    sides = {"a": F.least(earlier, later), "b": F.greatest(earlier, later)}
    output_fields = {"class": "codigo_turma", "time": "horario_aula"}
    return conflicts.select(
        *_ROOM_DAY_KEYS,
        *(
            side[field].alias(f"{name}_{suffix}")
            for suffix, side in sides.items()
            for name, field in output_fields.items()
        ),
        (F.least(earlier["end"], later["end"]) - later["start"]).alias(
            "overlap_minutes"
        ),
    )


def kitchen_load_cube(attendance: DataFrame) -> DataFrame:
    """Cube kitchen mark, lesson and student counts by branch, weekday and shift; a null dimension means all values.

    Each lesson belongs to one cube cell and each student to one branch, so distinct counts are additive above
    those levels. Grouping sets expand only each student's few distinct weekdays and shifts, never the raw marks.
    """
    marks = filter_kitchen_lessons(attendance)
    lesson_keys = [*_ROOM_DAY_KEYS, "horario_aula"]
    counts = {
        "marks": F.count("*"),
        "present": F.count_if(has_attendance_status(rules.PRESENT)),
    }
    sums = {name: F.sum(name) for name in counts}
    base_counts = aggregate_by(
        _with_load_dimensions(aggregate_by(marks, lesson_keys, counts)),
        _LOAD_DIMENSIONS,
        {**sums, "lessons": F.count_distinct(*lesson_keys)},
    )
    lesson_counts = base_counts.cube(*_LOAD_DIMENSIONS).agg(
        *alias_columns({**sums, "lessons": F.sum("lessons")})
    )

    time_groupings = [["weekday", "turno"], ["weekday"], ["turno"], []]
    timetables = distinct_rows(
        _with_load_dimensions(drop_null_keys(marks, STUDENT_KEYS)),
        [*_LOAD_DIMENSIONS, "codigo_aluno"],
    )
    student_counts = (
        timetables.groupingSets(
            [["branch_code", *grouping] for grouping in time_groupings],
            *_LOAD_DIMENSIONS,
        )
        .agg(F.count_distinct("codigo_aluno").alias("students"))
        .groupingSets([_LOAD_DIMENSIONS, time_groupings[0]], *_LOAD_DIMENSIONS)
        .agg(F.sum("students").alias("students"))
    )
    return lookup_join(lesson_counts, student_counts, _LOAD_DIMENSIONS).withColumns(
        {
            "students": zero_if_null("students"),
            "present_per_lesson": safe_divide("present", "lessons"),
        }
    )


def _with_load_dimensions(marks: DataFrame) -> DataFrame:
    parsed = filter_parseable(
        filter_dated_attendance(marks), hour=parse_start_hour("horario_aula")
    )
    return parsed.withColumns(
        {"weekday": iso_weekday("data_aula"), "turno": shift_of_day("hour")}
    )


def room_double_bookings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report different classes booked into the same room at overlapping times."""
    return room_double_bookings(read_table(spark, data_dir, "attendance"))


def kitchen_load_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report kitchen lessons, attendance and students by branch, weekday and shift, with subtotals and a grand total."""
    return kitchen_load_cube(read_table(spark, data_dir, "attendance"))
