"""Course progression: transitions between a student's consecutive enrollments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.functions.amounts import safe_divide
from caderneta.functions.cells import parse_date_lenient
from caderneta.operators.aggregates import aggregate_by, drop_null_keys
from caderneta.operators.filters import filter_parseable
from caderneta.operators.joins import lookup_join
from caderneta.operators.running import with_previous_row
from caderneta.plans.selections import first_row_per_enrollment
from caderneta.schemas import STUDENT_KEYS
from caderneta.session import materialize
from caderneta.sources.feeds import read_table


def course_progression(enrollments: DataFrame) -> DataFrame:
    """Aggregate transitions between each student's consecutive enrollments by course pair.

    `share` is relative to all enrollments in `from_course`, so the remainder is the fraction with no later enrollment.
    """
    deduplicated = first_row_per_enrollment(
        enrollments, "codigo_aluno", "curso", "data_matricula"
    )
    parsed = filter_parseable(
        drop_null_keys(deduplicated, [*STUDENT_KEYS, "curso"]),
        day=parse_date_lenient("data_matricula"),
    )
    student_courses = materialize(
        parsed.select(*STUDENT_KEYS, "curso", "day", "row_id")
    )

    pair_columns = {"from_course": F.col("previous.curso"), "to_course": F.col("curso")}
    transitions = aggregate_by(
        with_previous_row(
            student_courses, STUDENT_KEYS, ["day", "row_id"], ["curso"]
        ).withColumns(pair_columns),
        list(pair_columns),
        {
            "step_count": F.count("*"),
            "students": F.count_distinct(*STUDENT_KEYS),
            "mean_gap_days": F.avg(F.datediff("day", "previous.day")),
        },
    )
    enrollment_counts = student_courses.groupBy(
        F.col("curso").alias("from_course")
    ).agg(F.count("*").alias("enrollments"))
    return lookup_join(transitions, enrollment_counts, ["from_course"]).select(
        *pair_columns,
        "step_count",
        "students",
        safe_divide("step_count", "enrollments").alias("share"),
        "mean_gap_days"
    )


def course_progression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and mean gap in days of each course-to-course transition."""
    return course_progression(read_table(spark, data_dir, "enrollments"))
