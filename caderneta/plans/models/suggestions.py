"""Next-course recommendations, based on what other students took immediately before or after the same course."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caderneta.functions.amounts import zero_if_null
from caderneta.functions.cells import is_non_empty, parse_date_lenient
from caderneta.operators.aggregates import group_max, aggregate_by, union_by_name
from caderneta.operators.bounded import broadcast_if_small
from caderneta.operators.filters import filter_parseable
from caderneta.operators.joins import lookup_join
from caderneta.operators.running import with_running_aggregates, with_previous_row
from caderneta.schemas import STUDENT_KEYS
from caderneta.session import materialize
from caderneta.sources.feeds import read_table


def recommend_next_courses(
    enrollments: DataFrame, train_before: date = date(2024, 7, 1), top_n: int = 3
) -> DataFrame:
    """Return the `top_n` courses not yet taken by each student who enrolled before `train_before`.

    A course's `score` is the number of students who took it immediately before or after this student's latest
    course, plus its share of all enrollments, which breaks ties and acts as a fallback when co-occurrences are sparse.

    To avoid a cross join of students and courses, a student with k courses is joined only to the top k + `top_n`
    of two rankings: the one for their latest course and the overall one. These always contain the best candidates.
    """
    valid_enrollments = filter_parseable(
        enrollments.filter(is_non_empty("curso")),
        day=parse_date_lenient("data_matricula"),
    )
    course_history = materialize(
        group_max(
            valid_enrollments.filter(F.col("day") < train_before),
            [*STUDENT_KEYS, "curso"],
            "day",
        )
    )

    latest_course = F.max(F.struct("day", "curso"))["curso"]
    students = aggregate_by(
        course_history, STUDENT_KEYS, {"courses": F.count("*"), "latest": latest_course}
    )
    rank_lookups = students.withColumn(
        "near", F.explode(F.array("latest", F.lit(None)))
    ).withColumn(
        "rank", F.explode(F.sequence(F.lit(1).cast("long"), F.col("courses") + top_n))
    )
    ranked_courses = lookup_join(
        rank_lookups,
        broadcast_if_small(_rank_courses(course_history)),
        ["near", "rank"],
        "inner",
    )
    candidates = aggregate_by(
        union_by_name(ranked_courses, course_history),
        [*STUDENT_KEYS, "curso"],
        {"score": F.max("score"), "already_taken": F.count("day") > 0},
    ).filter(~F.col("already_taken"))
    rank = F.row_number().over(
        Window.partitionBy(*STUDENT_KEYS).orderBy(F.desc("score"), "curso")
    )
    return candidates.select(
        *STUDENT_KEYS, rank.alias("place"), "curso", "score"
    ).filter(F.col("place") <= top_n)


def _rank_courses(course_history: DataFrame) -> DataFrame:
    """Compute each course's `score` and `rank` per adjacent course `near`. A null `near` marks the overall ranking."""
    popularity = aggregate_by(
        course_history, ["curso"], {"students": F.count("*")}
    ).select(
        "curso",
        (F.col("students") / course_history.agg(F.count("*")).scalar()).alias("share"),
    )
    transitions = with_previous_row(course_history, STUDENT_KEYS, ["day", "curso"])
    pair = F.col("curso"), F.col("previous.curso")
    symmetric_pairs = F.array(
        *(
            F.struct(source.alias("near"), target.alias("curso"))
            for source, target in (pair, pair[::-1])
        )
    )
    cooccurrences = aggregate_by(
        transitions.select(F.inline(symmetric_pairs)),
        ["near", "curso"],
        {"together": F.count("*")},
    )

    score = zero_if_null("together") + F.col("share")
    course_stats = union_by_name(
        lookup_join(cooccurrences, popularity, ["curso"]), popularity
    )
    scored = materialize(
        course_stats.select(
            "near", "curso", score.alias("score"), (-score).alias("best_first")
        )
    )
    return with_running_aggregates(
        scored, ["near"], ["best_first", "curso"], sums={"rank": F.lit(1)}
    )


def next_course_recommendations_job(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2024, 7, 1),
    top_n: int = 3,
) -> DataFrame:
    """Recommend next courses for each student (three by default), based on what similar students took."""
    return recommend_next_courses(
        read_table(spark, data_dir, "enrollments"), train_before, top_n
    )
