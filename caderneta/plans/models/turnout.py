"""Kitchen lesson turnout model: sums the attendance probabilities of the students on each lesson's roster."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caderneta import rules
from caderneta.functions.amounts import zero_if_null
from caderneta.operators.aggregates import aggregate_by
from caderneta.plans.models.logistic import (
    fit_logistic,
    predict_probability,
    smoothed_rate,
)
from caderneta.plans.selections import (
    filter_dated_attendance,
    filter_kitchen_lessons,
    has_attendance_status,
    filter_standard_statuses,
)
from caderneta.schemas import STUDENT_CLASS_KEYS
from caderneta.session import materialize
from caderneta.sources.feeds import read_table

SCHOOL_HOLIDAY_MONTHS = (1, 7, 12)

# Absence streak features are capped at this length; a longer streak usually means the student has dropped out.
_MAX_ABSENCE_STREAK = 5


def predict_lesson_turnout(
    attendance: DataFrame, train_before: date = date(2025, 1, 1)
) -> DataFrame:
    """Train on kitchen lessons before `train_before` and predict the `expected` turnout of those on or after it.

    Features use the student's earlier lessons in the same class, never attendance from the day being predicted.
    """
    kitchen_attendance = filter_dated_attendance(
        filter_standard_statuses(filter_kitchen_lessons(attendance))
    )
    roster = aggregate_by(
        kitchen_attendance,
        [*STUDENT_CLASS_KEYS, "data_aula"],
        {"came": F.bool_or(has_attendance_status(rules.PRESENT))},
    )
    features_df = _with_attendance_history(roster).withColumns(_build_features())
    dataset = materialize(
        features_df.select(
            "branch_code", "nome_turma", "data_aula", "came", *_build_features()
        )
    )
    is_train = F.col("data_aula") < train_before
    weights = fit_logistic(dataset.filter(is_train), list(_build_features()), "came")
    aggregations = {
        "on_roll": F.count("*"),
        "came": F.count_if("came"),
        "expected": F.sum(predict_probability(weights)),
    }
    return aggregate_by(
        dataset.filter(~is_train),
        ["branch_code", "nome_turma", "data_aula"],
        aggregations,
    )


def _with_attendance_history(roster: DataFrame) -> DataFrame:
    """Add prior `lessons` and `presences` counts and the absence streak (`missed_in_a_row`) per student and class."""
    history_window = (
        Window.partitionBy(*STUDENT_CLASS_KEYS)
        .orderBy("data_aula")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_counts = roster.withColumns(
        {
            "lessons": F.count("*").over(history_window),
            "presences": F.count_if("came").over(history_window),
        }
    )
    last_attended_lesson = zero_if_null(
        F.max(F.when(F.col("came"), F.col("lessons") + 1)).over(history_window)
    )
    return with_counts.withColumn(
        "missed_in_a_row", F.col("lessons") - last_attended_lesson
    )


def _build_features() -> dict[str, Column]:
    return {
        "presence_rate": smoothed_rate("presences", "lessons", prior=0.75, strength=6),
        "holidays": F.month("data_aula").isin(*SCHOOL_HOLIDAY_MONTHS).cast("int"),
        **{
            f"missed_{streak}": (F.col("missed_in_a_row") >= streak).cast("int")
            for streak in range(1, _MAX_ABSENCE_STREAK + 1)
        },
    }


def lesson_turnout_model_job(
    spark: SparkSession, data_dir: str, train_before: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict the number of students at each kitchen lesson, for planning ingredient purchases."""
    return predict_lesson_turnout(
        read_table(spark, data_dir, "attendance"), train_before
    )
