"""Withdrawal risk model: predicts withdrawal within 180 days from the first 60 days of a still-active enrollment."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta import rules
from caderneta.functions.amounts import zero_if_null
from caderneta.functions.cells import parse_date_lenient
from caderneta.operators.aggregates import (
    distinct_rows,
    aggregate_by,
    drop_null_keys,
    union_by_name,
)
from caderneta.operators.columns import with_columns_no_pushdown
from caderneta.operators.filters import filter_parseable
from caderneta.operators.joins import salted_lookup_join
from caderneta.plans.models.logistic import (
    Weights,
    fit_logistic,
    load_weights,
    predict_probability,
    smoothed_rate,
    store_weights,
)
from caderneta.plans.selections import confirmed, has_attendance_status
from caderneta.schemas import STUDENT_KEYS
from caderneta.session import materialize, resolve_output_dir
from caderneta.sources.feeds import read_tables

WITHDRAWAL_MODEL = "withdrawal_risk_model"
# OBSERVED_DAYS must not exceed 62, because the per-day bitmask has to fit in a positive long.
OBSERVED_DAYS, HORIZON_DAYS = 60, 180

_RECENT_WINDOW_DAYS = 21
_ENROLLMENT_START_KEYS = [*STUDENT_KEYS, "data_matricula"]
_ACTIVITIES = ("marks", "absences", "payments", "interest")


def build_withdrawal_dataset(
    enrollments: DataFrame, attendance: DataFrame, payment_detail: DataFrame
) -> DataFrame:
    """Return enrollments still active after the observation window, with the `withdrew` label and features."""
    duration_days = F.datediff(parse_date_lenient("data_baixa"), "data_matricula")
    valid_enrollments = filter_parseable(
        drop_null_keys(enrollments, STUDENT_KEYS),
        data_matricula=parse_date_lenient("data_matricula"),
    )
    eligible = with_columns_no_pushdown(valid_enrollments, lasted=duration_days).filter(
        F.col("lasted").isNull() | (F.col("lasted") > OBSERVED_DAYS)
    )
    activity_counts = _aggregate_observation_window(
        distinct_rows(eligible, _ENROLLMENT_START_KEYS),
        _build_daily_activity(attendance, payment_detail),
    )
    with_activity = salted_lookup_join(
        eligible, activity_counts, _ENROLLMENT_START_KEYS
    )
    withdrew = (F.col("lasted") <= HORIZON_DAYS).eqNullSafe(True).alias("withdrew")
    return with_activity.withColumns(_build_features()).select(
        "row_id", *_ENROLLMENT_START_KEYS, withdrew, *_build_features()
    )


def train_withdrawal_model(train_df: DataFrame) -> Weights:
    """Fit the model on rows from `build_withdrawal_dataset` whose outcome is known."""
    return fit_logistic(train_df, list(_build_features()), "withdrew")


def score_withdrawal_risk(dataset: DataFrame, weights: Weights) -> DataFrame:
    """Predict the withdrawal `risk` for rows from `build_withdrawal_dataset`."""
    return dataset.select(
        "row_id",
        *_ENROLLMENT_START_KEYS,
        "withdrew",
        predict_probability(weights).alias("risk"),
    )


def _build_features() -> dict[str, Column]:
    return {
        "long_course": zero_if_null(
            F.col("curso").rlike(f"(?iu){rules.LONG_COURSE_PATTERN}").cast("int")
        ),
        "absence_rate": smoothed_rate("absences", "marks", prior=0.25),
        "late_absence_rate": smoothed_rate(
            "late_absences", "late_marks", prior=0.25, strength=1
        ),
        "lessons": F.log1p(zero_if_null("marks")),
        "paid_days": F.log1p(zero_if_null("payments")),
        "interest_rate": smoothed_rate("interest", "payments", prior=0.25),
    }


def _build_daily_activity(
    attendance: DataFrame, payment_detail: DataFrame
) -> DataFrame:
    """Flag the days each student had an attendance record, absence, payment or interest payment, ignoring duplicates.

    One row per day would be almost as large as the feeds, so each row covers a date bucket with one bit per day.
    """
    attendance_events = drop_null_keys(attendance, ["presente"]).select(
        *STUDENT_KEYS,
        F.col("data_aula").alias("day"),
        F.lit(True).alias("marks"),
        has_attendance_status(rules.ABSENT).alias("absences"),
    )
    payment_events = confirmed(payment_detail).select(
        *STUDENT_KEYS,
        F.col("data").alias("day"),
        F.lit(True).alias("payments"),
        (F.col("conceito") == rules.INTEREST).alias("interest"),
    )
    events = filter_parseable(
        union_by_name(attendance_events, payment_events), day=parse_date_lenient("day")
    )
    bucketed = events.withColumns(
        {
            "stretch": _date_bucket("day"),
            "bit": _bit_mask(F.pmod(F.unix_date("day"), OBSERVED_DAYS)),
        }
    )
    day_masks = {
        name: F.bit_or(F.when(F.col(name), F.col("bit")).otherwise(0))
        for name in _ACTIVITIES
    }
    return aggregate_by(bucketed, [*STUDENT_KEYS, "stretch"], day_masks)


def _aggregate_observation_window(
    enrollment_starts: DataFrame, activity: DataFrame
) -> DataFrame:
    """Count activity days in each enrollment's observation window, joining on date buckets of `OBSERVED_DAYS` days."""
    first_bucket = _date_bucket("data_matricula")
    enrollment_buckets = enrollment_starts.withColumn(
        "stretch", F.explode(F.array(first_bucket, first_bucket + 1))
    )
    start_offset = F.unix_date("data_matricula") - F.col("stretch") * OBSERVED_DAYS

    def build_mask_before(day_offset: int) -> Column:
        return (
            _bit_mask(
                F.least(
                    F.greatest(start_offset + day_offset, F.lit(0)),
                    F.lit(OBSERVED_DAYS),
                )
            )
            - 1
        )

    def count_activity_days(name: str, from_offset: int) -> Column:
        window_mask = build_mask_before(OBSERVED_DAYS + 1) - build_mask_before(
            from_offset
        )
        return F.sum(F.bit_count(F.col(name).bitwiseAND(window_mask)))

    aggregations = {
        **{name: count_activity_days(name, 0) for name in _ACTIVITIES},
        **{
            f"late_{name}": count_activity_days(
                name, OBSERVED_DAYS - _RECENT_WINDOW_DAYS + 1
            )
            for name in ("marks", "absences")
        },
    }
    return aggregate_by(
        enrollment_buckets.join(activity, [*STUDENT_KEYS, "stretch"]),
        _ENROLLMENT_START_KEYS,
        aggregations,
    )


def _date_bucket(date_col: str) -> Column:
    return F.floor(F.unix_date(date_col) / OBSERVED_DAYS)


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def withdrawal_risk_model_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: date = date(2024, 1, 1),
) -> DataFrame:
    """Train the early withdrawal model on past enrollment cohorts, save it, and score later cohorts."""
    dataset = materialize(
        build_withdrawal_dataset(
            *read_tables(spark, data_dir, "enrollments", "attendance", "payment_detail")
        )
    )
    root = resolve_output_dir(spark, out_dir)
    is_train = F.col("data_matricula") < train_before
    store_weights(
        spark, train_withdrawal_model(dataset.filter(is_train)), root, WITHDRAWAL_MODEL
    )
    return score_withdrawal_risk(
        dataset.filter(~is_train), load_weights(spark, root, WITHDRAWAL_MODEL)
    )
