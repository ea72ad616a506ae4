"""Test the models for holdout accuracy and point-in-time correctness (no data leakage)."""

import math
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderneta.functions.cells import parse_date_lenient
from caderneta.plans.models.forecast import forecast_revenue, revenue_forecast_job
from caderneta.plans.models.late_payment import (
    build_late_payment_dataset,
    late_payment_model_job,
)
from caderneta.plans.models.logistic import (
    fit_logistic,
    load_weights,
    predict_probability,
)
from caderneta.plans.models.segments import (
    build_student_profiles,
    assign_student_segments,
    student_segments_job,
)
from caderneta.plans.models.suggestions import (
    recommend_next_courses,
    next_course_recommendations_job,
)
from caderneta.plans.models.turnout import (
    predict_lesson_turnout,
    lesson_turnout_model_job,
)
from caderneta.plans.models.withdrawal_risk import (
    WITHDRAWAL_MODEL,
    _build_daily_activity,
    score_withdrawal_risk,
    build_withdrawal_dataset,
    withdrawal_risk_model_job,
)
from caderneta.sources.feeds import read_table, read_tables
from tests import accuracy
from tests.support import assert_same_result, raw_table, sorted_rows


@pytest.fixture(scope="module")
def large_dir(sample_data) -> str:
    return str(sample_data / "sf0.1")


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas(date_as_object=False)


def test_withdrawal_risk_meets_auc_threshold_on_holdout_cohort(spark, large_dir):
    scored = to_pandas(withdrawal_risk_model_job(spark, large_dir)).query(
        "data_matricula.dt.year == 2024"
    )
    assert accuracy.roc_auc(scored.withdrew, scored.risk) >= 0.7


def test_withdrawal_labels_are_correct_and_saved_model_reproduces_scores(
    spark, dirty_dir, root
):
    scored = withdrawal_risk_model_job(spark, dirty_dir, root)
    enrollments = (
        pd.read_parquet(f"{dirty_dir}/enrollments.parquet")
        .dropna(subset="codigo_aluno")
        .set_index("row_id")
    )
    start_date = accuracy.parse_dates(enrollments.data_matricula)
    days_enrolled = (accuracy.parse_dates(enrollments.data_baixa) - start_date).dt.days
    assert sorted_rows(scored, "row_id", "withdrew") == sorted(
        (days_enrolled <= 180)[(start_date >= "2024") & ~(days_enrolled <= 60)].items()
    )
    assert to_pandas(scored).risk.between(0, 1).all()

    dataset = build_withdrawal_dataset(
        *read_tables(spark, dirty_dir, "enrollments", "attendance", "payment_detail")
    )
    rescored = score_withdrawal_risk(
        dataset, load_weights(spark, root, WITHDRAWAL_MODEL)
    )
    assert_same_result(rescored.where("year(data_matricula) >= 2024"), scored)


def test_withdrawal_feature_window_ends_on_day_60(spark):
    students = [
        (code, "1/1/2024", end_date)
        for code, end_date in (("quiet", ""), ("day 60", ""), ("day 61", "1/4/2024"))
    ]
    dataset = build_withdrawal_dataset(
        raw_table(
            spark, "enrollments", "codigo_aluno data_matricula data_baixa", *students
        ),
        raw_table(
            spark,
            "attendance",
            "codigo_aluno data_aula presente",
            ("day 60", "1/3/2024", "Ausente"),
            ("day 61", "2/3/2024", "Ausente"),
        ),
        raw_table(
            spark,
            "payment_detail",
            "codigo_aluno data estado",
            ("day 61", "2/3/2024", "confirmado"),
        ),
    )
    features = {
        code: values
        for code, *values in sorted_rows(
            dataset.drop("row_id", "branch_code", "withdrew")
        )
    }
    assert features["quiet"] == features["day 61"] != features["day 60"]


def test_withdrawal_features_count_distinct_days_from_compact_activity_rows(spark):
    def format_date(day: int) -> str:
        return f"{date(1969, 11, 2) + timedelta(day):%d/%m/%Y}"

    days = [day for day in range(180) if day % 7]
    start_days = range(-5, 125)
    attendance_rows = [
        ("1", format_date(day), "Presente" if day % 3 else "Ausente")
        for day in days * 2
    ]
    payment_rows = [
        ("1", format_date(day), "confirmado") for day in days if day % 5 == 0
    ]
    attendance = raw_table(
        spark, "attendance", "codigo_aluno data_aula presente", *attendance_rows
    )
    payment_detail = raw_table(
        spark, "payment_detail", "codigo_aluno data estado", *payment_rows
    )
    assert _build_daily_activity(attendance, payment_detail).count() == 3

    enrollments = raw_table(
        spark,
        "enrollments",
        "codigo_aluno data_matricula",
        *(("1", format_date(day)) for day in start_days),
    )
    dataset = build_withdrawal_dataset(enrollments, attendance, payment_detail)
    actual = sorted_rows(dataset, "row_id", "lessons", "paid_days", "late_absence_rate")
    for start, (_, *features) in zip(start_days, actual, strict=True):
        observed = [day for day in days if start <= day <= start + 60]
        paid_days = sum(day % 5 == 0 for day in observed)
        absences = [day % 3 == 0 for day in observed if day >= start + 40]
        late_absence_rate = (sum(absences) + 0.25) / (len(absences) + 1)
        assert features == pytest.approx(
            [math.log1p(len(observed)), math.log1p(paid_days), late_absence_rate]
        )


def test_late_payment_risk_meets_auc_threshold_and_is_calibrated(spark, large_dir):
    scored = to_pandas(late_payment_model_job(spark, large_dir))
    assert accuracy.roc_auc(scored.late, scored.late_risk) >= 0.6
    assert scored.late_risk.mean() == pytest.approx(scored.late.mean(), abs=0.07)


def test_late_payment_model_scores_all_holdout_payments_deterministically(
    spark, dirty_dir
):
    scored = late_payment_model_job(spark, dirty_dir)
    payments = (
        pd.read_parquet(f"{dirty_dir}/payment_ledger.parquet")
        .query("estado == 'confirmado'")
        .set_index("row_id")
    )
    due_date = accuracy.parse_dates(payments.data_vencimento)
    days_late = (accuracy.parse_dates(payments.data_pagamento) - due_date).dt.days
    assert sorted_rows(scored, "row_id", "late") == sorted(
        (days_late[due_date >= "2025"].dropna() > 5).items()
    )
    assert to_pandas(scored).late_risk.between(0, 1).all()
    assert_same_result(late_payment_model_job(spark, dirty_dir), scored)


def test_payer_history_includes_only_other_payments_known_by_reminder_date(spark):
    ledger = raw_table(
        spark,
        "payment_ledger",
        "estado documento data_vencimento data_pagamento",
        ("confirmado", None, "20/3/2025", "20/3/2025"),
        ("confirmado", "2", "20/3/2025", "1/1/2025"),
        ("confirmado", "3", "20/3/2025", "20/3/2025"),
        ("confirmado", "4", "20/3/2025", "20/3/2025"),
        ("confirmado", None, "1/1/2025", "9/3/2025"),
        ("confirmado", "3", "1/1/2025", "10/3/2025"),
        ("confirmado", "4", "1/1/2025", "9/3/2025"),
    )
    null_payer, paid_early, history_at_cutoff, history_before_cutoff, *_ = (
        features
        for _, *features in sorted_rows(
            build_late_payment_dataset(ledger).drop("data_pagamento")
        )
    )
    assert null_payer == paid_early == history_at_cutoff != history_before_cutoff


def test_logistic_fit_on_single_class_predicts_smoothed_probability(spark):
    dataset = spark.range(20).selectExpr("0 AS feature", "true AS outcome")
    weights = fit_logistic(dataset, ["feature"], "outcome")
    assert dataset.select(predict_probability(weights)).first()[0] == pytest.approx(
        21 / 22
    )


def test_turnout_model_beats_overall_rate_baseline(spark, large_dir):
    assert (
        accuracy.turnout_error_ratio(
            to_pandas(lesson_turnout_model_job(spark, large_dir)), large_dir
        )
        <= 0.95
    )


def test_turnout_model_ignores_same_day_and_future_statuses(spark, dirty_dir):
    attendance = read_table(spark, dirty_dir, "attendance")
    cutoff = date(2025, 6, 23)
    present_since_cutoff = (parse_date_lenient("data_aula") >= cutoff) & (
        F.col("presente") == "Presente"
    )
    masked_attendance = attendance.withColumn(
        "presente", F.when(present_since_cutoff, "Ausente").otherwise(F.col("presente"))
    )
    full_result, masked_result = (
        predict_lesson_turnout(df).where(F.col("data_aula") <= cutoff)
        for df in (attendance, masked_attendance)
    )
    assert_same_result(full_result.drop("came"), masked_result.drop("came"))

    lessons = (
        to_pandas(full_result)
        .set_index(["branch_code", "nome_turma", "data_aula"])
        .sort_index()
    )
    holdout = accuracy.load_kitchen_attendance(dirty_dir).query(
        f"'2025-01-01' <= day <= '{cutoff}'"
    )
    by_lesson = holdout.groupby(["branch_code", "nome_turma", "day"]).came
    assert (list(lessons.on_roll), list(lessons.came)) == (
        list(by_lesson.size()),
        list(by_lesson.sum()),
    )
    assert lessons.expected.between(0, lessons.on_roll).all()


def test_forecast_beats_constant_baseline(spark, large_dir):
    assert (
        accuracy.forecast_error_ratio(
            to_pandas(revenue_forecast_job(spark, large_dir)), large_dir
        )
        <= 0.8
    )


def test_forecast_covers_full_horizon_and_ignores_rows_after_cutoff(spark, dirty_dir):
    ledger = read_table(spark, dirty_dir, "payment_ledger")
    full_result = forecast_revenue(ledger)
    truncated_result = forecast_revenue(
        ledger.where(parse_date_lenient("data_pagamento") <= date(2025, 3, 31))
    )
    assert_same_result(full_result.drop("actual"), truncated_result.drop("actual"))

    predictions = to_pandas(full_result)
    payments = accuracy.load_confirmed_payments(dirty_dir)
    branches = sorted(
        payments[payments.day.between("2025-01-01", "2025-03-31")].branch_code.unique()
    )
    date_spine = pd.MultiIndex.from_product(
        [branches, pd.date_range("2025-04-01", "2025-05-31")]
    )
    daily_revenue = (
        payments.groupby(["branch_code", "day"])
        .amount.sum()
        .reindex(date_spine, fill_value=0)
    )
    assert predictions.set_index(
        ["branch_code", "day"]
    ).actual.to_dict() == pytest.approx(daily_revenue.to_dict())
    assert (predictions.forecast >= 0).all()


def test_forecast_uses_full_payment_history(spark):
    def get_revenue_days(*payment_dates: str) -> set[int]:
        rows = [("confirmado", "90", payment_date) for payment_date in payment_dates]
        ledger = raw_table(
            spark, "payment_ledger", "estado valor data_pagamento", *rows
        )
        return {
            day.day
            for (day,) in sorted_rows(
                forecast_revenue(ledger).where("forecast > 0"), "day"
            )
        }

    assert (
        get_revenue_days("10/3/2025"),
        get_revenue_days("10/3/2025", "20/1/1999"),
    ) == ({10}, {10, 20})


def test_segments_meet_cluster_quality_thresholds(spark, large_dir):
    students = to_pandas(student_segments_job(spark, large_dir))
    unexplained_variance, nearest_centroid_rate = accuracy.segment_quality(students)
    assert set(students.segment) == set(range(5))
    assert unexplained_variance <= 0.4
    assert nearest_centroid_rate >= 0.95


def test_segments_do_not_depend_on_partitioning(spark, dirty_dir):
    profiles = build_student_profiles(
        *read_tables(spark, dirty_dir, "attendance", "payment_detail", "debts")
    )
    assert_same_result(
        assign_student_segments(profiles),
        assign_student_segments(profiles.repartition(7)),
    )


def test_single_student_gets_profile_and_segment(spark):
    attendance_rows = [
        ("1", "Presente"),
        ("1", "Justificado"),
        ("1", "presente"),
        ("2", None),
    ]
    payment_rows = [("1", "confirmado", "-5"), ("1", "anulado", "9")]
    profiles = build_student_profiles(
        raw_table(spark, "attendance", "codigo_aluno presente", *attendance_rows),
        raw_table(spark, "payment_detail", "codigo_aluno estado valor", *payment_rows),
        raw_table(
            spark,
            "debts",
            "codigo_aluno conceito valor_divida",
            ("1", "Juro", "3"),
            ("2", None, "7"),
        ),
    )
    assert sorted_rows(assign_student_segments(profiles)) == [(1, "1", 0.5, -5, 0, 0)]


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    recommendations = to_pandas(next_course_recommendations_job(spark, large_dir))
    model_hit_rate, baseline_hit_rate = accuracy.suggestion_hit_rates(
        recommendations, large_dir
    )
    assert model_hit_rate >= baseline_hit_rate + 0.1


@pytest.mark.usefixtures("as_if_large")
def test_recommendations_are_limited_to_untaken_courses_in_training_data(spark):
    histories = {"1": "ABCDE", "2": "ABC", "3": "E", "4": "A"}
    rows = [
        (code, course, f"{day}/1/2024")
        for code, courses in histories.items()
        for day, course in enumerate(courses, 1)
    ]
    ignored_rows = [
        ("3", "Z", "1/7/2024"),
        ("3", "", "1/1/2024"),
        (None, "Y", "1/1/2024"),
        ("5", "A", "soon"),
    ]
    enrollments = raw_table(
        spark, "enrollments", "codigo_aluno curso data_matricula", *rows, *ignored_rows
    )
    by_student = (
        to_pandas(recommend_next_courses(enrollments))
        .sort_values("place")
        .groupby("codigo_aluno")
    )
    assert by_student.curso.sum().to_dict() == {"2": "DE", "3": "DAB", "4": "BCE"}
    assert by_student.score.is_monotonic_decreasing.all()
