"""Test sketches and numerical solvers against exact or brute-force reference results."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from caderneta.catalog import get_job_sql
from caderneta.operators import effects
from caderneta.plans.attendance.teachers import teacher_attendance_effects_job
from caderneta.plans.attendance.trends import approx_attending_students_job
from caderneta.plans.debts.arrears import (
    compute_debt_cure_probabilities,
    debt_cure_probabilities_job,
    debt_roll_rates_job,
)
from caderneta.plans.payments.distributions import approx_payment_quantiles_job
from tests.accuracy import load_confirmed_payments, parse_dates
from tests.support import raw_table, sorted_rows, run_sql


@pytest.fixture(params=["sample", "dirty"])
def data_dir(request, sample_data, dirty_dir) -> str:
    return dirty_dir if request.param == "dirty" else str(sample_data / "sf0.1")


def ridge_solution(pairs: pd.DataFrame, penalty: float) -> dict:
    """Compute the adjusted mean of each `subject` by solving the dense ridge normal equations."""
    subject_dummies = pd.get_dummies(pairs.subject, dtype=float)
    design = np.hstack([subject_dummies, pd.get_dummies(pairs.control, dtype=float)])
    mean = pairs.value.mean()
    coefs = np.linalg.solve(
        design.T @ design + penalty * np.eye(design.shape[1]),
        design.T @ (pairs.value - mean),
    )
    return dict(zip(subject_dummies.columns, mean + coefs, strict=False))


def test_approx_distinct_students_are_within_five_percent(spark, data_dir):
    attendance = pd.read_parquet(f"{data_dir}/attendance.parquet")
    attendance = attendance.assign(
        month=parse_dates(attendance.data_aula).dt.to_period("M").dt.start_time.dt.date
    )
    attendance = attendance[
        attendance.presente.str.contains("Presente", na=False)
    ].dropna(subset=["codigo_aluno", "month"])
    student_month_counts = attendance.groupby(
        ["branch_code", "month", "codigo_aluno"]
    ).size()
    exact_row_counts, exact_students = {}, {}
    for (branch, month, student), row_count in student_month_counts.items():
        for key in ((branch, month), (branch, None), (None, month), (None, None)):
            exact_row_counts[key] = exact_row_counts.get(key, 0) + row_count
            exact_students.setdefault(key, set()).add((branch, student))

    actual = sorted_rows(approx_attending_students_job(spark, data_dir))
    assert {
        (branch, month): row_count for branch, month, row_count, _ in actual
    } == exact_row_counts
    for branch, month, _, student_count in actual:
        assert student_count == pytest.approx(
            len(exact_students[branch, month]), rel=0.05, abs=2
        )


def test_approx_quantiles_are_observed_amounts_within_half_percent_rank_error(
    spark, data_dir
):
    payments = load_confirmed_payments(data_dir)
    groups = dict(list(payments.groupby(["branch_code", payments.day.dt.year]).amount))
    groups |= {
        (None, year): amounts
        for year, amounts in payments.groupby(payments.day.dt.year).amount
    }
    actual = sorted_rows(approx_payment_quantiles_job(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(amounts) for key, amounts in groups.items()
    }
    for branch, year, payment_count, *estimates in actual:
        amounts = groups[branch, year].to_numpy()
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in amounts
            assert (amounts < estimate).sum() <= (quantile + 0.005) * payment_count + 1
            assert (amounts <= estimate).sum() >= (quantile - 0.005) * payment_count - 1


def test_cure_probabilities_match_markov_chain_limit(spark, data_dir):
    expected = []
    roll_rates = run_sql(data_dir, get_job_sql(debt_roll_rates_job)).to_pandas()
    for branch, transitions in roll_rates.groupby("branch_code"):
        counts = np.zeros((5, 5))
        np.add.at(
            counts, (transitions.from_stage, transitions.to_stage), transitions.students
        )
        transition_matrix = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
        transition_matrix[[0, 4]] = np.eye(5)[[0, 4]]
        cure_probs = np.linalg.matrix_power(transition_matrix, 2**16)[:, 0]
        expected += [
            (branch, i, counts[i].sum(), pytest.approx(cure_probs[i]))
            for i in (1, 2, 3)
            if counts[i].any()
        ]
    assert sorted_rows(debt_cure_probabilities_job(spark, data_dir)) == expected


def test_cure_probability_is_zero_for_closed_cycles_and_self_loops(spark):
    run_dates = [date(2025, 1, 31), date(2025, 2, 28), date(2025, 3, 31)]
    days_overdue = {
        (1, "circles"): [10, 40, 10],
        (2, "stuck"): [10, 70, 70],
        (2, "pays"): [10, -1, -1],
    }
    rows = [
        (*student_key, run_date, f"{run_date - timedelta(days=days):%d/%m/%Y}")
        for student_key, history in days_overdue.items()
        for run_date, days in zip(run_dates, history, strict=True)
    ]
    snapshots = raw_table(
        spark,
        "debt_snapshots",
        "branch_code codigo_aluno run_date data_vencimento",
        *rows,
    )
    assert sorted_rows(compute_debt_cure_probabilities(snapshots)) == [
        (1, 1, 1, 0),
        (1, 2, 1, 0),
        (2, 1, 2, 0.5),
        (2, 3, 1, 0),
    ]


def test_teacher_effects_match_dense_ridge_solution(spark, data_dir):
    attendance = pd.read_parquet(f"{data_dir}/attendance.parquet")
    attendance = attendance.rename(
        columns={"professor": "subject", "codigo_aluno": "control"}
    )
    attendance = attendance[
        attendance.presente.isin(["Presente", "Ausente", "Justificado"])
        & (attendance.subject != "")
    ]
    rates = (
        attendance.assign(value=attendance.presente == "Presente")
        .groupby(["branch_code", "subject", "control"])
        .value.mean()
    )
    expected = []
    for branch, pairs in rates.reset_index().groupby("branch_code"):
        adjusted_means = ridge_solution(pairs, penalty=2)
        for teacher, values in pairs.groupby("subject").value:
            adjusted_rate = pytest.approx(adjusted_means[teacher], rel=1e-3)
            expected.append(
                (
                    branch,
                    teacher,
                    len(values),
                    pytest.approx(values.mean()),
                    adjusted_rate,
                )
            )
    assert sorted_rows(teacher_attendance_effects_job(spark, data_dir)) == expected


@pytest.mark.usefixtures("as_if_large")
def test_effects_converge_on_strongly_confounded_design_without_broadcasts(
    spark, monkeypatch
):
    monkeypatch.setattr(effects, "BROADCAST_ROWS", 0)
    rows = [
        (0, subject, control, control / 40)
        for subject in range(30)
        for control in range(subject, subject + 10)
    ]
    pairs = pd.DataFrame(rows, columns=["group", "subject", "control", "value"])
    fitted = effects.compute_adjusted_means(spark.createDataFrame(pairs), penalty=2)
    assert dict(sorted_rows(fitted, "subject", "adjusted_mean")) == pytest.approx(
        ridge_solution(pairs, 2), rel=1e-3
    )
