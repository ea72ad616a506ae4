"""Holdout evaluation metrics, computed in pandas from a job's output and the raw tables."""

import numpy as np
import pandas as pd


def parse_dates(values: pd.Series) -> pd.Series:
    is_well_formed = values.str.fullmatch("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", na=False)
    return pd.to_datetime(
        values.where(is_well_formed), format="%d/%m/%Y", errors="coerce"
    )


def load_confirmed_payments(data_dir: str) -> pd.DataFrame:
    ledger = pd.read_parquet(f"{data_dir}/payment_ledger.parquet")
    has_valid_amount = ledger.valor.str.fullmatch(
        r"-?[0-9]{1,15}(\.[0-9]{1,6})?", na=False
    )
    payments = ledger[(ledger.estado == "confirmado") & has_valid_amount]
    return payments.assign(
        day=parse_dates(payments.data_pagamento), amount=payments.valor.astype(float)
    ).dropna(subset="day")


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def load_kitchen_attendance(data_dir: str) -> pd.DataFrame:
    """Return an attendance flag (`came`) for each student and kitchen lesson with an attendance record."""
    attendance = pd.read_parquet(f"{data_dir}/attendance.parquet")
    is_kitchen = attendance.sala_aula.str.contains("Cozinha", na=False)
    attendance = attendance[
        is_kitchen & attendance.presente.isin(["Presente", "Ausente", "Justificado"])
    ]
    attendance = attendance.assign(
        day=parse_dates(attendance.data_aula), came=attendance.presente == "Presente"
    )
    return (
        attendance.groupby(["branch_code", "nome_turma", "day", "codigo_aluno"])
        .came.any()
        .reset_index()
    )


def turnout_error_ratio(lessons: pd.DataFrame, data_dir: str) -> float:
    """Return the absolute error relative to a baseline that applies the historical turnout rate to every lesson."""
    baseline_rate = (
        load_kitchen_attendance(data_dir).query("day < '2025-01-01'").came.mean()
    )
    return (lessons.expected - lessons.came).abs().sum() / (
        lessons.on_roll * baseline_rate - lessons.came
    ).abs().sum()


def forecast_error_ratio(daily: pd.DataFrame, data_dir: str) -> float:
    """Return the squared error relative to a baseline that predicts each branch's previous-quarter daily mean."""
    payments = load_confirmed_payments(data_dir)
    means = (
        payments[payments.day.between("2025-01-01", "2025-03-31")]
        .groupby("branch_code")
        .amount.sum()
        / 90
    )
    return ((daily.forecast - daily.actual) ** 2).sum() / (
        (daily.branch_code.map(means) - daily.actual) ** 2
    ).sum()


def segment_quality(students: pd.DataFrame) -> tuple[float, float]:
    """Return the within-segment fraction of variance and the fraction of students assigned to the nearest centroid."""
    features = np.log1p(students[["paid", "overdue"]].clip(lower=0)).assign(
        presence_rate=students.presence_rate
    )
    features = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = features.groupby(students.segment).mean()
    distances = ((features.to_numpy()[:, None, :] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_distances = distances[
        np.arange(len(features)), centroids.index.get_indexer(students.segment)
    ]
    return (
        assigned_distances.sum() / (features.to_numpy() ** 2).sum(),
        (assigned_distances == distances.min(axis=1)).mean(),
    )


def suggestion_hit_rates(
    suggestions: pd.DataFrame, data_dir: str
) -> tuple[float, float]:
    """Return the hit rates of the suggestions and a top-3 popularity baseline, among students who took a new course."""
    student_key = ["branch_code", "codigo_aluno"]
    enrollments = pd.read_parquet(f"{data_dir}/enrollments.parquet")
    enrollments = enrollments.dropna(subset=["codigo_aluno", "curso"]).query(
        "curso != ''"
    )
    dates = parse_dates(enrollments.data_matricula)
    history = enrollments[dates < "2024-07-01"].drop_duplicates([*student_key, "curso"])
    holdout = enrollments[dates >= "2024-07-01"]
    popular_courses = list(
        history.groupby("curso")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    past_courses, holdout_courses, suggested = (
        df.groupby(student_key).curso.agg(set) for df in (history, holdout, suggestions)
    )
    hits = []
    for key, courses in past_courses.items():
        candidates = [course for course in popular_courses if course not in courses]
        new_courses = holdout_courses.get(key, set()).intersection(candidates)
        if new_courses:
            hits.append(
                (
                    bool(new_courses & suggested[key]),
                    bool(new_courses.intersection(candidates[:3])),
                )
            )
    return tuple(np.mean(hits, axis=0))
