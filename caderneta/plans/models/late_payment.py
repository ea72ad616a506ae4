"""Late payment risk model for installments, based on the payer's history at the time a reminder would be sent."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta import rules
from caderneta.functions.amounts import zero_if_null
from caderneta.functions.cells import is_non_empty, parse_date_lenient
from caderneta.functions.dates import subtract_days
from caderneta.functions.text import normalize_document_number
from caderneta.operators.aggregates import aggregate_by, union_by_name
from caderneta.operators.columns import alias_columns, with_columns_no_pushdown
from caderneta.operators.filters import filter_parseable
from caderneta.operators.joins import salted_lookup_join
from caderneta.operators.timeline import cumulative_window
from caderneta.plans.models.logistic import (
    fit_logistic,
    predict_probability,
    smoothed_rate,
)
from caderneta.plans.selections import confirmed
from caderneta.session import materialize
from caderneta.sources.feeds import read_table

_PAYER_KEYS = ["branch_code", "payer"]
_PAYER_DAY_KEYS = [*_PAYER_KEYS, "known_until"]


def build_late_payment_dataset(ledger: DataFrame) -> DataFrame:
    """Return confirmed payments with the `late` label and point-in-time features from the payer's other payments.

    Payers are identified by document number, falling back to name. Their history includes only payments
    recorded more than `REMINDER_DAYS` before the due date.
    """
    payment_date = F.col("data_pagamento")
    date_columns = {
        name: parse_date_lenient(name) for name in ("data_pagamento", "data_vencimento")
    }
    payments = with_columns_no_pushdown(
        filter_parseable(confirmed(ledger), **date_columns),
        payer=F.coalesce(
            normalize_document_number("documento"),
            F.when(is_non_empty("nome"), F.col("nome")),
        ),
        late=F.datediff(payment_date, "data_vencimento") > rules.GRACE_DAYS,
        known_until=subtract_days("data_vencimento", rules.REMINDER_DAYS + 1),
    )
    payments = materialize(
        payments.select("row_id", *_PAYER_KEYS, *date_columns, "late", "known_until")
    )

    increments = {"payments": F.lit(1), "late_payments": F.col("late").cast("int")}
    payment_events = payments.select(
        *_PAYER_KEYS, payment_date.alias("known_until"), *alias_columns(increments)
    )
    cutoff_dates = payments.select(*_PAYER_DAY_KEYS, F.lit(True).alias("asked"))
    sums = {name: F.sum(name) for name in increments}
    daily = aggregate_by(
        union_by_name(payment_events, cutoff_dates),
        _PAYER_DAY_KEYS,
        {**sums, "asked": F.bool_or("asked")},
    )
    history = daily.withColumns(
        {
            name: total.over(cumulative_window(_PAYER_KEYS, "known_until"))
            for name, total in sums.items()
        }
    )
    with_history = salted_lookup_join(
        payments, history.filter("asked"), _PAYER_DAY_KEYS
    )
    # A payment made on or before its cutoff date appears in its own history; subtract it to avoid label leakage.
    in_own_history = F.col("payer").isNotNull() & (payment_date <= F.col("known_until"))
    own_counts = {
        name: F.when(in_own_history, increment).otherwise(0)
        for name, increment in increments.items()
    }
    adjusted = with_history.withColumns(
        {name: zero_if_null(name) - own_counts[name] for name in increments}
    )
    return adjusted.withColumns(_build_features()).select(
        "row_id", "branch_code", *date_columns, "late", *_build_features()
    )


def predict_late_payment_risk(
    ledger: DataFrame, train_before: date = date(2025, 1, 1)
) -> DataFrame:
    """Train on payments both due and made before `train_before`; predict `late_risk` for those due on or after it."""
    dataset = materialize(build_late_payment_dataset(ledger))
    due_date = F.col("data_vencimento")
    weights = fit_logistic(
        dataset.filter(F.greatest(due_date, "data_pagamento") < train_before),
        list(_build_features()),
        "late",
    )
    return dataset.filter(due_date >= train_before).select(
        "row_id",
        "branch_code",
        due_date,
        "late",
        predict_probability(weights).alias("late_risk"),
    )


def _build_features() -> dict[str, Column]:
    late_rate = smoothed_rate("late_payments", "payments", prior=0.25)
    return {
        "late_odds": F.log(late_rate / (1 - late_rate)),
        "little_known": 1 / (1 + F.col("payments")),
    }


def late_payment_model_job(
    spark: SparkSession, data_dir: str, train_before: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict which installments are likely to be paid more than five days late, to help target reminders."""
    return predict_late_payment_risk(
        read_table(spark, data_dir, "payment_ledger"), train_before
    )
