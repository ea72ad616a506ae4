"""Daily revenue forecast per branch: the recent average multiplied by a day-of-month seasonal factor.

Tuition is due on a few fixed days, so the day of the month explains most of the variation. Small branches have
too few payments to estimate that seasonality, so it is smoothed towards the chain-wide pattern.
"""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.functions.amounts import decimal_sum, zero_if_null, safe_divide
from caderneta.operators.aggregates import aggregate_by
from caderneta.plans.selections import takings
from caderneta.session import materialize
from caderneta.sources.feeds import read_table

LEVEL_DAYS = 90

# Payment count at which a branch's own seasonality has the same weight as the chain-wide prior.
_PRIOR_WEIGHT_PAYMENTS = 5_000


def forecast_revenue(
    ledger: DataFrame, train_until: date = date(2025, 3, 31), days_ahead: int = 61
) -> DataFrame:
    """Return `forecast` and `actual` revenue for each day after `train_until`, for branches with recent revenue.

    Seasonality is estimated from the full payment history up to and including that date.
    """
    end_date = train_until + timedelta(days=days_ahead)
    payments = (
        takings(ledger)
        .withColumnRenamed("data_pagamento", "day")
        .filter(F.col("day") <= end_date)
    )
    daily = materialize(
        aggregate_by(
            payments,
            ["branch_code", "day"],
            {"actual": decimal_sum("valor"), "payments": F.count("*")},
        )
    )
    history = daily.filter(F.col("day") <= train_until).withColumn(
        "day_of_month", F.dayofmonth("day")
    )

    is_recent = F.datediff(F.lit(train_until), "day") < LEVEL_DAYS
    level = F.sum(F.when(is_recent, F.col("actual"))).cast("double") / LEVEL_DAYS
    branch_stats = aggregate_by(
        history, ["branch_code"], {"level": level, "own_total": F.sum("payments")}
    )
    branch_counts = aggregate_by(
        history, ["branch_code", "day_of_month"], {"own": F.sum("payments")}
    )
    chain_total = history.agg(F.sum("payments")).scalar()
    chain_counts = aggregate_by(history, ["day_of_month"], {"chain": F.sum("payments")})

    forecast_dates = F.explode(
        F.sequence(F.lit(train_until + timedelta(days=1)), F.lit(end_date))
    )
    branch_days = (
        branch_stats.filter(F.col("level").isNotNull())
        .withColumn("day", forecast_dates)
        .withColumn("day_of_month", F.dayofmonth("day"))
        .join(branch_counts, ["branch_code", "day_of_month"], "left")
        .join(chain_counts, "day_of_month", "left")
        .join(daily, ["branch_code", "day"], "left")
    )
    # Seasonality uses payment counts rather than amounts, so a single mistyped amount cannot distort it.
    prior_count = _PRIOR_WEIGHT_PAYMENTS * safe_divide(
        zero_if_null("chain"), chain_total
    )
    share = (zero_if_null("own") + prior_count) / (
        F.col("own_total") + _PRIOR_WEIGHT_PAYMENTS
    )
    forecast = (
        F.greatest(F.col("level"), F.lit(0.0)) * share / _day_of_month_frequency()
    )
    actual = zero_if_null("actual").cast("double")
    return branch_days.select(
        "branch_code", "day", actual.alias("actual"), forecast.alias("forecast")
    )


def _day_of_month_frequency() -> Column:
    """Return the relative frequency of the row's `day_of_month` over a four-year leap cycle (lower for days 29-31)."""
    day_counts = Counter(
        (date(2001, 1, 1) + timedelta(days=offset)).day for offset in range(4 * 365 + 1)
    )
    return F.element_at(
        F.lit([day_counts[day] / day_counts.total() for day in range(1, 32)]),
        F.col("day_of_month"),
    )


def revenue_forecast_job(
    spark: SparkSession,
    data_dir: str,
    train_until: date = date(2025, 3, 31),
    days_ahead: int = 61,
) -> DataFrame:
    """Forecast each branch's daily revenue (two months ahead by default), with actuals where available."""
    return forecast_revenue(
        read_table(spark, data_dir, "payment_ledger"), train_until, days_ahead
    )
