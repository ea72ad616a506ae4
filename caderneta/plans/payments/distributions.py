"""Distributions of payment delays and payment amounts."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.functions.amounts import safe_divide
from caderneta.functions.cells import parse_date_lenient
from caderneta.operators.aggregates import value_counts
from caderneta.operators.filters import filter_parseable
from caderneta.operators.quantiles import MEDIAN, quantile, rank_histogram
from caderneta.plans.selections import confirmed, takings
from caderneta.session import materialize
from caderneta.sources.feeds import read_table

_AMOUNT_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def payment_punctuality(ledger: DataFrame) -> DataFrame:
    """Summarize days past due for confirmed payments per branch and payment method, with exact percentiles."""
    keys = ["branch_code", "forma_pagamento"]
    delay = F.col("delay")
    row_count = F.col("rows")
    days_late = F.datediff(
        parse_date_lenient("data_pagamento"), parse_date_lenient("data_vencimento")
    )
    histogram = materialize(
        value_counts(
            filter_parseable(confirmed(ledger), delay=days_late), keys, "delay", "rows"
        )
    )
    late_count = F.when(delay > 0, row_count).otherwise(0)
    return (
        rank_histogram(histogram, keys, "delay", "rows")
        .groupBy(*keys)
        .agg(
            F.sum(row_count).alias("payments"),
            safe_divide(F.sum(row_count - late_count), F.sum(row_count)).alias(
                "on_time_share"
            ),
            safe_divide(F.sum(delay * late_count), F.sum(late_count)).alias(
                "mean_late_days"
            ),
            quantile("delay", MEDIAN).alias("median_delay"),
            quantile("delay", Fraction(9, 10)).alias("p90_delay"),
        )
    )


def approx_payment_quantiles(ledger: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate quantiles of confirmed amounts per branch and year, and per year across all branches (null branch).

    Each estimate is an observed amount, with a relative rank error of at most about `1 / accuracy`.
    """
    payments = takings(ledger).select(
        "branch_code",
        F.year("data_pagamento").alias("pay_year"),
        F.col("valor").cast("double").alias("amount"),
    )
    keys = ["branch_code", "pay_year"]
    estimates = F.percentile_approx(
        "amount", list(_AMOUNT_QUANTILES.values()), accuracy
    )
    return payments.groupingSets([keys, ["pay_year"]], *keys).agg(
        F.count("*").alias("payments"),
        *(estimates[index].alias(name) for index, name in enumerate(_AMOUNT_QUANTILES))
    )


def payment_punctuality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment delay statistics per branch and payment method."""
    return payment_punctuality(read_table(spark, data_dir, "payment_ledger"))


def approx_payment_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly quantiles of confirmed payment amounts, per branch and across all branches."""
    return approx_payment_quantiles(read_table(spark, data_dir, "payment_ledger"))
