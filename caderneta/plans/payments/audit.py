"""Payment audit checks: suspected duplicates, amount outliers and audit sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta import rules
from caderneta.functions.amounts import floor_divide
from caderneta.functions.cells import parse_number
from caderneta.functions.text import normalize_document_number
from caderneta.operators.aggregates import aggregate_by, drop_null_keys, value_counts
from caderneta.operators.columns import cast_decimals_to_double
from caderneta.operators.filters import filter_equals, filter_parseable
from caderneta.operators.joins import lookup_join, salted_lookup_join
from caderneta.operators.quantiles import MEDIAN, quantile, rank_histogram
from caderneta.operators.running import with_running_aggregates, with_previous_row
from caderneta.plans.selections import confirmed, first_row_per_payment, takings
from caderneta.schemas import PAYMENT_KEYS
from caderneta.session import materialize
from caderneta.sources.feeds import read_table

_COURSE_KEYS = ["branch_code", "curso"]


def duplicate_payments(ledger: DataFrame, max_days_apart: int = 3) -> DataFrame:
    """Find confirmed payments made shortly after another with the same payer and amount but a different code."""
    payments = takings(
        first_row_per_payment(ledger, "estado", "data_pagamento", "valor", "documento")
    )
    valid_payments = filter_parseable(
        payments.filter(F.col("valor") > 0),
        payer=normalize_document_number("documento"),
    )
    with_previous = with_previous_row(
        materialize(
            valid_payments.select(
                *PAYMENT_KEYS, "payer", "valor", "data_pagamento", "row_id"
            )
        ),
        ["branch_code", "payer", "valor"],
        ["data_pagamento", "row_id"],
        ["codigo_cobranca"],
    )
    days_apart = F.datediff("data_pagamento", "previous.data_pagamento")
    previous_code = F.col("previous.codigo_cobranca").alias("previous_code")
    suspected_duplicates = with_previous.filter(days_apart <= max_days_apart)
    return cast_decimals_to_double(
        suspected_duplicates.select(
            *PAYMENT_KEYS,
            previous_code,
            "payer",
            "valor",
            "data_pagamento",
            days_apart.alias("days_apart"),
        )
    )


def payment_amount_outliers(
    payment_detail: DataFrame, min_lines: int = 10, mad_threshold: int = 5
) -> DataFrame:
    """Find tuition lines whose amount is far from the median for their branch and course.

    `spread` is the median absolute deviation (MAD), which is robust to outliers. It is often 0 because
    most students pay the list price, so a line must also deviate by more than half the median.
    """
    tuition = drop_null_keys(
        filter_equals(payment_detail, "conceito", rules.TUITION), _COURSE_KEYS
    )
    lines = filter_parseable(tuition, valor=parse_number("valor")).select(
        "row_id", *_COURSE_KEYS, "codigo_cobranca", "valor"
    )
    deviation = F.abs(F.col("valor") - F.col("median"))

    amount_counts = materialize(value_counts(lines, _COURSE_KEYS, "valor", "lines"))
    medians = aggregate_by(
        rank_histogram(amount_counts, _COURSE_KEYS, "valor", "lines"),
        _COURSE_KEYS,
        {"median": quantile("valor", MEDIAN), "enough": F.sum("lines") >= min_lines},
    )
    group_keys = [*_COURSE_KEYS, "median"]
    with_deviation = lookup_join(
        amount_counts, medians.filter("enough"), _COURSE_KEYS, "inner"
    ).withColumn("deviation", deviation)
    deviation_counts = materialize(
        with_deviation.groupBy(*group_keys, "deviation").agg(
            F.sum("lines").alias("lines")
        )
    )
    ranked = rank_histogram(deviation_counts, _COURSE_KEYS, "deviation", "lines")
    course_stats = aggregate_by(
        ranked, group_keys, {"spread": quantile("deviation", MEDIAN)}
    )

    is_outlier = (deviation > mad_threshold * F.col("spread")) & (
        2 * deviation > F.abs("median")
    )
    return cast_decimals_to_double(
        salted_lookup_join(lines, course_stats, _COURSE_KEYS, "inner").filter(
            is_outlier
        )
    )


def payment_audit_sample(
    ledger: DataFrame, start: int = 5_000, interval: int = 10_000
) -> DataFrame:
    """Select a monetary-unit sample: the payments at which a branch's running total crosses a sampling point.

    Sampling points fall at `start` and every `interval` after it, so larger payments are more likely to be
    selected and the sample is reproducible.
    """

    def count_sampling_points(total: Column) -> Column:
        return F.when(
            total >= start, floor_divide(total - start, interval) + 1
        ).otherwise(0)

    valid_payments = filter_parseable(
        confirmed(ledger), valor=parse_number("valor")
    ).filter(F.col("valor") > 0)
    payments = valid_payments.select("row_id", *PAYMENT_KEYS, "valor")
    with_totals = with_running_aggregates(
        payments, ["branch_code"], ["row_id"], sums={"running_total": F.col("valor")}
    )
    hits = count_sampling_points(F.col("running_total")) - count_sampling_points(
        F.col("running_total") - F.col("valor")
    )
    return cast_decimals_to_double(
        with_totals.withColumn("hits", hits).filter(F.col("hits") > 0)
    )


def duplicate_payments_job(
    spark: SparkSession, data_dir: str, max_days_apart: int = 3
) -> DataFrame:
    """Find confirmed payments that were probably entered twice."""
    return duplicate_payments(
        read_table(spark, data_dir, "payment_ledger"), max_days_apart
    )


def payment_amount_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tuition amounts that are outliers for their course, such as those with a misplaced decimal point."""
    return payment_amount_outliers(read_table(spark, data_dir, "payment_detail"))


def payment_audit_sample_job(
    spark: SparkSession, data_dir: str, start: int = 5_000, interval: int = 10_000
) -> DataFrame:
    """Select a reproducible sample of each branch's confirmed payments to check against receipts."""
    return payment_audit_sample(
        read_table(spark, data_dir, "payment_ledger"), start, interval
    )
