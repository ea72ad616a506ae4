"""Revenue by period, course and cashier."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caderneta import rules
from caderneta.functions.amounts import decimal_sum, safe_divide
from caderneta.functions.cells import parse_date_lenient, parse_number
from caderneta.functions.dates import to_epoch_month, month_start
from caderneta.operators.aggregates import aggregate_by
from caderneta.operators.columns import cast_decimals_to_double
from caderneta.operators.filters import filter_parseable
from caderneta.operators.joins import lookup_join
from caderneta.plans.selections import confirmed, takings
from caderneta.session import materialize
from caderneta.sources.feeds import read_table


def revenue_rollup(ledger: DataFrame) -> DataFrame:
    """Roll up confirmed revenue by branch, year, month and payment method, with subtotals at every level.

    `depth` is the number of those dimensions that a row is grouped by. The ledger is pre-aggregated to the
    finest grain so that the rollup does not expand every ledger row.
    """
    dimensions = ["branch_code", "pay_year", "pay_month", "forma_pagamento"]
    pre_aggregated = (
        takings(ledger)
        .withColumns(
            {
                "pay_year": F.year("data_pagamento"),
                "pay_month": F.month("data_pagamento"),
            }
        )
        .groupBy(*dimensions)
        .agg(F.count("*").alias("payments"), F.sum("valor").alias("amount"))
    )
    depth = len(dimensions) - F.bit_count(F.grouping_id())
    totals = pre_aggregated.rollup(*dimensions).agg(
        depth.alias("depth"),
        F.sum("payments").alias("payments"),
        F.sum("amount").alias("amount"),
    )
    mean_amount = safe_divide("amount", "payments").alias("mean_amount")
    return cast_decimals_to_double(
        totals.select("depth", *dimensions, "payments", "amount", mean_amount)
    )


def course_revenue_growth(detail: DataFrame) -> DataFrame:
    """Compute revenue per branch, course and month, with its share of the branch total and year-over-year growth."""
    lines = filter_parseable(
        confirmed(detail),
        month=month_start(parse_date_lenient("data")),
        valor=parse_number("valor"),
    )
    aggregates = {
        "revenue": decimal_sum("valor"),
        "interest": decimal_sum("valor", F.col("conceito") == rules.INTEREST),
    }
    monthly = materialize(
        aggregate_by(lines, ["branch_code", "curso", "month"], aggregates)
    )

    branch_month_keys = ["branch_code", "month"]
    branch_totals = aggregate_by(
        monthly, branch_month_keys, {"branch_revenue": F.sum("revenue")}
    )
    prior_year_window = (
        Window.partitionBy("branch_code", "curso")
        .orderBy(to_epoch_month("month"))
        .rangeBetween(-12, -12)
    )
    with_prior_year = monthly.withColumn(
        "prior_revenue", F.max("revenue").over(prior_year_window)
    )
    report = lookup_join(with_prior_year, branch_totals, branch_month_keys).select(
        *monthly.columns,
        safe_divide("revenue", "branch_revenue").alias("branch_share"),
        "prior_revenue",
        F.when(
            F.col("prior_revenue") > 0, safe_divide("revenue", "prior_revenue")
        ).alias("growth_factor"),
    )
    return cast_decimals_to_double(report)


def cashier_daily_close(detail: DataFrame) -> DataFrame:
    """Count payments and sum amounts by status per cashier and day, splitting confirmed into cash and non-cash."""
    lines = filter_parseable(detail, pay_date=parse_date_lenient("data")).withColumn(
        "valor", parse_number("valor")
    )
    status = F.col("estado")
    is_cash = F.col("forma_pagamento").eqNullSafe(rules.CASH)
    aggregates = {
        "line_count": F.count("*"),
        "payments": F.count_distinct("codigo_cobranca"),
        "cash": decimal_sum("valor", (status == rules.CONFIRMED) & is_cash),
        "non_cash": decimal_sum("valor", (status == rules.CONFIRMED) & ~is_cash),
        "pending": decimal_sum("valor", status == rules.PENDING),
        "voided": decimal_sum("valor", status == rules.VOIDED),
    }
    return cast_decimals_to_double(
        aggregate_by(lines, ["branch_code", "usuario", "pay_date"], aggregates)
    )


def revenue_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up confirmed revenue for dashboards, from branch, month and payment method to the grand total."""
    return revenue_rollup(read_table(spark, data_dir, "payment_ledger"))


def course_revenue_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per course, with its interest portion, branch share and year-over-year growth."""
    return course_revenue_growth(read_table(spark, data_dir, "payment_detail"))


def cashier_daily_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day totals for each cashier."""
    return cashier_daily_close(read_table(spark, data_dir, "payment_detail"))
