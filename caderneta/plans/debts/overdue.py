"""Overdue debt by age, debtor and due month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caderneta import rules
from caderneta.functions.amounts import decimal_sum, safe_divide
from caderneta.functions.cells import parse_date_lenient, parse_number
from caderneta.functions.dates import to_epoch_month, month_start
from caderneta.operators.aggregates import aggregate_by, union_by_name
from caderneta.operators.columns import cast_decimals_to_double
from caderneta.operators.filters import filter_parseable
from caderneta.plans.selections import confirmed, exclude_interest
from caderneta.schemas import STUDENT_KEYS
from caderneta.sources.feeds import read_table, read_tables

# Maps each bucket label to its inclusive upper bound in days past due.
AGING_BUCKETS = {"not_due": 0, "1-30": 30, "31-60": 60, "61-90": 90, "91-180": 180}


def debt_aging(debts: DataFrame, closing_date: date = rules.CLOSING_DATE) -> DataFrame:
    """Aggregate installments, debtors, amount and interest by branch, course and aging bucket as of the closing date."""
    age = F.col("age")
    with_age = exclude_interest(debts).withColumn(
        "age", F.datediff(F.lit(closing_date), parse_date_lenient("data_vencimento"))
    )
    bucket = F.when(age.isNull(), "undated")
    for label, max_age in AGING_BUCKETS.items():
        bucket = bucket.when(age <= max_age, label)
    report = with_age.groupBy(
        "branch_code", "curso", bucket.otherwise("over_180").alias("band")
    ).agg(
        F.count("*").alias("installments"),
        F.count_distinct("codigo_aluno").alias("students"),
        decimal_sum(parse_number("valor_divida")).alias("amount"),
        decimal_sum(parse_number("juro")).alias("interest"),
    )
    return cast_decimals_to_double(report)


def top_debtors(debts: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each branch's largest debtors, with their latest contact details and share of the branch's debt.

    Spark limits each task's debtors to the top `top_n` before the final ranking, so no task ranks a whole branch.
    """
    measures = {
        "owed": decimal_sum(parse_number("valor_divida")),
        "oldest_due": F.min(parse_date_lenient("data_vencimento")),
        "contact": F.max_by(F.struct("nome", "telefones"), "row_id"),
    }
    debtors = aggregate_by(exclude_interest(debts), STUDENT_KEYS, measures).filter(
        F.col("owed") > 0
    )
    branch_totals = debtors.groupBy("branch_code").agg(
        F.sum("owed").alias("branch_owed")
    )
    rank = F.row_number().over(
        Window.partitionBy("branch_code").orderBy(F.desc("owed"), "codigo_aluno")
    )
    top_ranked = (
        debtors.withColumn("place", rank)
        .filter(F.col("place") <= top_n)
        .join(branch_totals, "branch_code")
    )
    share = safe_divide("owed", "branch_owed").alias("branch_share")
    return cast_decimals_to_double(
        top_ranked.select(
            "branch_code",
            "place",
            "codigo_aluno",
            "contact.*",
            "owed",
            share,
            "oldest_due",
        )
    )


def delinquency_by_due_month(ledger: DataFrame, debts: DataFrame) -> DataFrame:
    """Compute the unpaid share of the amount due per branch and due month, both monthly and over a rolling 12 months."""
    amounts_due = union_by_name(
        confirmed(ledger).select(
            "branch_code", "data_vencimento", "valor", F.lit(True).alias("paid")
        ),
        exclude_interest(debts).select(
            "branch_code",
            "data_vencimento",
            F.col("valor_divida").alias("valor"),
            F.lit(False).alias("paid"),
        ),
    )
    monthly = aggregate_by(
        filter_parseable(
            amounts_due,
            due_month=month_start(parse_date_lenient("data_vencimento")),
            valor=parse_number("valor"),
        ),
        ["branch_code", "due_month"],
        {
            "collected": decimal_sum("valor", F.col("paid")),
            "overdue": decimal_sum("valor", ~F.col("paid")),
        },
    )
    total_due = F.col("collected") + F.col("overdue")
    rolling_window = (
        Window.partitionBy("branch_code")
        .orderBy(to_epoch_month("due_month"))
        .rangeBetween(-11, 0)
    )
    rates = {
        "delinquency": safe_divide("overdue", total_due),
        "delinquency_12m": safe_divide(
            F.sum("overdue").over(rolling_window), F.sum(total_due).over(rolling_window)
        ),
    }
    return cast_decimals_to_double(monthly.withColumns(rates))


def debt_aging_job(
    spark: SparkSession, data_dir: str, closing_date: date = rules.CLOSING_DATE
) -> DataFrame:
    """Report overdue debt by branch, course and aging bucket."""
    return debt_aging(read_table(spark, data_dir, "debts"), closing_date)


def top_debtors_job(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """The largest debtors of each branch, with contact details."""
    return top_debtors(read_table(spark, data_dir, "debts"), top_n)


def delinquency_by_due_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delinquency rates by branch and due month."""
    return delinquency_by_due_month(
        *read_tables(spark, data_dir, "payment_ledger", "debts")
    )
