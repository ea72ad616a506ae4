"""Student retention: monthly cohorts, survival curves by course, and last activity before withdrawal."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caderneta import rules
from caderneta.functions.amounts import decimal_sum, safe_divide
from caderneta.functions.cells import parse_date_lenient, parse_number
from caderneta.functions.dates import to_epoch_month, month_start
from caderneta.operators.aggregates import distinct_rows, aggregate_by, drop_null_keys
from caderneta.operators.columns import (
    cast_decimals_to_double,
    with_columns_no_pushdown,
)
from caderneta.operators.filters import filter_parseable
from caderneta.operators.joins import salted_lookup_join
from caderneta.operators.timeline import as_of_join, fill_gaps, cumulative_window
from caderneta.plans.selections import (
    attended,
    confirmed,
    filter_dated_attendance,
    first_row_per_enrollment,
)
from caderneta.schemas import STUDENT_KEYS
from caderneta.sources.feeds import read_table, read_tables


def cohort_retention(
    enrollments: DataFrame, closing_date: date = rules.CLOSING_DATE
) -> DataFrame:
    """Compute month-end retention for each branch's monthly cohorts, through the closing month."""
    cohort_keys = ["branch_code", "cohort"]
    months_observed = to_epoch_month(F.lit(closing_date)) - to_epoch_month("cohort")
    months_to_withdrawal = to_epoch_month("data_baixa") - to_epoch_month("cohort")
    has_withdrawn = months_to_withdrawal <= months_observed
    members = _filter_enrolled_as_of(enrollments, closing_date).withColumn(
        "cohort", month_start("data_matricula")
    )
    monthly_counts = aggregate_by(
        members.withColumn(
            "months_since",
            F.when(
                has_withdrawn & (months_to_withdrawal > 0), months_to_withdrawal
            ).otherwise(0),
        ),
        [*cohort_keys, "months_since"],
        {"members": F.count("*"), "leavers": F.count_if(has_withdrawn)},
    )
    cohort_size = F.sum("members").over(Window.partitionBy(*cohort_keys))
    retained = cohort_size - F.sum("leavers").over(
        cumulative_window(cohort_keys, "months_since")
    )
    return (
        fill_gaps(
            monthly_counts,
            cohort_keys,
            "months_since",
            first=F.lit(0),
            last=months_observed,
        )
        .select(
            *cohort_keys,
            "months_since",
            cohort_size.alias("cohort_size"),
            retained.alias("retained")
        )
        .withColumn("retention", safe_divide("retained", "cohort_size"))
    )


def withdrawal_survival(
    enrollments: DataFrame, closing_date: date = rules.CLOSING_DATE
) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate per course at each duration with at least one withdrawal.

    Enrollments still active on the closing date are right-censored: they count as at risk only up to that date.
    """
    start = F.col("data_matricula")
    end = F.col("data_baixa")
    observed = _filter_enrolled_as_of(enrollments, closing_date, "curso").filter(
        end.isNull() | (end >= start)
    )
    durations = aggregate_by(
        observed.withColumn(
            "days", F.datediff(F.least(end, F.lit(closing_date)), start)
        ),
        ["curso", "days"],
        {"ending": F.count("*"), "withdrawals": F.count_if(end <= closing_date)},
    )
    risk_table = durations.withColumn(
        "at_risk", F.sum("ending").over(cumulative_window(["curso"], F.desc("days")))
    )
    survival = (
        F.product(1 - safe_divide("withdrawals", "at_risk"))
        .over(cumulative_window(["curso"], "days"))
        .alias("survival")
    )
    return risk_table.filter(F.col("withdrawals") > 0).select(
        "curso", "days", "at_risk", "withdrawals", survival
    )


def withdrawal_last_activity(
    enrollments: DataFrame, attendance: DataFrame, payment_detail: DataFrame
) -> DataFrame:
    """Return the student's last attended lesson and last confirmed payment as of each withdrawal date."""
    withdrawals = filter_parseable(
        drop_null_keys(enrollments, STUDENT_KEYS),
        data_baixa=parse_date_lenient("data_baixa"),
    ).select("row_id", *STUDENT_KEYS, "data_baixa")
    withdrawn_students = distinct_rows(withdrawals, STUDENT_KEYS)
    attended_lessons = salted_lookup_join(
        attendance.filter(attended()), withdrawn_students, STUDENT_KEYS, "semi"
    )
    attended_dates = distinct_rows(
        filter_dated_attendance(attended_lessons), [*STUDENT_KEYS, "data_aula"]
    )
    payment_lines = salted_lookup_join(
        confirmed(payment_detail), withdrawn_students, STUDENT_KEYS, "semi"
    )
    daily_payments = aggregate_by(
        filter_parseable(payment_lines, last_payment=parse_date_lenient("data")),
        [*STUDENT_KEYS, "last_payment"],
        {"last_amount": decimal_sum(parse_number("valor"))},
    )
    series = {
        "last_presence": attended_dates.withColumnRenamed("data_aula", "last_presence"),
        "last_payment": daily_payments,
    }
    report = as_of_join(withdrawals, series, STUDENT_KEYS, "data_baixa")
    days_since_attendance = F.datediff("data_baixa", "last_presence").alias(
        "silent_days"
    )
    return cast_decimals_to_double(
        report.select(
            *withdrawals.columns,
            "last_presence",
            days_since_attendance,
            "last_payment",
            "last_amount"
        )
    )


def _filter_enrolled_as_of(
    enrollments: DataFrame, closing_date: date, *extra_columns: str
) -> DataFrame:
    date_columns = {
        name: parse_date_lenient(name) for name in ("data_matricula", "data_baixa")
    }
    parsed = with_columns_no_pushdown(
        first_row_per_enrollment(enrollments, *date_columns, *extra_columns),
        **date_columns
    )
    return parsed.filter(F.col("data_matricula") <= closing_date)


def cohort_retention_job(
    spark: SparkSession, data_dir: str, closing_date: date = rules.CLOSING_DATE
) -> DataFrame:
    """Compute the share of each monthly cohort still enrolled at each subsequent month end."""
    return cohort_retention(read_table(spark, data_dir, "enrollments"), closing_date)


def withdrawal_survival_job(
    spark: SparkSession, data_dir: str, closing_date: date = rules.CLOSING_DATE
) -> DataFrame:
    """Compute each course's survival curve over days from enrollment to withdrawal."""
    return withdrawal_survival(read_table(spark, data_dir, "enrollments"), closing_date)


def withdrawal_last_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the student's most recent attendance and payment as of each withdrawal."""
    return withdrawal_last_activity(
        *read_tables(spark, data_dir, "enrollments", "attendance", "payment_detail")
    )
