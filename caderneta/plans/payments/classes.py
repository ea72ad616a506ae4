"""Class revenue and tuition plan audits, based on payments attributed to classes through their enrollment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caderneta import rules
from caderneta.functions.amounts import decimal_sum, safe_divide
from caderneta.functions.cells import is_non_empty, parse_number
from caderneta.operators.aggregates import aggregate_by, drop_null_keys, union_by_name
from caderneta.operators.columns import cast_decimals_to_double
from caderneta.operators.filters import filter_equals, filter_parseable
from caderneta.operators.joins import salted_lookup_join
from caderneta.plans.selections import (
    confirmed,
    filter_dated_attendance,
    first_row_per_enrollment,
)
from caderneta.schemas import ENROLLMENT_KEYS, STUDENT_KEYS
from caderneta.sources.feeds import read_tables

_CLASS_KEYS = ["branch_code", "turma"]
_TUITION_PLAN_KEYS = [*STUDENT_KEYS, "turma"]


def class_yield(
    payment_detail: DataFrame, enrollments: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Compute each class's confirmed revenue, payers, lesson days and students with attendance records but no payment.

    Each payment line counts once, towards its enrollment's class. Unmatched lines go to a null class per branch.
    """
    payment_lines = _with_class(
        filter_parseable(confirmed(payment_detail), amount=parse_number("valor")),
        enrollments,
    )
    class_attendance = filter_dated_attendance(
        attendance.filter(is_non_empty("nome_turma"))
    ).withColumnRenamed("nome_turma", "turma")
    # Explode each attendance record into a student row and a date row, so one groupBy deduplicates both for counting.
    student_struct = F.struct(
        "codigo_aluno", F.lit(None).cast("date").alias("data_aula")
    )
    date_struct = F.struct(
        F.lit(None).cast("string").alias("codigo_aluno"), "data_aula"
    )
    facts = union_by_name(
        payment_lines.select(*_TUITION_PLAN_KEYS, "amount"),
        class_attendance.select(
            *_CLASS_KEYS, F.inline(F.array(student_struct, date_struct))
        ),
    )

    student_code = F.col("codigo_aluno")
    has_paid = F.col("amount").isNotNull()
    grouped_facts = facts.groupBy(*_TUITION_PLAN_KEYS, "data_aula").agg(
        F.sum("amount").alias("amount")
    )
    class_metrics = grouped_facts.groupBy(*_CLASS_KEYS).agg(
        decimal_sum("amount").alias("revenue"),
        F.count(F.when(has_paid, student_code)).alias("payers"),
        F.count("data_aula").alias("lesson_days"),
        F.count(F.when(~has_paid, student_code)).alias("unpaid_students"),
    )
    return cast_decimals_to_double(
        class_metrics.withColumn(
            "revenue_per_day", safe_divide("revenue", "lesson_days")
        )
    )


def tuition_plan_audit(
    payment_detail: DataFrame,
    debts: DataFrame,
    receivables: DataFrame,
    enrollments: DataFrame,
) -> DataFrame:
    """Return each numbered tuition installment per student and class, with a `finding` on how it was paid or billed."""

    def filter_installments(df: DataFrame) -> DataFrame:
        number = parse_number("parcela")
        installment_number = F.when(
            (number > 0) & (number == F.floor(number)), number.cast("long")
        )
        return filter_parseable(
            drop_null_keys(filter_equals(df, "conceito", rules.TUITION), STUDENT_KEYS),
            parcela=installment_number,
        )

    installment_keys = [*_TUITION_PLAN_KEYS, "parcela"]
    payment_lines = _with_class(
        filter_installments(confirmed(payment_detail)), enrollments
    )
    facts = union_by_name(
        payment_lines.select(
            *installment_keys, F.array("codigo_cobranca").alias("code")
        ),
        filter_installments(debts).select(
            *installment_keys, F.lit(True).alias("overdue")
        ),
        filter_installments(receivables).select(
            *installment_keys, F.lit(False).alias("overdue")
        ),
    )
    open_status = F.when(F.bool_or("overdue"), "overdue").when(
        F.count("overdue") > 0, "expected"
    )
    aggregations = {"payments": F.count_distinct("code"), "open_as": open_status}
    installments = aggregate_by(
        facts.filter(is_non_empty("turma")), installment_keys, aggregations
    )

    previous_number = F.lag("parcela", default=0).over(
        Window.partitionBy(*_TUITION_PLAN_KEYS).orderBy("parcela")
    )
    payment_count = F.col("payments")
    finding = (
        F.when((payment_count > 0) & F.col("open_as").isNotNull(), "paid_and_open")
        .when(payment_count > 1, "paid_twice")
        .when(F.col("skipped_before") > 0, "after_gap")
        .otherwise("ok")
    )
    return installments.withColumn(
        "skipped_before", F.col("parcela") - previous_number - 1
    ).withColumn("finding", finding)


def _with_class(payment_lines: DataFrame, enrollments: DataFrame) -> DataFrame:
    class_lookup = (
        first_row_per_enrollment(enrollments, "turma")
        .filter(is_non_empty("turma"))
        .drop("row_id")
    )
    return salted_lookup_join(payment_lines, class_lookup, ENROLLMENT_KEYS)


def class_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's revenue per lesson day and the number of its students who never paid for it."""
    return class_yield(
        *read_tables(spark, data_dir, "payment_detail", "enrollments", "attendance")
    )


def tuition_plan_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag tuition installments that were skipped, paid twice, or paid but still billed."""
    return tuition_plan_audit(
        *read_tables(
            spark, data_dir, "payment_detail", "debts", "receivables", "enrollments"
        )
    )
