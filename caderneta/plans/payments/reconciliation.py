"""Mismatches between the ledger and the detail feed, and their impact on the payments report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.functions.amounts import decimal_sum, zero_if_null
from caderneta.functions.cells import is_non_empty, parse_number
from caderneta.functions.text import normalize_document_number
from caderneta.operators.aggregates import (
    distinct_rows,
    aggregate_by,
    drop_null_keys,
    union_by_name,
)
from caderneta.operators.columns import cast_decimals_to_double
from caderneta.operators.joins import enrich_left, lookup_join, salted_lookup_join
from caderneta.plans.selections import confirmed
from caderneta.schemas import PAYMENT_KEYS, STUDENT_KEYS
from caderneta.session import materialize
from caderneta.sources.feeds import read_tables

_COMPARED_COLUMNS = ("nome", "forma_pagamento", "estado")


def payment_reconciliation(ledger: DataFrame, detail: DataFrame) -> DataFrame:
    """Return each feed's row count and total amount per payment code, with a reconciliation status."""
    combined = union_by_name(
        ledger.withColumn("in_ledger", F.lit(True)),
        detail.withColumn("in_ledger", F.lit(False)),
    )
    in_ledger = F.col("in_ledger")
    totals = aggregate_by(
        combined.withColumn("amount", parse_number("valor")),
        PAYMENT_KEYS,
        {
            "ledger_rows": F.count_if(in_ledger),
            "detail_rows": F.count_if(~in_ledger),
            "ledger_amount": decimal_sum("amount", in_ledger),
            "detail_amount": decimal_sum("amount", ~in_ledger),
        },
    )
    difference = F.col("ledger_amount") - F.col("detail_amount")
    status = (
        F.when(F.col("detail_rows") == 0, "ledger_only")
        .when(F.col("ledger_rows") == 0, "detail_only")
        .when(difference == 0, "equal")
        .otherwise("differs")
    )
    return cast_decimals_to_double(
        totals.withColumns({"difference": difference, "verdict": status})
    )


def payment_feed_disagreements(ledger: DataFrame, detail: DataFrame) -> DataFrame:
    """Return ledger rows that differ from their first detail line or whose lines reference multiple students."""
    first_line = F.min(F.struct(F.col("row_id").alias("line_id"), *_COMPARED_COLUMNS))
    detail_summary = aggregate_by(
        detail,
        PAYMENT_KEYS,
        {"first": first_line, "students": F.count_distinct("codigo_aluno")},
    )
    joined = enrich_left(
        drop_null_keys(ledger, PAYMENT_KEYS).select(
            "row_id", *PAYMENT_KEYS, *_COMPARED_COLUMNS
        ),
        detail_summary.select(*PAYMENT_KEYS, "first.*", "students"),
        PAYMENT_KEYS,
        suffixes=("_adm", "_rel"),
    )
    column_pairs = [(f"{column}_adm", f"{column}_rel") for column in _COMPARED_COLUMNS]
    mismatch_count = sum(
        (~F.col(left).eqNullSafe(F.col(right))).cast("int")
        for left, right in column_pairs
    )
    mismatches = joined.filter(
        F.col("students").isNotNull() & ((mismatch_count > 0) | (F.col("students") > 1))
    )
    suffixed_columns = [name for pair in column_pairs for name in pair]
    return mismatches.select(
        "row_id",
        *PAYMENT_KEYS,
        *suffixed_columns,
        mismatch_count.alias("differing_fields"),
        "students",
    )


def orphan_payment_attribution(
    ledger: DataFrame, detail: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Match each confirmed payment that has no detail line to candidate students in the same branch.

    Matching uses the payer's document number and falls back to the name only if no document matches.
    """
    match_keys = {
        "document": normalize_document_number("documento"),
        "name": F.when(is_non_empty("nome"), F.col("nome")),
    }
    students = distinct_rows(
        drop_null_keys(union_by_name(detail, attendance), STUDENT_KEYS),
        [*STUDENT_KEYS, "documento", "nome"],
    )
    students = materialize(
        students.withColumns(match_keys).select(*STUDENT_KEYS, *match_keys)
    )

    detail_keys = distinct_rows(detail, PAYMENT_KEYS)
    orphans = salted_lookup_join(
        confirmed(ledger), detail_keys, PAYMENT_KEYS, "anti", nulls_match=True
    ).withColumns(match_keys)
    for match_key in match_keys:
        match_summary = F.struct(
            F.lit(match_key).alias("matched_by"),
            F.count_distinct("codigo_aluno").alias("candidates"),
            F.min("codigo_aluno").alias("student"),
        )
        join_keys = ["branch_code", match_key]
        orphans = lookup_join(
            orphans,
            aggregate_by(students, join_keys, {f"by_{match_key}": match_summary}),
            join_keys,
        )

    best_match = F.coalesce(*(f"by_{match_key}" for match_key in match_keys))
    return orphans.select(
        "row_id",
        *PAYMENT_KEYS,
        parse_number("valor").cast("double").alias("valor"),
        F.coalesce(best_match["matched_by"], F.lit("none")).alias("matched_by"),
        zero_if_null(best_match["candidates"]).alias("candidates"),
        F.when(best_match["candidates"] == 1, best_match["student"]).alias(
            "codigo_aluno"
        ),
    )


def payment_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payment codes missing from either feed and payments whose lines do not sum to the ledger amount."""
    return payment_reconciliation(
        *read_tables(spark, data_dir, "payment_ledger", "payment_detail")
    )


def payment_feed_mismatches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose first detail line, which the payments report uses, is unreliable."""
    return payment_feed_disagreements(
        *read_tables(spark, data_dir, "payment_ledger", "payment_detail")
    )


def orphan_payment_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the likely student for each confirmed payment that is unattributed in the overview."""
    return orphan_payment_attribution(
        *read_tables(spark, data_dir, "payment_ledger", "payment_detail", "attendance")
    )
