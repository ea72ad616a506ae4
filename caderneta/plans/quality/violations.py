"""Values that would fail a strict refresh, listed so that they can be corrected in the source system."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.functions.cells import is_bad_date, is_bad_number
from caderneta.functions.lessons import parse_start_hour
from caderneta.operators.aggregates import union_by_name
from caderneta.plans.selections import exclude_interest
from caderneta.session import resolve_output_dir
from caderneta.sources.feeds import read_feeds
from caderneta.sources.stored import write_dataset

STRICT_COLUMN_RULES = {
    "payment_ledger": {"data_pagamento": "bad_date", "valor": "bad_number"},
    "debts": {"valor_divida": "bad_number"},
    "receivables": {"saldo": "bad_number", "parcela": "bad_number"},
    "attendance": {"horario_aula": "bad_hour"},
}
# Interest lines are never published, so their amounts are never parsed.
_INTEREST_EXEMPT = ("debts", "receivables")
_VIOLATION_CHECKS = {
    "bad_date": is_bad_date,
    "bad_number": is_bad_number,
    "bad_hour": lambda column: parse_start_hour(column).isNull(),
}
_CHECK_RESULT_SCHEMA = (
    "struct<column_name: string, cell: string, violation: string, offends: boolean>"
)


def strict_rule_violations(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per invalid value in the raw feeds, which are keyed by name. Each feed is scanned once."""
    return union_by_name(*(_find_violations(name, df) for name, df in feeds.items()))


def _find_violations(feed: str, df: DataFrame) -> DataFrame:
    def build_check(column: str, violation: str) -> Column:
        return F.struct(
            F.lit(column),
            F.col(column),
            F.lit(violation),
            _VIOLATION_CHECKS[violation](column),
        ).cast(_CHECK_RESULT_SCHEMA)

    checks = F.array(
        *(build_check(*rule) for rule in STRICT_COLUMN_RULES.get(feed, {}).items())
    ).cast(f"array<{_CHECK_RESULT_SCHEMA}>")
    filtered = exclude_interest(df) if feed in _INTEREST_EXEMPT else df
    violations = filtered.select("row_id", "branch_code", F.inline(checks)).filter(
        "offends"
    )
    return violations.select(
        F.lit(feed).alias("feed"),
        "row_id",
        "column_name",
        "branch_code",
        "cell",
        "violation",
    )


def strict_rule_violations_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a dataset of the values that would fail a strict refresh."""
    violations = strict_rule_violations(
        read_feeds(spark, data_dir, *STRICT_COLUMN_RULES)
    )
    return write_dataset(
        violations, resolve_output_dir(spark, out_dir), "strict_rule_violations"
    ).read()
