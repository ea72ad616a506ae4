"""Row-level listings of the two payment feeds, with more detail than the payments report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta import rules
from caderneta.functions.cells import is_non_empty, parse_date_lenient, parse_number
from caderneta.functions.text import composite_key
from caderneta.operators.columns import try_cast_columns, with_columns_no_pushdown
from caderneta.operators.filters import filter_date_range
from caderneta.operators.running import with_running_aggregates
from caderneta.plans.reports.normalize import with_branch_label
from caderneta.schemas import FEED_COLUMNS
from caderneta.session import resolve_output_dir
from caderneta.sources.exports import publish
from caderneta.sources.feeds import read_table, read_tables
from caderneta.sources.stored import write_dataset

PAYMENT_LINES = "payment_lines"
LEDGER_BY_BRANCH = "ledger_by_branch"

_LINE_TYPES = {"data": "date", "parcela": "double", "valor": "double"}


def payment_lines_typed(detail: DataFrame, branches: DataFrame) -> DataFrame:
    """Cast the date and numeric columns of every payment line and add a payment key that is unique across branches.

    Casts never raise; `lost_cells` counts the non-empty values in each line that could not be parsed.
    """
    non_empty_count = sum(is_non_empty(column).cast("int") for column in _LINE_TYPES)
    typed = try_cast_columns(
        with_branch_label(detail, branches, "unidade").withColumn(
            "filled", non_empty_count
        ),
        _LINE_TYPES,
    )
    parsed_count = sum(F.col(column).isNotNull().cast("int") for column in _LINE_TYPES)
    return typed.select(
        "row_id",
        "unidade",
        composite_key("unidade", "codigo_cobranca").alias("chave_unica"),
        *FEED_COLUMNS["payment_detail"],
        (F.col("filled") - parsed_count).alias("lost_cells"),
    )


def number_ledger_rows(
    ledger: DataFrame,
    start_date: date = rules.PAYMENTS_FROM,
    end_date: date = rules.PAYMENTS_TO,
) -> DataFrame:
    """Filter the ledger to a date range and number each branch's rows by descending payment code.

    Codes are sorted numerically, with non-numeric codes last.
    """
    parsed = with_columns_no_pushdown(
        ledger, data_pagamento=parse_date_lenient("data_pagamento")
    )
    output_columns = [
        "row_id",
        "codigo_cobranca",
        "nome",
        "estado",
        "data_pagamento",
        "valor",
    ]
    filtered = (
        filter_date_range(parsed, "data_pagamento", start_date, end_date)
        .withColumn("valor", parse_number("valor").cast("double"))
        .select(
            "branch_code",
            *output_columns,
            (-parse_number("codigo_cobranca")).alias("code_down"),
        )
        .withColumn("no_code", F.col("code_down").isNull())
    )
    numbered = with_running_aggregates(
        filtered,
        ["branch_code"],
        ["no_code", "code_down", "row_id"],
        sums={"line_no": F.lit(1)},
    )
    return numbered.select("branch_code", "line_no", *output_columns)


def payment_lines_typed_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all typed payment lines, since the payments report keeps only the first line of each payment."""
    lines = payment_lines_typed(
        *read_tables(spark, data_dir, "payment_detail", "branches")
    )
    return write_dataset(
        lines, resolve_output_dir(spark, out_dir), PAYMENT_LINES
    ).read()


def ledger_range_sorted_export_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start_date: date = rules.PAYMENTS_FROM,
    end_date: date = rules.PAYMENTS_TO,
) -> DataFrame:
    """Export the ledger as CSV partitioned by branch, sorted by descending payment code across files in name order."""
    ledger = number_ledger_rows(
        read_table(spark, data_dir, "payment_ledger"), start_date, end_date
    )
    root = resolve_output_dir(spark, out_dir)
    return publish(
        ledger,
        root,
        LEDGER_BY_BRANCH,
        export_order=["line_no"],
        export_by="branch_code",
    ).read()
