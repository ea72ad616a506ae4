"""Context shared by the report jobs in a run: inputs, output directory and options."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from caderneta import rules
from caderneta.functions import ColumnLike
from caderneta.session import resolve_output_dir
from caderneta.sources.exports import publish
from caderneta.sources.feeds import read_feeds
from caderneta.sources.stored import StoredTable, write_dataset

# Published table names, which downstream consumers depend on.
PAYMENTS = "cobranca"
DEBTS = "dividas"
RECEIVABLES = "cobros"
ENROLLMENTS = "det_alunos_curso"
ENROLLMENT_FLOW = "matr_baixas_ativos"
ATTENDANCE = "acad_frequencia"
ATTENDANCE_SUMMARY = "frequencia_sum"
OVERVIEW = "resumo_alunos_turma"

# Quarantine and warning tables for rejected or unparseable data.
INVALID_PAGES = "quarantine/pages"
BAD_LEDGER_ROWS = "quarantine/ledger_rows"
UNPARSEABLE_HOURS = "warnings/unreadable_hours"


@dataclass(frozen=True)
class ReportRun:
    """Inputs and configuration for one run of the report jobs.

    A `strict` run fails on values that a lenient run quarantines or parses as null. If `export` is False, tables
    are stored without a CSV export. Each published table records the `run_id` that produced it. Payments with no
    account are booked to `default_account`. `payment_dates` limits ledger rows and payment lines to an inclusive
    date range, and `sort_payments` sorts the payments export by code in descending order.
    """

    spark: SparkSession
    feeds: Mapping[str, DataFrame]
    branches: DataFrame
    root: str
    strict: bool = False
    export: bool = True
    run_id: str | None = None
    default_account: str = rules.DEFAULT_ACCOUNT
    payment_dates: tuple[date, date] | None = None
    sort_payments: bool = False

    @classmethod
    def over_tables(
        cls,
        spark: SparkSession,
        data_dir: str,
        feeds: Iterable[str],
        out_dir: str | None,
        strict: bool = False,
    ) -> "ReportRun":
        """Create a run that reads the given feeds and the branch list from a directory of raw tables."""
        tables = read_feeds(spark, data_dir, *feeds, "branches")
        branches = tables.pop("branches")
        return cls(spark, tables, branches, resolve_output_dir(spark, out_dir), strict)

    def table(self, name: str) -> StoredTable:
        """Return the named table in the run's output directory."""
        return StoredTable(self.spark, self.root, name)

    def publish(
        self,
        df: DataFrame,
        name: str,
        export_drop: Sequence[str] = (),
        export_order: Sequence[ColumnLike] = (),
        **metadata: Any,
    ) -> DataFrame:
        """Overwrite a table and, if enabled, its export, and return the stored rows."""
        if not self.export:
            return write_dataset(df, self.root, name).read()
        return publish(
            df,
            self.root,
            name,
            export_drop,
            export_order,
            run_id=self.run_id,
            **metadata,
        ).read()
