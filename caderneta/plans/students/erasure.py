"""Erase former students' PII from stored copies of the feeds, preserving every row and amount."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta import rules
from caderneta.errors import IncompleteErasureError
from caderneta.functions.cells import parse_date_lenient
from caderneta.operators.aggregates import aggregate_by, union_by_name
from caderneta.operators.membership import flag_members
from caderneta.schemas import FEED_COLUMNS, PAYMENT_KEYS, STUDENT_KEYS
from caderneta.session import resolve_output_dir, run_concurrently
from caderneta.sources.feeds import read_feeds
from caderneta.sources.files import Folder
from caderneta.sources.stored import StoredTable, write_dataset

ERASED_STUDENTS = "erased_students"
PII_COLUMNS = ("nome", "documento", "email", "telefone", "endereco", "bairro", "cep")


def find_former_students(feeds: Mapping[str, DataFrame], before: date) -> DataFrame:
    """Return students with `last_activity` earlier than `before` and no debts, receivables or enabled enrollments."""
    activity_date = F.greatest(
        parse_date_lenient("data_matricula"), parse_date_lenient("data_baixa")
    ).alias("day")
    is_enabled = (
        F.col("estado").rlike(f"(?i){rules.ENABLED_STATUS_PATTERN}").alias("stays")
    )
    activity = union_by_name(
        feeds["enrollments"].select(*STUDENT_KEYS, activity_date, is_enabled),
        feeds["payment_detail"].select(
            *STUDENT_KEYS, parse_date_lenient("data").alias("day")
        ),
        feeds["attendance"].select(
            *STUDENT_KEYS, parse_date_lenient("data_aula").alias("day")
        ),
        *(
            feeds[feed].select(*STUDENT_KEYS, F.lit(True).alias("stays"))
            for feed in ("debts", "receivables")
        ),
    )
    students = aggregate_by(
        activity,
        STUDENT_KEYS,
        {"last_activity": F.max("day"), "ties": F.count_if("stays")},
    )
    return students.filter(
        (F.col("last_activity") < before) & (F.col("ties") == 0)
    ).drop("ties")


def erase_former_students(
    feeds: Mapping[str, DataFrame], root: str, before: date
) -> dict[str, StoredTable]:
    """Write the four feeds that reference former students, adding an `erased` flag and nulling PII in flagged rows.

    A ledger row is erased if it has detail rows and all of them are erased. Earlier versions of these tables written
    by this process are deleted. The library never deletes another run's output, so if such a version still contains
    erased PII, `IncompleteErasureError` is raised with its path after the new tables are committed.
    """
    spark = feeds["enrollments"].sparkSession
    former_students = write_dataset(
        find_former_students(feeds, before), root, ERASED_STUDENTS
    ).read()

    def write_redacted(
        feed: str, to_erase: DataFrame, join_keys: list[str]
    ) -> StoredTable:
        flagged = flag_members(feeds[feed], to_erase, join_keys, "erased")
        redacted_columns = {
            column: F.when(~F.col("erased"), F.col(column))
            for column in _get_pii_columns(feed)
        }
        table = write_dataset(flagged.withColumns(redacted_columns), root, feed)
        table.remove_superseded()
        return table

    student_feeds = ("enrollments", "attendance", "payment_detail")
    tables = dict(
        zip(
            student_feeds,
            run_concurrently(
                spark,
                (
                    partial(write_redacted, feed, former_students, STUDENT_KEYS)
                    for feed in student_feeds
                ),
            ),
        )
    )
    payments = aggregate_by(
        tables["payment_detail"].read(),
        PAYMENT_KEYS,
        {"all_erased": F.bool_and("erased")},
    )
    tables["payment_ledger"] = write_redacted(
        "payment_ledger", payments.filter("all_erased"), PAYMENT_KEYS
    )

    if pii_paths := [
        path
        for table in tables.values()
        for path in table.unused_folders()
        if _may_contain_erased_pii(table, path)
    ]:
        raise IncompleteErasureError(
            f"Earlier runs left personal details of erased students; remove {pii_paths}"
        )
    return tables


def _get_pii_columns(feed: str) -> list[str]:
    return [column for column in PII_COLUMNS if column in FEED_COLUMNS[feed]]


def _may_contain_erased_pii(table: StoredTable, path: str) -> bool:
    """Return whether an old directory may contain PII no longer in the table. Always true for an incomplete write."""
    if Folder(table.spark, path).exists("_temporary"):
        return True
    pii_columns = _get_pii_columns(table.name)
    old_rows = (
        table.spark.read.schema(table.schema)
        .parquet(path)
        .dropna("all", subset=pii_columns)
    )
    return (
        not old_rows.select("row_id", *pii_columns)
        .subtract(table.read().select("row_id", *pii_columns))
        .isEmpty()
    )


def former_student_erasure_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    before: date = date(2024, 7, 1),
) -> DataFrame:
    """Write the feeds with former students' PII erased, and return each row's keys, `erased` flag and PII columns."""
    tables = erase_former_students(
        read_feeds(spark, data_dir, *FEED_COLUMNS),
        resolve_output_dir(spark, out_dir),
        before,
    )
    rows = union_by_name(
        *(
            table.read().withColumn("feed", F.lit(feed))
            for feed, table in tables.items()
        )
    )
    return rows.select("feed", "row_id", *STUDENT_KEYS, "erased", *PII_COLUMNS)
