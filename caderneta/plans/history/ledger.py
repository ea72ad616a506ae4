"""A stored ledger maintained by upserting nightly refetches, which avoids reloading its full history.

It holds one row per payment. `fetched_at` and `row_id` identify the row's version, and `action` records whether
it is unchanged since the initial load (`kept`), has been updated (`updated`), or was added later (`inserted`).
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.functions.cells import parse_date_lenient, parse_number
from caderneta.operators.aggregates import drop_null_keys
from caderneta.operators.bounded import collect_distinct_values
from caderneta.operators.ordering import dedup_keep_last
from caderneta.plans.selections import first_row_per_payment
from caderneta.schemas import FEED_COLUMNS, PAYMENT_KEYS
from caderneta.session import resolve_output_dir, run_concurrently
from caderneta.sources.feeds import read_tables
from caderneta.sources.keyed import KeyedTable

STORED_LEDGER = "ledger"
MISSING_CODE_QUARANTINE = "quarantine/ledger_rows_without_code"

VERSION_COLUMNS = ["fetched_at", "row_id"]
_VALUE_COLUMNS = [
    name for name in FEED_COLUMNS["payment_ledger"] if name not in PAYMENT_KEYS
]
_COLUMNS = [*PAYMENT_KEYS, *VERSION_COLUMNS, *_VALUE_COLUMNS]


class StoredLedger:
    """The ledger table under `root`, with a quarantine table for rows that lack a payment code and cannot be merged."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.payments = KeyedTable(spark, root, STORED_LEDGER, PAYMENT_KEYS)
        self.quarantine = KeyedTable(
            spark, root, MISSING_CODE_QUARANTINE, VERSION_COLUMNS
        )

    def start(self, ledger: DataFrame) -> None:
        """Run the initial load from a full fetch, keeping the first row of each payment."""
        null_timestamp = F.lit(None).cast("timestamp_ntz")
        deduplicated = first_row_per_payment(ledger, *_VALUE_COLUMNS).withColumn(
            "fetched_at", null_timestamp
        )
        self._set_aside(ledger.withColumn("fetched_at", null_timestamp))
        self.payments.replace(
            deduplicated.select(*_COLUMNS, F.lit("kept").alias("action"))
        )

    def merge(self, refetches: DataFrame) -> None:
        """Upsert the refetched rows that are newer than the stored version of their payment.

        Only those rows are written, so the merge is idempotent and batches may arrive in any order.
        """
        changes = get_newer_versions(
            refetches,
            self.payments.read().select(*PAYMENT_KEYS, *VERSION_COLUMNS, "action"),
        )
        action = F.when(F.col("stored.action") != "inserted", "updated").otherwise(
            "inserted"
        )
        upserts = changes.select(*_COLUMNS, action.alias("action"))
        run_concurrently(
            self._spark,
            [lambda: self.payments.upsert(upserts), lambda: self._set_aside(refetches)],
        )

    def _set_aside(self, df: DataFrame) -> None:
        self.quarantine.upsert(
            df.filter(F.col("codigo_cobranca").isNull()).select(*_COLUMNS).distinct()
        )


def get_newer_versions(refetches: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each payment's latest refetch if it is newer than the stored row, which is attached as the `stored` struct."""
    latest = dedup_keep_last(
        drop_null_keys(refetches, PAYMENT_KEYS), PAYMENT_KEYS, VERSION_COLUMNS
    )
    # Semi-joining the stored side first lets Spark broadcast a small batch's keys instead of shuffling the ledger.
    matched = stored.join(latest.select(*PAYMENT_KEYS), PAYMENT_KEYS, "semi")
    joined = latest.join(
        matched.select(*PAYMENT_KEYS, F.struct("*").alias("stored")),
        PAYMENT_KEYS,
        "left",
    )
    return joined.filter(
        F.struct(*VERSION_COLUMNS)
        > F.struct(*(f"stored.{name}" for name in VERSION_COLUMNS))
    )


def split_nightly_batches(refetches: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split the refetches into at most `batches` batches of consecutive fetch dates, oldest first."""
    fetch_date = F.col("fetched_at").cast("date")
    fetch_dates = [
        row.night
        for row in collect_distinct_values(
            refetches.select(fetch_date.alias("night")), "night"
        )
    ]
    for batch_index in range(batches):
        batch_dates = fetch_dates[
            len(fetch_dates)
            * batch_index
            // batches : len(fetch_dates)
            * (batch_index + 1)
            // batches
        ]
        if batch_dates:
            yield refetches.filter(fetch_date.between(batch_dates[0], batch_dates[-1]))


def ledger_upsert_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Initialize the stored ledger if it does not exist, upsert the refetches into it, and return it."""
    ledger, refetches = read_tables(
        spark, data_dir, "payment_ledger", "ledger_refetches"
    )
    stored_ledger = StoredLedger(spark, resolve_output_dir(spark, out_dir))
    if not stored_ledger.payments.exists:
        stored_ledger.start(ledger)
    for batch in split_nightly_batches(refetches, batches):
        stored_ledger.merge(batch)
    return stored_ledger.payments.read().select(
        *PAYMENT_KEYS,
        "nome",
        "forma_pagamento",
        "estado",
        parse_date_lenient("data_pagamento").alias("data_pagamento"),
        parse_number("valor").cast("double").alias("valor"),
        "fetched_at",
        "action",
    )
