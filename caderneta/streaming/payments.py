"""Streaming jobs that match ledger rows to detail lines and update daily takings as payments are corrected."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caderneta import rules
from caderneta.functions.amounts import decimal_sum
from caderneta.functions.cells import parse_date_lenient, parse_number
from caderneta.operators.aggregates import aggregate_by, drop_null_keys, union_by_name
from caderneta.operators.bounded import collect_distinct_values
from caderneta.operators.filters import filter_parseable
from caderneta.operators.joins import lookup_join
from caderneta.operators.skew import MAX_SPLIT_POINTS, bounded_sample
from caderneta.plans.history.ledger import VERSION_COLUMNS
from caderneta.schemas import PAYMENT_KEYS
from caderneta.session import (
    ROCKSDB_STATE_SETTINGS,
    default_settings,
    materialize,
    resolve_output_dir,
)
from caderneta.sources.files import Folder
from caderneta.sources.keyed import KeyedTable
from caderneta.sources.stored import StoredTable
from caderneta.streaming.runner import (
    checkpoint_dir,
    read_available_rows,
    read_stream,
    start_stream,
)

PAYMENT_MATCHES = "payment_matches"
DAILY_TAKINGS = "daily_takings"
PAYMENT_VERSIONS = "taken_payments"

_MATCH_KEYS = ["ledger_row_id", "detail_row_id"]
_MATCH_VALUE_COLUMNS = [
    *PAYMENT_KEYS,
    "registered_on",
    "paid_on",
    "codigo_aluno",
    "line_amount",
]
_BRANCH_DAY_KEYS = ["branch_code", "pay_date"]
_CALENDAR_MONTHS = 12 * 9999

_MATCHED_FEEDS = ("payment_ledger", "payment_detail")
_HOT_KEYS_FILE = "crowded_codes.json"
_ROWS_PER_SAMPLE, _SAMPLES_IF_CROWDED = 32, 16
# Join state is never evicted. Row count tracking is disabled: it only feeds a metric and costs a read per write.
# Each shuffle partition has four state stores, so stop each one from preallocating megabytes of disk.
_JOIN_STATE_CONF = {
    **ROCKSDB_STATE_SETTINGS,
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def payment_matches_table(spark: SparkSession, root: str) -> KeyedTable:
    """Open the table of ledger-to-detail matches. Unmatched ledger rows have a null `detail_row_id`."""
    return KeyedTable(spark, root, PAYMENT_MATCHES, _MATCH_KEYS)


def start_payment_matching(
    ledger: DataFrame,
    detail: DataFrame,
    root: str,
    every: str | None = None,
    max_days_apart: int = 7,
    salts: int = 3,
    crowded: Sequence[int] | None = None,
) -> StreamingQuery:
    """Match each ledger row to detail lines with the same payment key, dated within `max_days_apart` days of it.

    A stream-stream outer join requires a watermark, which would drop late detail lines, so this uses an inner join.
    Each ledger row is written as unmatched immediately, and that entry is deleted when its first match arrives.
    A batch looks up only its own keys in the join state and reads no rows from the output table. `max_days_apart`,
    `salts` and `crowded` (the hot key hashes) determine the state keys, so they must not change for a given checkpoint.
    """
    valid_ledger = filter_parseable(
        drop_null_keys(ledger, PAYMENT_KEYS),
        registered_on=parse_date_lenient("data_pagamento"),
    )
    payments = valid_ledger.select(
        *PAYMENT_KEYS, F.col("row_id").alias("ledger_row_id"), "registered_on"
    )
    amount = parse_number("valor").cast("double").alias("line_amount")
    valid_detail = filter_parseable(
        drop_null_keys(detail, PAYMENT_KEYS), paid_on=parse_date_lenient("data")
    )
    lines = valid_detail.select(
        *PAYMENT_KEYS,
        F.col("row_id").alias("detail_row_id"),
        "paid_on",
        "codigo_aluno",
        amount,
    )
    pairs = salted_range_join(payments, lines, max_days_apart, salts, crowded)
    entries = union_by_name(payments, pairs).select(*_MATCH_KEYS, *_MATCH_VALUE_COLUMNS)
    payment_matches_table(ledger.sparkSession, root).create_if_missing(entries.schema)

    def apply_batch(batch: DataFrame, _batch_id: int) -> None:
        matches = payment_matches_table(batch.sparkSession, root)
        matches.upsert(
            _build_match_changes(batch), deleted=F.col("registered_on").isNull()
        )

    with default_settings(ledger.sparkSession, _JOIN_STATE_CONF):
        return start_stream(
            entries, root, PAYMENT_MATCHES, apply_batch, every, mode="append"
        )


def crowded_codes(spark: SparkSession, data_dir: str, root: str) -> list[int] | None:
    """Return hashes of the hot payment keys to salt (hundreds of rows or more), up to about `MAX_SPLIT_POINTS`.

    They affect only how work is distributed. They are sampled from the rows available on the first run and saved
    with the checkpoint. Returns None for a checkpoint created without them, which means every key is salted.
    """
    checkpoint = Folder(spark, checkpoint_dir(root, PAYMENT_MATCHES))
    if not checkpoint.exists(_HOT_KEYS_FILE):
        if checkpoint.exists("offsets"):
            return None
        rows = union_by_name(
            *(
                read_available_rows(spark, data_dir, feed).select(
                    "row_id", *PAYMENT_KEYS
                )
                for feed in _MATCHED_FEEDS
            )
        )
        key_hash = F.xxhash64(*PAYMENT_KEYS).alias("code")
        sample = bounded_sample(
            drop_null_keys(rows, PAYMENT_KEYS),
            [key_hash],
            _ROWS_PER_SAMPLE,
            _SAMPLES_IF_CROWDED * MAX_SPLIT_POINTS,
        )
        hot_keys = (
            sample.groupBy("code").count().filter(F.col("count") >= _SAMPLES_IF_CROWDED)
        )
        checkpoint.create_text(
            _HOT_KEYS_FILE,
            json.dumps([row.code for row in collect_distinct_values(hot_keys, "code")]),
        )
    return json.loads(checkpoint.read_text(_HOT_KEYS_FILE))


def salted_range_join(
    payments: DataFrame,
    lines: DataFrame,
    max_days_apart: int,
    salts: int,
    crowded: Sequence[int] | None = None,
) -> DataFrame:
    """Range join on payment key and date bucket, so rows of a hot key are compared only with those close in date.

    Either side may be skewed, so both are salted, spreading each key and bucket across `salts` ** 2 join keys.
    This replicates each row `salts` times, so if `crowded` is given (see `crowded_codes`), only those keys are salted.
    """
    is_salted = (
        F.lit(True)
        if crowded is None
        else F.xxhash64(*PAYMENT_KEYS).isin(list(crowded))
    )
    salt_count = F.when(is_salted, salts).otherwise(1)

    def date_bucket(date_column: str, offset: int = 0) -> Column:
        return F.floor((F.unix_date(date_column) + offset) / (4 * max_days_apart + 1))

    def add_salts(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = df.withColumn(
            f"{side}_salt", F.pmod(F.hash(f"{side}_row_id"), salt_count)
        )
        return salted.withColumn(
            f"{other_side}_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
        )

    candidate_buckets = F.sequence(
        date_bucket("registered_on", -max_days_apart),
        date_bucket("registered_on", max_days_apart),
    )
    left = add_salts(
        payments.withColumn("stretch", F.explode(candidate_buckets)), "ledger", "detail"
    )
    right = add_salts(
        lines.withColumn("stretch", date_bucket("paid_on")), "detail", "ledger"
    )
    pairs = left.join(right, [*PAYMENT_KEYS, "stretch", "ledger_salt", "detail_salt"])
    return pairs.filter(F.abs(F.datediff("registered_on", "paid_on")) <= max_days_apart)


def _build_match_changes(entries: DataFrame) -> DataFrame:
    """Return a batch's matches and unmatched rows, plus a key-only tombstone for each earlier ledger row it matches."""
    detail_row_id = F.col("detail_row_id")
    is_matched = F.col("detail_row_id").isNotNull()
    changes = entries.withColumn(
        "withdraws", F.explode(F.array_distinct(F.array(F.lit(False), is_matched)))
    )
    is_insert = ~F.col("withdraws")
    merged = changes.groupBy(
        "ledger_row_id", F.when(is_insert, detail_row_id).alias("detail_row_id")
    ).agg(
        F.max(F.when(is_insert, F.struct(*_MATCH_VALUE_COLUMNS))).alias("entry"),
        F.bool_or("withdraws").alias("withdraws"),
    )
    return merged.filter(is_insert | F.col("entry").isNull()).select(
        *_MATCH_KEYS, "entry.*"
    )


def daily_takings_table(spark: SparkSession, root: str) -> KeyedTable:
    """Open the daily takings table, keyed by branch and day."""
    return KeyedTable(spark, root, DAILY_TAKINGS, _BRANCH_DAY_KEYS)


def start_daily_takings(
    refetches: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain daily totals of confirmed payments as new versions confirm, void or redate them.

    A running sum cannot retract a version it has counted, so Spark's state store holds each payment's latest
    version and every date it has counted toward. Confirmed payments are partitioned by month, and each batch reads
    only the partitions needed to recompute those dates. Days with no remaining payments are deleted.
    """
    amount = F.col("amount")
    is_confirmed_with_amount = (F.col("estado") == rules.CONFIRMED) & amount.isNotNull()
    pay_date = F.when(
        is_confirmed_with_amount, parse_date_lenient("data_pagamento")
    ).alias("pay_date")
    versions = refetches.withColumn("amount", parse_number("valor")).select(
        *PAYMENT_KEYS, *VERSION_COLUMNS, pay_date, amount
    )
    state_aggregates = {
        "latest": F.max(F.struct(*VERSION_COLUMNS, "pay_date", "amount")),
        "days": F.collect_set("pay_date"),
    }
    StoredTable(refetches.sparkSession, root, PAYMENT_VERSIONS).create_if_missing(
        versions.schema
    )
    daily_takings_table(refetches.sparkSession, root).create_if_missing(
        _aggregate_daily_takings(versions).schema
    )

    def apply_batch(batch: DataFrame, _batch_id: int) -> None:
        updates = materialize(batch)
        payments_table = StoredTable(batch.sparkSession, root, PAYMENT_VERSIONS)
        affected_days = updates.select(
            "branch_code", F.explode("days").alias("pay_date")
        ).distinct()
        month = F.trunc("pay_date", "month").cast("string").alias("month")
        months = [
            row.month
            for row in collect_distinct_values(
                affected_days.select(month), "month", max_rows=_CALENDAR_MONTHS
            )
        ]

        unchanged = payments_table.read(months).join(
            updates.select(*PAYMENT_KEYS), PAYMENT_KEYS, "anti"
        )
        current = union_by_name(
            unchanged,
            drop_null_keys(updates.select(*PAYMENT_KEYS, "latest.*"), ["pay_date"]),
        )
        payments_table.replace_parts(current.hint("rebalance"), month, months)
        totals = _aggregate_daily_takings(
            union_by_name(
                lookup_join(
                    payments_table.read(months), affected_days, _BRANCH_DAY_KEYS, "semi"
                ),
                affected_days,
            )
        )
        daily_takings_table(batch.sparkSession, root).upsert(
            totals, deleted=F.col("payments") == 0
        )

    return start_stream(
        aggregate_by(versions, PAYMENT_KEYS, state_aggregates),
        root,
        DAILY_TAKINGS,
        apply_batch,
        every,
    )


def _aggregate_daily_takings(versions: DataFrame) -> DataFrame:
    measures = {
        "payments": F.count("amount"),
        "amount": decimal_sum("amount").cast("double"),
        "last_fetched_at": F.max("fetched_at"),
    }
    return aggregate_by(versions, _BRANCH_DAY_KEYS, measures)


def stream_payment_matching_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match streamed ledger rows to their detail lines, keeping unmatched ledger rows."""
    root = resolve_output_dir(spark, out_dir)
    feeds = (
        read_stream(spark, data_dir, feed, files_per_batch) for feed in _MATCHED_FEEDS
    )
    start_payment_matching(
        *feeds, root, every, crowded=crowded_codes(spark, data_dir, root)
    ).awaitTermination()
    return payment_matches_table(spark, root).read()


def stream_daily_takings_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute daily takings from the latest refetched version of each payment."""
    root = resolve_output_dir(spark, out_dir)
    refetches = read_stream(spark, data_dir, "ledger_refetches", files_per_batch)
    start_daily_takings(refetches, root, every).awaitTermination()
    return daily_takings_table(spark, root).read()
