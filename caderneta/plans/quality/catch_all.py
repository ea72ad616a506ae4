"""Detection of catch-all accounts: student codes that a branch uses for many people, such as walk-in visitors."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.operators.aggregates import aggregate_by, union_by_name
from caderneta.operators.joins import with_scalar_column
from caderneta.schemas import STUDENT_KEYS
from caderneta.sources.feeds import read_feeds


def catch_all_accounts(
    feeds: Mapping[str, DataFrame], min_percent: float = 1
) -> DataFrame:
    """Return accounts with at least `min_percent` of their feed's rows, ignoring rows with a null student code.

    Counts are exact: partial aggregation reduces each hot key to one row per task before the shuffle.
    """

    def find_heavy_hitters(feed: str, df: DataFrame) -> DataFrame:
        account_counts = aggregate_by(
            df, STUDENT_KEYS, {"estimated_rows": F.count("*")}
        )
        with_total = with_scalar_column(
            account_counts, "feed_rows", df.agg(F.count("codigo_aluno"))
        )
        heavy_hitters = with_total.filter(
            F.col("estimated_rows") * 100 >= F.col("feed_rows") * min_percent
        )
        return heavy_hitters.select(F.lit(feed).alias("feed"), "*")

    return union_by_name(*(find_heavy_hitters(feed, df) for feed, df in feeds.items()))


def catch_all_accounts_job(
    spark: SparkSession, data_dir: str, min_percent: float = 1.0
) -> DataFrame:
    """Find student codes whose share of attendance records or payment lines distorts per-student metrics."""
    return catch_all_accounts(
        read_feeds(spark, data_dir, "attendance", "payment_detail"), min_percent
    )
