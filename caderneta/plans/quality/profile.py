"""Column profiling for every feed, exposing missing values and dates that lenient parsing silently sets to null."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.functions.cells import parse_date_lenient
from caderneta.operators.aggregates import union_by_name
from caderneta.schemas import FEED_COLUMNS, is_date_column
from caderneta.sources.feeds import read_feeds


def feed_quality_profile(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return one profile row per feed, branch and source column. Each feed is aggregated before it is unpivoted."""
    return union_by_name(*(_profile_feed(name, df) for name, df in feeds.items()))


def _profile_feed(feed: str, df: DataFrame) -> DataFrame:
    columns = FEED_COLUMNS[feed]
    parsed = df.withColumns(
        {
            f"{cell}_read": parse_date_lenient(cell)
            for cell in columns
            if is_date_column(cell)
        }
    )
    profiles = parsed.groupBy("branch_code").agg(
        F.array(*map(_profile_column, columns)).alias("columns")
    )
    return profiles.select(
        F.lit(feed).alias("feed"), "branch_code", F.inline_outer("columns")
    )


def _profile_column(cell: str) -> Column:
    date_stats_sql = "NULL AS bad_dates, NULL AS min_date, NULL AS max_date"
    if is_date_column(cell):
        parsed = f"{cell}_read"
        date_stats_sql = f"count_if({cell} <> '') - count({parsed}) AS bad_dates, min({parsed}) AS min_date, max({parsed}) AS max_date"
    return F.expr(f"""struct(
            '{cell}' AS column_name,
            count(*) AS row_count,
            count(*) - count({cell}) AS null_cells,
            count_if({cell} = '') AS empty_cells,
            max(length({cell})) AS max_length,
            {date_stats_sql}
        )""")


def feed_quality_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, empty strings, lengths and unparseable dates in every column of the six feeds, per branch."""
    return feed_quality_profile(read_feeds(spark, data_dir, *FEED_COLUMNS))
