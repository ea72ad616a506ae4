"""Daily counts of active enrollments, which the daily flow report does not include."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.functions import ColumnLike
from caderneta.functions.amounts import net_change
from caderneta.functions.cells import parse_date_lenient
from caderneta.operators.aggregates import aggregate_by, drop_null_keys
from caderneta.operators.filters import filter_parseable
from caderneta.operators.timeline import fill_gaps, cumulative_window
from caderneta.sources.feeds import read_table

_COURSE_KEYS = ["branch_code", "curso"]
COURSE_DAY_KEYS = [*_COURSE_KEYS, "day"]


def count_daily_events(
    enrollments: DataFrame, enrolled_on: ColumnLike, withdrawn_on: ColumnLike
) -> DataFrame:
    """Count enrollments and withdrawals per branch, course and day with events. Also supports streaming input."""
    event_dates = F.posexplode(F.array(enrolled_on, withdrawn_on)).alias("event", "day")
    events = drop_null_keys(enrollments, ["matricula"]).select(
        *_COURSE_KEYS, event_dates
    )
    is_enrollment = F.col("event") == 0
    return aggregate_by(
        events,
        COURSE_DAY_KEYS,
        {
            "enrolled": F.count_if(is_enrollment),
            "withdrawn": F.count_if(~is_enrollment),
        },
    )


def daily_headcount(enrollments: DataFrame) -> DataFrame:
    """Count active enrollments per branch and course for every day from its first event to its last.

    A withdrawal dated before its enrollment is clamped to the enrollment date, so the headcount is never negative.
    """
    parsed = filter_parseable(
        enrollments, start=parse_date_lenient("data_matricula")
    ).withColumn("end", parse_date_lenient("data_baixa"))
    start, end = F.col("start"), F.col("end")
    events = count_daily_events(
        parsed, start, F.when(end < start, start).otherwise(end)
    )
    dense = fill_gaps(events.withColumn("day", F.unix_date("day")), _COURSE_KEYS, "day")
    headcount = F.sum(net_change("enrolled", "withdrawn")).over(
        cumulative_window(_COURSE_KEYS, "day")
    )
    return dense.withColumn("headcount", headcount).withColumn(
        "day", F.date_from_unix_date("day")
    )


def daily_headcount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of active enrollments per day, branch and course."""
    return daily_headcount(read_table(spark, data_dir, "enrollments"))
