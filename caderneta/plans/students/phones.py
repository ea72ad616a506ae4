"""Extract each student's valid phone numbers from the four feeds that contain them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.functions.text import extract_digits
from caderneta.operators.aggregates import aggregate_by, union_by_name
from caderneta.operators.joins import lookup_join
from caderneta.operators.running import with_running_aggregates
from caderneta.schemas import STUDENT_KEYS
from caderneta.session import materialize
from caderneta.sources.feeds import read_tables

# A field may list several phone numbers. Each has an area code and eight or nine digits; all zeros is a placeholder.
_SEPARATORS = "[/,;]"
_PHONE_PATTERN = r"\A(?!0+\z)[0-9]{10,11}\z"


def student_phone_list(
    enrollments: DataFrame,
    attendance: DataFrame,
    debts: DataFrame,
    receivables: DataFrame,
) -> DataFrame:
    """Return one row per student and phone number, ranking numbers found in the most feeds first.

    A number with a high `shared_by` count is probably a branch's own number or a fake one.
    """
    sources = [
        (enrollments, "telefone"),
        (attendance, "telefone"),
        (debts, "telefones"),
        (receivables, "telefones"),
    ]
    raw_phones = union_by_name(
        *(
            feed.select(
                *STUDENT_KEYS,
                F.col(column).alias("cell"),
                F.lit(1 << index).alias("feed_bits")
            )
            for index, (feed, column) in enumerate(sources)
        )
    )
    # A student's phone field repeats on every attendance record, so deduplicate before splitting it.
    deduplicated = aggregate_by(
        raw_phones, [*STUDENT_KEYS, "cell"], {"feed_bits": F.bit_or("feed_bits")}
    )
    exploded = deduplicated.withColumn("piece", F.explode(F.split("cell", _SEPARATORS)))
    valid_phones = exploded.withColumn("phone", extract_digits("piece")).filter(
        F.col("phone").rlike(_PHONE_PATTERN)
    )
    phones = materialize(
        aggregate_by(
            valid_phones,
            [*STUDENT_KEYS, "phone"],
            {"feeds": F.bit_count(F.bit_or("feed_bits"))},
        )
    )

    ranked = with_running_aggregates(
        phones.withColumn("most_feeds_first", -F.col("feeds")),
        STUDENT_KEYS,
        ["most_feeds_first", "phone"],
        sums={"preference": F.lit(1)},
    )
    student_counts = aggregate_by(phones, ["phone"], {"shared_by": F.count("*")})
    return lookup_join(ranked, student_counts, ["phone"]).select(
        *phones.columns, F.col("preference").cast("int"), "shared_by"
    )


def student_phone_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each student's phone numbers for debt collection and absence follow-up calls."""
    return student_phone_list(
        *read_tables(
            spark, data_dir, "enrollments", "attendance", "debts", "receivables"
        )
    )
