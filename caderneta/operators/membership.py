"""Flag rows of a wide table by membership in a large key set, shuffling keys instead of full rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.operators.aggregates import distinct_rows, union_by_name
from caderneta.operators.bounded import BROADCAST_ROWS
from caderneta.operators.joins import lookup_join, salted_lookup_join
from caderneta.session import materialize

MAX_BLOOM_FILTER_WORDS = 1 << 20

_KEYS_PER_WORD = 3
_BITS_PER_KEY = 4


def flag_members(
    rows: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    name: str,
    max_words: int = MAX_BLOOM_FILTER_WORDS,
    max_strays: int = BROADCAST_ROWS,
) -> DataFrame:
    """Add a boolean column `name` that is true exactly when the row's key is in `members`.

    Keys in `members` must be unique and non-null. A Bloom filter of at most `max_words` longs matches all members
    plus a few false positives. An anti join on the keys alone finds the false positives, which are broadcast to
    correct the flag without shuffling `rows`. If there are more than `max_strays` false positive keys, the rows
    that passed the filter are joined to `members` instead.
    """
    members = materialize(members.select(*keys))
    flagged_df = _apply_bloom_filter(
        rows, members, keys, name, min(members.count() // _KEYS_PER_WORD + 1, max_words)
    )
    candidates = flagged_df.filter(F.col(name))
    false_positives = materialize(
        distinct_rows(candidates, keys).join(members, list(keys), "anti")
    )
    if false_positives.count() <= max_strays:
        checked_df = lookup_join(
            flagged_df,
            F.broadcast(false_positives.withColumn("_stray", F.lit(True))),
            keys,
        )
        return checked_df.withColumn(name, F.col(name) & F.col("_stray").isNull()).drop(
            "_stray"
        )
    joined_df = salted_lookup_join(
        candidates.drop(name), members.withColumn(name, F.lit(True)), keys
    )
    return union_by_name(
        flagged_df.filter(~F.col(name)), joined_df.fillna({name: False})
    )


def _apply_bloom_filter(
    rows: DataFrame, members: DataFrame, keys: Sequence[str], name: str, word_count: int
) -> DataFrame:
    """Add a boolean column `name` that is true if all of the key's bits are set in its Bloom filter word."""
    # Cast before hashing: the hash depends on the data type, which may be narrower in `rows`.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(members.schema[key].dataType) for key in keys)
    )
    offsets = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), offset)
            for offset in offsets
        ),
    )
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % word_count

    bloom_filter = materialize(
        members.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_set"))
    )
    joined_df = rows.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    return joined_df.select(
        *rows.columns, F.bitwise_not("_set").bitwiseAND(mask).eqNullSafe(0).alias(name)
    )
