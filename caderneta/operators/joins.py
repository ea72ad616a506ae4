"""Equi-joins that handle skewed join keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.functions.amounts import zero_if_null
from caderneta.operators.aggregates import union_by_name
from caderneta.operators.columns import fill_zero, rename_columns
from caderneta.operators.skew import get_block_count, find_skewed_groups


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `keys` using null-safe equality; `how` is `left`, `inner`, `semi` or `anti`.

    This also handles hot keys in `df`. Adaptive query execution (AQE) splits a skewed partition only if both sides
    come directly from a shuffle. A plain join reuses an aggregated lookup's partitioning, which prevents that
    optimization. Null-safe keys hash differently, so the lookup gets its own shuffle.
    """
    return _join_on_keys(df, lookup_df, keys, how, nulls_match=True)


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a feed to a lookup table, salting hot keys and replicating only their lookup rows.

    AQE detects skew by compressed size, so it can miss a hot key made up of duplicate rows.
    """
    skewed_groups = find_skewed_groups(df, keys, keys)
    if skewed_groups is None:
        return _join_on_keys(df, lookup_df, keys, how, nulls_match)

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            lookup_join(side, skewed_groups.table, keys)
            .withColumn("_salt", salt)
            .drop("_cuts")
        )

    max_salt = zero_if_null(F.array_size("_cuts"))
    # Unlike a random number, both salt sources are stable across task retries.
    salt_source = F.hash("row_id") if "row_id" in df.columns else F.spark_partition_id()
    left = add_salt(df, F.pmod(salt_source, max_salt + 1))
    right = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), max_salt)))
    return _join_on_keys(left, right, [*keys, "_salt"], how, nulls_match).drop("_salt")


def enrich_left(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    suffixes: tuple[str, str] = ("_adm", "_rel"),
) -> DataFrame:
    """Left join with null-safe keys, adding `suffixes` to non-key columns that appear on both sides."""
    overlapping_columns = [
        name for name in left.columns if name in right.columns and name not in keys
    ]
    left, right = (
        rename_columns(side, {name: name + suffix for name in overlapping_columns})
        for side, suffix in zip((left, right), suffixes, strict=True)
    )
    return salted_lookup_join(
        left, right, keys, nulls_match=any(left.schema[key].nullable for key in keys)
    )


def join_indicator(
    left: DataFrame, right: DataFrame, keys: Sequence[str], name: str = "_merge"
) -> DataFrame:
    """Join with `enrich_left` and append an indicator column containing `both` or `left_only`."""
    joined_df = enrich_left(left, right.withColumn(name, F.lit("both")), keys)
    return joined_df.withColumn(name, F.coalesce(name, F.lit("left_only")))


def join_fill_zero(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join and replace nulls in the right side's non-key columns with 0."""
    return fill_zero(
        left.join(right, list(keys), "left"), _non_key_columns(right, keys)
    )


def join_full_outer(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two summaries, coalescing the join keys and leaving unmatched values null."""
    return left.join(right, list(keys), "full")


def with_scalar_column(df: DataFrame, name: str, scalar_df: DataFrame) -> DataFrame:
    """Add the single value in `scalar_df` to every row using a scalar subquery."""
    return df.withColumn(name, scalar_df.scalar())


def with_salt(df: DataFrame, *columns: str) -> DataFrame:
    """Add the salt column `_slice` by hashing `columns` into a few buckets per shuffle partition.

    Standard salting replicates the other side of a join for every salt. With `collect_salts` and `join_salted`, it
    is replicated only for the salts a key actually uses: one or two for a typical key, all of them for a hot key.
    """
    salt = F.pmod(F.xxhash64(*columns), F.lit(get_block_count(df.sparkSession)))
    # A non-nullable salt adds no inferred null filter to a join, so the shuffle can be shared with other uses of `df`.
    return df.withColumn("_slice", zero_if_null(salt.cast("int")))


def collect_salts(salt_column: str = "_slice") -> Column:
    """Build an aggregate that collects a group's distinct salts. Its size is bounded by `get_block_count`."""
    return F.collect_set(salt_column)


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salts_column: str,
    how: str = "left",
) -> DataFrame:
    """Join to a table salted by `with_salt`. In `left`, `salts_column` holds each key's `collect_salts` result."""
    replicated_df = left.withColumn("_slice", F.explode_outer(salts_column))
    return replicated_df.join(right, [*keys, "_slice"], how).drop(
        "_slice", salts_column
    )


def join_outer_chain(
    dfs: Sequence[DataFrame], keys: Sequence[str], summaries: Sequence[DataFrame] = ()
) -> DataFrame:
    """Full outer join multiple DataFrames on `keys`.

    `summaries` must have unique, non-null keys. They are merged in a single aggregation, which also produces the
    full key set. `dfs` may have duplicate keys, which fan out the result. They are joined with salting because
    Spark cannot split a hot key in a full outer join. Their rows with a null key are kept but never matched.
    """

    def pack_join_key(df: DataFrame, source_index: int) -> DataFrame:
        # Nulls compare as equal inside a struct. The last field stops null keys from matching across inputs.
        has_null_key = reduce(operator.or_, (F.col(key).isNull() for key in keys))
        key = F.struct(
            *keys, F.when(has_null_key, source_index).otherwise(0).alias("_apart")
        )
        return df.select(key.alias("_key"), *_non_key_columns(df, keys))

    measures = [
        name for summary in summaries for name in _non_key_columns(summary, keys)
    ]
    salted_dfs = {
        f"_slices_{i}": pack_join_key(with_salt(df, *df.columns), i)
        for i, df in enumerate(dfs, 1)
    }
    key_salts = [
        df.select("_key.*", F.col("_slice").alias(column))
        for column, df in salted_dfs.items()
    ]
    aggs = [
        *(F.max(name).alias(name) for name in measures),
        *(collect_salts(column).alias(column) for column in salted_dfs),
    ]
    union_df = union_by_name(
        *(summary.withColumn("_apart", F.lit(0)) for summary in summaries), *key_salts
    )
    grouped_df = union_df.groupBy(*keys, "_apart").agg(*aggs)
    joined_df = grouped_df.select(
        F.struct(*keys, "_apart").alias("_key"), *measures, *salted_dfs
    )
    for column, df in salted_dfs.items():
        joined_df = join_salted(joined_df, df, ["_key"], column)
    value_columns = [name for df in dfs for name in _non_key_columns(df, keys)]
    return joined_df.select(
        *(F.col("_key")[key].alias(key) for key in keys), *value_columns, *measures
    )


def _join_on_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool,
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    key_pairs = [(F.col(key), F.col(alias)) for key, alias in aliases.items()]
    conditions = [
        left.eqNullSafe(right) if nulls_match else left == right
        for left, right in key_pairs
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _non_key_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name not in keys]
