"""Helpers for selecting, renaming and casting columns. None of them triggers a shuffle."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from caderneta.errors import FeedError
from caderneta.functions.amounts import zero_if_null
from caderneta.functions.cells import parse_date_lenient, parse_number


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise `FeedError` if any of the given columns is missing from `df`. Names are case-sensitive."""
    missing_columns = [name for name in names if name not in df.columns]
    if missing_columns:
        raise FeedError(
            f"Unknown columns {missing_columns}; there are only {df.columns}"
        )


def array_to_columns(
    df: DataFrame, names: Sequence[str], column: str = "cells"
) -> DataFrame:
    """Replace an array column with one column per element. The job fails if an array's length is not `len(names)`."""
    length = F.size(column)
    message = F.format_string(f"Expected a row of {len(names)} cells, found %d", length)
    validated_df = df.withColumn(
        column,
        F.when(length == len(names), F.col(column)).otherwise(F.raise_error(message)),
    )
    return validated_df.withColumns(
        {name: F.col(column)[i] for i, name in enumerate(names)}
    ).drop(column)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns in order, raising `FeedError` if any is missing."""
    require_columns(df, names)
    return df.select(*names)


def select_existing(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns in order, skipping any that are missing."""
    return df.select(*(name for name in names if name in df.columns))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the given columns. Unknown names raise `FeedError`, so a typo cannot leak a restricted column."""
    require_columns(df, names)
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so that names can be swapped or reused."""
    require_columns(df, mapping)
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def fill_zero(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Replace nulls with 0 in the given columns."""
    return df.withColumns({name: zero_if_null(name) for name in names})


def try_cast_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to `date` or a numeric type. Invalid values become null instead of failing the job."""
    require_columns(df, target_types)
    source_types = dict(df.dtypes)

    def cast_column(name: str, target_type: str) -> Column:
        if source_types[name] != "string":
            return F.col(name).try_cast(target_type)
        return (
            parse_date_lenient(name)
            if target_type == "date"
            else parse_number(name).try_cast(target_type)
        )

    return df.withColumns(
        {
            name: cast_column(name, target_type)
            for name, target_type in target_types.items()
        }
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Intended as the last step of a report."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns like `withColumns`, but block predicate pushdown into expensive expressions.

    Spark pushes a filter below a projection by inlining the expression, which would parse each value once per
    reference. Filters on generator output are not pushed down, so the columns come from a single-row generator.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(
        *passthrough_columns, F.inline(F.array(F.struct(*alias_columns(columns))))
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]
