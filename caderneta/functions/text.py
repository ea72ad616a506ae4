"""Key construction and identifier normalization for string columns."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from caderneta.functions import ColumnLike, as_column


def default_if_null(value: ColumnLike, default: str) -> Column:
    """Replace null with `default`, leaving '' unchanged."""
    return F.coalesce(value, F.lit(default))


def composite_key(first: ColumnLike, *others: ColumnLike) -> Column:
    """Concatenate the key parts with '_', returning null if any part is null."""
    return F.concat(first, *(F.concat(F.lit("_"), part) for part in others))


def extract_digits(value: ColumnLike) -> Column:
    """Keep only ASCII digits, preserving leading zeros."""
    return F.regexp_replace(value, "[^0-9]+", "")


def normalize_document_number(value: ColumnLike) -> Column:
    """Strip non-digits. Return null if there is no nonzero digit, since clerks enter zeros as a placeholder."""
    return F.when(as_column(value).rlike("[1-9]"), extract_digits(value))


def normalize_email(email: ColumnLike) -> Column:
    """Trim and lowercase an email address, returning null if it has no '@'."""
    return F.when(as_column(email).contains("@"), F.lower(F.trim(email)))


def normalize_name(name: ColumnLike) -> Column:
    """Lowercase a name and remove accents and extra whitespace.

    Spark has no Unicode normalization, so that step uses an Arrow-batched UDF.
    """

    @F.pandas_udf("string")
    def to_lowercase_nfd(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFD").str.lower()

    unaccented = F.regexp_replace(to_lowercase_nfd(name), r"\p{M}+", "")
    return F.trim(F.regexp_replace(unaccented, r"\s+", " "))
