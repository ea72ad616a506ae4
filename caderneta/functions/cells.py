"""Date and number parsing for string columns.

A value is valid only if it fully matches its pattern: nothing is trimmed or inferred. The results do
not depend on the session's ANSI mode, time zone or date parser policy.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caderneta.functions import ColumnLike, as_column

DATE_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d\d\d\d\z"
NUMBER_PATTERN = r"\A-?\d{1,15}(?:\.\d{1,6})?\z"

# Fits any valid number, with headroom for the ten digits of precision that Spark adds when summing.
DECIMAL_TYPE = "decimal(28,6)"


def is_non_empty(cell: ColumnLike) -> Column:
    """Return true if the value is neither null nor ''."""
    cell = as_column(cell)
    return cell.isNotNull() & (cell != "")


def parse_date_lenient(cell: ColumnLike) -> Column:
    """Parse a day/month/year string with optional zero padding, returning null for invalid dates."""
    cell = as_column(cell)
    # Nearly all dates are zero-padded, and slicing their bytes is several times cheaper than splitting them.
    raw, dash = cell.cast("binary"), F.lit(b"-")
    padded_iso = F.concat(
        raw.substr(7, 4), dash, raw.substr(4, 2), dash, raw.substr(1, 2)
    ).cast("string")
    iso = F.when(F.length(raw) == 10, padded_iso).otherwise(
        F.array_join(F.reverse(F.split(cell, "/")), "-")
    )
    return F.when(cell.rlike(DATE_PATTERN), iso.try_cast("date"))


def parse_number(cell: ColumnLike) -> Column:
    """Parse a dot-decimal string as an exact decimal, returning null if it is invalid."""
    cell = as_column(cell)
    return F.when(cell.rlike(NUMBER_PATTERN), cell.try_cast(DECIMAL_TYPE))


def is_bad_date(cell: ColumnLike) -> Column:
    """Return true if the value is non-empty and not a valid date."""
    return is_non_empty(cell) & parse_date_lenient(cell).isNull()


def is_bad_number(cell: ColumnLike) -> Column:
    """Return true if the value is non-null and not a valid number; '' counts as invalid."""
    cell = as_column(cell)
    return cell.isNotNull() & ~cell.rlike(NUMBER_PATTERN)


def raise_invalid_value(cell: ColumnLike, expected: str) -> Column:
    """Build an expression that fails the job when evaluated, reporting the invalid value."""
    return F.raise_error(
        F.format_string(f"Expected {expected}, found '%s'", as_column(cell))
    )


def parse_date_strict(cell: ColumnLike) -> Column:
    """Parse a day/month/year string. Null and '' return null; any other invalid value fails the job."""
    return F.coalesce(
        parse_date_lenient(cell),
        F.when(is_non_empty(cell), raise_invalid_value(cell, "a day/month/year date")),
    )


def to_number(cell: ColumnLike) -> Column:
    """Parse a dot-decimal string as an exact decimal. Null returns null; invalid values, including '', fail the job."""
    cell = as_column(cell)
    return F.coalesce(
        parse_number(cell),
        F.when(cell.isNotNull(), raise_invalid_value(cell, "a dot-decimal number")),
    )
