"""Date arithmetic."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.functions import ColumnLike, as_column

_EPOCH = date(1970, 1, 1)


def subtract_days(date_col: ColumnLike, days: int) -> Column:
    """Subtract `days` calendar days from the date."""
    return F.date_sub(date_col, days)


def month_start(date_col: ColumnLike) -> Column:
    """Truncate the date to the first day of its month."""
    return F.trunc(date_col, "month")


def to_epoch_month(date_col: ColumnLike) -> Column:
    """Return the number of months since January 1970, so consecutive months differ by one."""
    return (F.year(date_col) - _EPOCH.year) * 12 + F.month(date_col) - 1


def from_epoch_month(epoch_month: ColumnLike) -> Column:
    """Convert a `to_epoch_month` value to the first day of that month."""
    return F.add_months(F.lit(_EPOCH), as_column(epoch_month))


def iso_weekday(date_col: ColumnLike) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_col) + 1


def add_date_parts(df: DataFrame, date_col: str) -> DataFrame:
    """Add `Ano`, `Mês` and `Dia` as unpadded strings, the format that dashboard filters expect."""
    parts = {
        "Ano": F.year(date_col),
        "Mês": F.month(date_col),
        "Dia": F.dayofmonth(date_col),
    }
    return df.withColumns({name: part.cast("string") for name, part in parts.items()})
