"""Parsing of lesson time slots such as `08:00 - 11:00`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caderneta import rules
from caderneta.functions import ColumnLike, as_column
from caderneta.functions.cells import raise_invalid_value

_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SLOT_PATTERN = rf"\A{_TIME_PATTERN} - {_TIME_PATTERN}\z"


def parse_start_hour(slot: ColumnLike, strict: bool = False) -> Column:
    """Parse the two leading digits as the hour. If they are missing, return null, or fail the job when `strict`."""
    slot = as_column(slot)
    hour = F.when(slot.rlike(r"\A[0-9]{2}"), _parse_two_digits(slot, 1))
    return (
        hour.otherwise(
            raise_invalid_value(slot, "a lesson time starting with two digits")
        )
        if strict
        else hour
    )


def shift_of_day(hour: ColumnLike) -> Column:
    """Classify the hour as morning (before 12), afternoon (before 18) or evening. Null returns null."""
    hour = as_column(hour)
    return (
        F.when(hour < rules.AFTERNOON_FROM, rules.MORNING)
        .when(hour < rules.EVENING_FROM, rules.AFTERNOON)
        .when(hour >= rules.EVENING_FROM, rules.EVENING)
    )


def is_valid_lesson_slot(slot: ColumnLike) -> Column:
    """Check that the slot is well formed and ends after it starts. Zero padding makes string comparison safe."""
    slot = as_column(slot)
    return slot.rlike(_SLOT_PATTERN) & (slot.substr(9, 5) > slot.substr(1, 5))


def parse_lesson_slot(slot: ColumnLike) -> Column:
    """Return a struct of `start` and `end` in minutes since midnight, or null if the slot is invalid."""
    slot = as_column(slot)
    start = _parse_two_digits(slot, 1) * 60 + _parse_two_digits(slot, 4)
    end = _parse_two_digits(slot, 9) * 60 + _parse_two_digits(slot, 12)
    return F.when(
        is_valid_lesson_slot(slot), F.struct(start.alias("start"), end.alias("end"))
    )


def _parse_two_digits(slot: Column, position: int) -> Column:
    return F.substring(slot, position, 2).try_cast("int")
