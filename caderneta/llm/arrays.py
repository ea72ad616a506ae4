"""Array expressions that Spark lacks, built from its higher-order functions so that they run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would recompute it for each element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def cumulative(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative `combine` function.

    Uses log n passes, doubling the offset each time; appending to an accumulator would copy the array n times.
    """

    def scan_step(acc: Column, offset: Column) -> Column:
        return F.transform(
            acc,
            lambda item, i: F.when(
                i >= offset, combine(F.get(acc, i - offset), item)
            ).otherwise(item),
        )

    return let(
        values,
        lambda array: F.aggregate(_powers_of_two(F.size(array)), array, scan_step),
    )


def count_at_most(sorted_array: Column, value: Column) -> Column:
    """Count the elements <= `value` in an ascending array using binary search. Return 0 for null input."""

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(
        F.reverse(_powers_of_two(F.size(sorted_array))), F.lit(0), advance
    )


def sorted_contains(sorted_array: Column, value: Column) -> Column:
    """Check whether an ascending array contains a non-null `value` using binary search."""
    return let(
        value,
        lambda target: F.get(
            sorted_array, count_at_most(sorted_array, target) - 1
        ).eqNullSafe(target),
    )


def _powers_of_two(limit: Column) -> Column:
    exponents = F.sequence(F.lit(0), F.length(F.bin(F.greatest(limit, F.lit(1)))) - 1)
    return F.transform(
        exponents, lambda exponent: F.call_function("shiftleft", F.lit(1), exponent)
    )
