"""Locating, ordering and replacing stretches of a text, in the JVM.

A span is a struct of `kind`, `start`, `end` and `value`. Positions count code points from 0, and the end is
exclusive. All functions here take time in proportion to the text, up to a logarithm, however many spans it has.
"""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from caderneta.llm.arrays import cumulative, let

_UTF32_BOM = b"\x00\x00\xfe\xff"


def empty_spans() -> Column:
    """An empty array of spans."""
    return F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")


def find_spans(
    text: Column,
    kind: str,
    pattern: str,
    accept: Callable[[Column], Column] | None = None,
) -> Column:
    """The leftmost non-overlapping matches of `pattern`, without those whose text `accept` turns down."""

    def span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(
            F.lit(kind).alias("kind"),
            start.alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate(found: Column, accepted: Column) -> Column:
        before = F.slice(F.split(text, pattern), 1, F.size(found))
        ends = cumulative(
            F.zip_with(
                before, found, lambda gap, value: F.length(gap) + F.length(value)
            ),
            operator.add,
        )
        kept = F.filter(
            F.zip_with(found, ends, span), lambda _, at: F.get(accepted, at)
        )
        return F.when(F.array_contains(accepted, True), kept).otherwise(empty_spans())

    def judge(found: Column) -> Column:
        verdicts = F.transform(
            found, lambda value: accept(value) if accept else F.lit(True)
        )
        return let(verdicts, lambda accepted: locate(found, accepted))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), judge)


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sorted by start, then by the place of the kind in `kinds`, then longest first."""

    def keyed(span: Column) -> Column:
        rank = F.array_position(F.lit(list(kinds)), span["kind"])
        return F.struct(
            span["start"].alias("start"), rank, -span["end"], span.alias("span")
        )

    return F.sort_array(F.transform(spans, keyed))["span"]


def drop_contained_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """The ordered spans, less those of these kinds that lie within an earlier one."""

    def keep(ordered: Column, covered: Column) -> Column:
        return F.filter(
            ordered,
            lambda span, at: ~span["kind"].isin(*kinds)
            | (span["end"] > F.get(covered, at)),
        )

    return let(
        spans,
        lambda ordered: let(
            _running_max_end(ordered), lambda covered: keep(ordered, covered)
        ),
    )


def text_between_spans(text: Column, spans: Column) -> Column:
    """The text before each of the ordered spans, and after the last; null before one that overlaps an earlier one."""

    def cut(wide: Column) -> Column:
        def piece(start: Column, end: Column) -> Column:
            code_points = F.concat(
                F.lit(_UTF32_BOM), F.substring(wide, start * 4 + 1, (end - start) * 4)
            )
            return F.when(start <= end, F.decode(code_points, "UTF-32"))

        return F.zip_with(
            _running_max_end(spans),
            F.concat(spans["start"], F.array(F.length(text))),
            piece,
        )

    # In UTF-8, each cut would have to count code points from the beginning of the text.
    return let(F.encode(text, "UTF-32"), cut)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """The text with each of the ordered spans replaced; overlapping spans give way to the first one's replacement."""

    def rewrite(found: Column) -> Column:
        inserts = F.concat(
            F.transform(found, lambda span: replacement(span)), F.array(F.lit(""))
        )
        pieces = F.zip_with(
            text_between_spans(text, found),
            inserts,
            lambda kept, insert: F.concat(kept, insert),
        )
        return F.when(F.size(found) > 0, F.array_join(pieces, "")).otherwise(text)

    return let(spans, rewrite)


def format_spans(spans: Column) -> Column:
    """The spans as `kind:start:end`, joined by commas. It does not repeat what they hold."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")


def _running_max_end(spans: Column) -> Column:
    """For each of the ordered spans, and once more after the last: the furthest end of the spans before it."""
    return cumulative(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)
