"""Parse and validate report responses.

A page is one response: `{"aaData": [[cell, ...], ...]}`. It is valid if every row has the column count expected for
its feed. An invalid page is quarantined in full, since a partial page is indistinguishable from a complete one.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta.operators.columns import with_columns_no_pushdown
from caderneta.operators.filters import require_empty
from caderneta.schemas import FEED_COLUMNS, FETCH_KEYS

VALID_VERDICTS = ("ok", "empty")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "bad",
}

# A random token that cannot occur in a body, used to distinguish parsing markers from response content.
_SENTINEL = f"m{uuid.uuid4().hex}"
_SENTINEL_PATTERN = f'"?(?:{_SENTINEL}:)?{_SENTINEL}<|>{_SENTINEL}"?|{_SENTINEL}:'
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NEXT_UNQUOTED_NUMBER_PATTERN = rf'(?s)\G((?:[^"\d-]++|"{_STRING_TAIL_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by `page_id`. Redeliveries are identical, so it does not matter which one is kept."""
    return pages.dropDuplicates(["page_id"])


def parse_bodies(pages: DataFrame) -> DataFrame:
    """Parse each JSON body, regardless of feed, and add `is_object`, `widths` and `rows`.

    `is_object` is true if the body is a single JSON object. `widths` holds the cell count of each `aaData` element
    (null for non-array elements), and is null if there is no `aaData` array. `rows` holds the cells as strings.
    Well-formed bodies are parsed once; only malformed ones are parsed again to diagnose the failure.
    """
    # Quote and mark JSON numbers to preserve their digits; Spark would otherwise parse them as doubles.
    quoted = with_columns_no_pushdown(
        pages,
        _text=F.regexp_replace(
            "body", _NEXT_UNQUOTED_NUMBER_PATTERN, f'$1"{_SENTINEL}<$2>{_SENTINEL}"'
        ),
    )
    typed = with_columns_no_pushdown(
        quoted,
        _typed=_parse_single_json_object(
            F.col("_text"), "aaData: array<array<string>>"
        ),
    )

    # Fall back to parsing values as strings. With every JSON string prefixed, only arrays start with a bracket.
    marked = F.regexp_replace(
        "_text", f'(?s)"({_STRING_TAIL_PATTERN})', f'"{_SENTINEL}:$1'
    )
    as_text = _parse_single_json_object(marked, f"`{_SENTINEL}:aaData`: string")
    with_fallback = with_columns_no_pushdown(
        typed, _loose=F.when(F.col("_typed").isNull(), as_text)
    )
    rows = F.col("_typed.aaData")
    fallback_data = F.col("_loose")[f"{_SENTINEL}:aaData"]
    fallback_widths = F.transform(
        F.from_json(fallback_data, "array<string>"),
        lambda element: F.json_array_length(element),
    )

    def strip_sentinels(row: Column) -> Column:
        return F.transform(
            row, lambda cell: F.regexp_replace(cell, _SENTINEL_PATTERN, "")
        )

    is_unmodified = rows.isNotNull() & (
        F.octet_length("_text") == F.octet_length("body")
    )
    restored = F.transform(
        F.coalesce(rows, F.from_json(fallback_data, "array<array<string>>")),
        strip_sentinels,
    )
    return with_columns_no_pushdown(
        with_fallback.withColumn(
            "rows", F.when(is_unmodified, rows).otherwise(restored)
        ),
        is_object=F.col("_typed").isNotNull() | F.col("_loose").isNotNull(),
        widths=F.coalesce(
            F.transform(rows, lambda row: F.array_size(row)), fallback_widths
        ),
    ).drop("_text", "_typed", "_loose")


def validate_pages(pages: DataFrame) -> DataFrame:
    """Validate each page against its feed's column count, adding `verdict`, `row_count`, `bad_rows` and `rows`."""
    expected_width = F.coalesce(
        *(
            F.when(F.col("feed") == feed, len(columns))
            for feed, columns in FEED_COLUMNS.items()
        )
    )
    widths = F.when(F.col("_width").isNotNull(), F.col("widths"))
    with_counts = with_columns_no_pushdown(
        parse_bodies(pages).withColumn("_width", expected_width),
        row_count=F.array_size(widths).cast("long"),
        bad_rows=F.array_size(
            F.filter(widths, lambda width: ~width.eqNullSafe(F.col("_width")))
        ).cast("long"),
    )
    verdict = (
        F.when(F.col("_width").isNull(), "unknown_feed")
        .when(~F.col("is_object"), "not_json")
        .when(F.col("row_count").isNull(), "no_data")
        .when(F.col("row_count") == 0, "empty")
        .when(F.col("bad_rows") > 0, "wrong_width")
        .otherwise("ok")
    )
    return with_counts.select(
        *pages.columns, verdict.alias("verdict"), "row_count", "bad_rows", "rows"
    )


def is_valid_page() -> Column:
    """Return a predicate that is true for pages that passed validation."""
    return F.col("verdict").isin(*VALID_VERDICTS)


def keep_rows_or_body(judged: DataFrame) -> DataFrame:
    """Null out `body` for valid pages and `rows` for invalid pages to reduce storage."""
    return judged.withColumns(
        {
            "rows": F.when(is_valid_page(), F.col("rows")),
            "body": F.when(~is_valid_page(), F.col("body")),
        }
    )


def unsound_pages(judged: DataFrame) -> DataFrame:
    """Return quarantine records for pages that failed validation and must be refetched."""
    return judged.filter(~is_valid_page()).select(
        "page_id", *FETCH_KEYS, "fetched_at", "verdict", "body"
    )


def fail_on_invalid_pages(judged: DataFrame) -> None:
    """Raise `FeedError` identifying invalid pages, if there are any."""
    require_empty(
        judged.filter(~is_valid_page()).select("page_id", "feed", "verdict"),
        "Some pages are not sound",
    )


def page_rows(judged: DataFrame) -> DataFrame:
    """Explode valid pages into rows, each with its position in the page (`row_pos`) and its `cells`."""
    rows = judged.filter(is_valid_page()).select(
        "page_id", *FETCH_KEYS, F.posexplode("rows").alias("row_pos", "cells")
    )
    return rows.select("page_id", "row_pos", *FETCH_KEYS, "cells")


def _parse_single_json_object(text: Column, field_ddl: str) -> Column:
    """Parse `text` into a struct with the field in `field_ddl`, or null unless it is exactly one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is wrapped in an
    array ending in a sentinel that the input cannot contain, and the array must hold exactly those two elements.
    """
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}": ['), text, F.lit(f', {{"{_SENTINEL}": true}}]}}')
    )
    parsed = F.from_json(
        envelope,
        f"{_SENTINEL} array<struct<{field_ddl}, {_SENTINEL}: boolean>>, bad string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_envelope(result: Column) -> Column:
        values = result[_SENTINEL]
        return F.when(
            result["bad"].isNull()
            & (F.array_size(values) == 2)
            & F.get(values, 1)[_SENTINEL],
            F.get(values, 0),
        )

    return F.transform(F.array(parsed), unwrap_envelope)[0]
