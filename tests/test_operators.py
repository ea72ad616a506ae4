"""Test how the relational operators handle nulls, ties and unknown columns."""

from datetime import date
from functools import reduce

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from caderneta.errors import FeedError
from caderneta.operators import aggregates, columns, filters, joins
from caderneta.operators.bounded import broadcast_if_small, collect_distinct_values
from caderneta.operators.ordering import dedup_keep_first, dedup_keep_last, sort_report
from caderneta.operators.timeline import as_of_join, fill_gaps
from tests.support import assert_same_result, physical_plan, sorted_rows


@pytest.fixture
def table(spark):
    return lambda schema, *rows: spark.createDataFrame(list(rows), schema)


def test_array_to_columns_maps_by_position_and_rejects_wrong_length(table):
    schema = "id int, cells array<string>"
    result = columns.array_to_columns(table(schema, (1, ["x", None])), ["a", "b"])
    assert result.first().asDict() == {"id": 1, "a": "x", "b": None}
    with pytest.raises(SparkRuntimeException, match="2 cells, found 3"):
        columns.array_to_columns(
            table(schema, (1, ["x", "y", "z"])), ["a", "b"]
        ).select("a").collect()


@pytest.mark.parametrize(
    "operator", [columns.select_columns, columns.drop_columns, columns.rename_columns]
)
def test_unknown_column_raises_feed_error(table, operator):
    with pytest.raises(FeedError, match="missing"):
        operator(table("a int"), {"missing": "b"})


def test_select_existing_skips_unknown_columns(table):
    assert columns.select_existing(
        table("a int, b int"), ["b", "missing", "a"]
    ).columns == ["b", "a"]


def test_column_renames_are_applied_simultaneously(table):
    assert columns.rename_columns(
        table("a int, b int"), {"a": "b", "b": "c"}
    ).columns == ["b", "c"]


def test_failed_cast_nulls_only_the_invalid_value(table):
    raw_df = table(
        "day string, amount string, rows long",
        ("1/2/2024", "1,5", 3),
        ("soon", "1.5", None),
    )
    typed_df = columns.try_cast_columns(
        raw_df, {"day": "date", "amount": "double", "rows": "double"}
    )
    assert typed_df.collect() == [(date(2024, 2, 1), None, 3.0), (None, 1.5, None)]


def test_text_filters(table):
    df = table(
        "cell string", ("Juro",), ("juro",), ("Juros",), ("ÇA\rb",), ("ça\nb",), (None,)
    )
    assert sorted_rows(filters.filter_equals(df, "cell", "Juro")) == [("Juro",)]
    assert sorted_rows(df.exceptAll(filters.exclude_value(df, "cell", "Juro"))) == [
        ("Juro",)
    ]
    assert sorted_rows(filters.filter_contains(df, "cell", "Jur")) == [
        ("Juro",),
        ("Juros",),
    ]
    assert sorted_rows(filters.filter_regex(df, "cell", "^ça.b")) == [("ÇA\rb",)]
    assert sorted_rows(
        filters.filter_all(df, F.length("cell") == 4, F.col("cell") < "a")
    ) == [("Juro",)]


def test_date_filter_boundaries(table):
    first = date(2019, 2, 28)
    second = date(2019, 3, 1)
    last = date(2019, 3, 31)
    df = table("day date", (first,), (second,), (last,), (None,))
    assert sorted_rows(filters.filter_date_range(df, "day", first, second)) == [
        (first,),
        (second,),
    ]
    assert sorted_rows(filters.filter_trailing_days(df, "day", 30)) == [
        (second,),
        (last,),
    ]
    assert sorted_rows(
        filters.filter_after_max(
            df, "day", table("due date", (second,), (None,)), "due"
        )
    ) == [(last,)]
    assert (
        sorted_rows(filters.filter_after_max(df, "day", table("due date"), "due")) == []
    )


@pytest.mark.parametrize(
    ("aggregate", "of_values", "of_nulls"),
    [
        (aggregates.group_count, 5, 0),
        (aggregates.group_sum, 39, 0),
        (aggregates.group_max, 10, None),
        (aggregates.group_min, 1, None),
        (aggregates.group_mode, 9, None),
    ],
)
def test_aggregations_drop_null_keys_and_skip_null_values(
    table, aggregate, of_values, of_nulls
):
    rows = [("a", value) for value in (10, 10, 9, 9, 1, None, None, None)] + [
        ("b", None),
        (None, 5),
    ]
    grouped = aggregate(table("key string, value int", *rows), ["key"], "value")
    assert sorted_rows(grouped) == [("a", of_values), ("b", of_nulls)]


def test_counting_and_pivoting_values(table):
    df = table(
        "key int, status string",
        (1, "a.b"),
        (1, "a.b"),
        (1, "A.B"),
        (2, ""),
        (3, None),
        (None, ""),
    )
    assert sorted_rows(aggregates.value_counts(df, ["key"], "status")) == [
        (1, "A.B", 1),
        (1, "a.b", 2),
        (2, "", 1),
    ]
    pivoted = aggregates.pivot_counts(df, ["key"], "status")
    assert (pivoted.columns, sorted_rows(pivoted)) == (
        ["key", "blank_1", "A_B_2", "a_b_3"],
        [(1, 0, 1, 2), (2, 1, 0, 0)],
    )
    assert sorted_rows(
        aggregates.pivot_counts(df, ["key"], "status", {"unseen": "unseen"})
    ) == [(1, 0), (2, 0)]
    assert sorted_rows(aggregates.distinct_rows(df, ["key"])) == [
        (None,),
        (1,),
        (2,),
        (3,),
    ]


def test_left_joins(table):
    left = table("key int, value int", (1, 10), (2, 20), (None, 30))
    right = table("key int, value int", (1, None), (None, 3))
    joined = joins.join_indicator(left, right, ["key"])
    assert joined.columns == ["key", "value_adm", "value_rel", "_merge"]
    assert sorted_rows(joined) == [
        (None, 30, 3, "both"),
        (1, 10, None, "both"),
        (2, 20, None, "left_only"),
    ]
    filled = joins.join_fill_zero(left, table("key int, more int", (1, 7)), ["key"])
    assert sorted_rows(filled, "more") == [(0,), (0,), (7,)]
    assert sorted_rows(
        joins.with_scalar_column(right, "top", aggregates.global_max(left, "value")),
        "top",
    ) == [(30,), (30,)]


def test_join_outer_chain_matches_successive_full_outer_joins(table):
    names = table(
        "key int, name int",
        *[(1, name) for name in range(200)],
        (1, 0),
        (2, None),
        (None, 5)
    )
    classes = table("key int, class int", (1, 1), (1, 2), (3, 1), (None, 6))
    amounts = table("key int, amount double", (1, 2.5), (4, None))
    expected = reduce(
        lambda left, right: joins.join_full_outer(left, right, ["key"]),
        [names, classes, amounts],
    )
    assert_same_result(
        joins.join_outer_chain([names, classes], ["key"], [amounts]), expected
    )


def test_dedup_keeps_whole_rows(table):
    df = table(
        "value string, key int, row_id int",
        ("late", 1, 9),
        (None, 1, 2),
        ("b", None, 4),
        ("a", None, 3),
    )
    assert sorted_rows(dedup_keep_first(df, ["key"])) == [(None, 1, 2), ("a", None, 3)]
    assert sorted_rows(dedup_keep_last(df, ["key"])) == [("b", None, 4), ("late", 1, 9)]


def test_sorting(table):
    df = table("code int", (9,), (None,), (10,))
    assert sort_report(df, ["code"]).collect() == [(None,), (9,), (10,)]
    assert sort_report(df, ["code"], descending=True).collect() == [
        (10,),
        (9,),
        (None,),
    ]


def test_gaps_are_filled_with_zeros(table):
    series = table("key string, step int, rows int", ("a", 1, 5), ("a", 3, 7))
    assert sorted_rows(fill_gaps(series, ["key"], "step"), "step", "rows") == [
        (1, 5),
        (2, 0),
        (3, 7),
    ]
    assert sorted_rows(
        fill_gaps(series, ["key"], "step", F.lit(0), F.lit(4)), "step"
    ) == [(step,) for step in range(5)]


def test_as_of_join_matches_latest_record_on_or_before_date(table):
    df = table("key int, day int", (1, 1), (1, 2), (1, 2), (1, 9), (2, 9))
    prices = table("key int, since int, price int", (1, 2, 100), (1, 5, None))
    assert sorted_rows(as_of_join(df, {"since": prices}, ["key"], "day")) == [
        (1, 1, None, None),
        (1, 2, 2, 100),
        (1, 2, 2, 100),
        (1, 9, 5, None),
        (2, 9, None, None),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_broadcast_and_collect_respect_row_limit(spark):
    lookup = spark.range(10)
    for row_limit, is_broadcast in ((10, True), (9, False)):
        joined = spark.range(20).join(broadcast_if_small(lookup, row_limit), "id")
        assert (joined.count(), "BroadcastHashJoin" in physical_plan(joined)) == (
            10,
            is_broadcast,
        )
    with pytest.raises(ValueError, match="at most 9"):
        collect_distinct_values(lookup, "id", max_rows=9)
