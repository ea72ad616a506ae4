"""Tests for the array and span expressions used by the scanning operators."""

import operator
import re
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import functions as F

from caderneta.llm.arrays import count_at_most, cumulative, sorted_contains
from caderneta.llm.blocks import compute_block_boundaries
from caderneta.llm.spans import find_spans, sort_spans, replace_spans, format_spans


def test_cumulative_sum_and_binary_search_on_small_arrays(spark):
    arrays = [[2 * (i // 2) for i in range(size)] for size in range(19)]
    values = F.col("values")
    probes = F.sequence(F.lit(-1), F.lit(19))
    result = spark.createDataFrame(
        [(array,) for array in arrays], "values array<int>"
    ).select(
        values,
        cumulative(values, operator.add),
        F.transform(probes, lambda probe: count_at_most(values, probe)),
        F.transform(probes, lambda probe: sorted_contains(values, probe)),
    )
    for array, sums, counts, contained in result.collect():
        assert sums == list(accumulate(array))
        assert counts == [bisect_right(array, probe) for probe in range(-1, 20)]
        assert contained == [probe in array for probe in range(-1, 20)]


def test_spans_use_code_point_offsets_and_overlaps_are_replaced_once(spark):
    text = F.lit("\ufeff😀abc\ufeff é ab😀bc")
    spans = sort_spans(
        F.concat(find_spans(text, "y", "bc"), find_spans(text, "x", "ab")), ["x", "y"]
    )
    result = spark.range(1).select(
        format_spans(spans),
        replace_spans(text, spans, lambda span: F.upper(span["kind"])),
    )
    assert result.first() == ("x:2:4,y:3:5,x:9:11,y:12:14", "\ufeff😀X\ufeff é X😀Y")


def test_replace_spans_handles_many_spans_without_truncation(spark):
    text_df = (
        spark.range(1)
        .select(F.repeat(F.lit("é 12 "), 60_000).alias("text"))
        .repartition(1)
    )
    masked = replace_spans(
        F.col("text"), find_spans(F.col("text"), "n", "[0-9]+"), lambda _: F.lit("#")
    )
    assert text_df.select(masked).first()[0] == re.sub("[0-9]+", "#", "é 12 " * 60_000)


def test_blocks_are_balanced_for_skewed_ids(spark):
    ids = spark.range(20_000).selectExpr("id * id * id * id - 5 AS id")
    boundaries = compute_block_boundaries(ids, F.col("id"))
    sizes = ids.groupBy(count_at_most(boundaries, F.col("id"))).count().collect()
    assert ids.filter(F.array_contains(boundaries, F.col("id"))).count() == len(sizes)
    assert min(block for block, _ in sizes) == 1
    assert max(count for _, count in sizes) < 2 * 20_000 / len(sizes) < 1_000
