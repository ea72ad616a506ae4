"""Tests for operators under data skew (one key holds a third of the rows), column pruning and predicate pushdown."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caderneta.operators.components import connected_components
from caderneta.operators.joins import join_outer_chain, lookup_join, salted_lookup_join
from caderneta.operators.quantiles import quantile, rank_histogram
from caderneta.operators.running import with_running_aggregates, with_previous_row
from caderneta.operators.skew import MIN_BLOCK_ROWS_CONF_KEY, bounded_sample
from caderneta.plans.attendance.marks import attendance_mark_conflicts
from caderneta.plans.debts.overdue import top_debtors_job
from caderneta.plans.payments.revenue import revenue_rollup_job
from caderneta.plans.reports.overview import student_overview_job
from caderneta.sources.feeds import read_table
from caderneta.streaming.payments import salted_range_join
from tests.support import (
    assert_same_result,
    changed_settings,
    physical_plan,
    raw_table,
    sorted_rows,
    watching_stored_plans,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

NUM_ROWS = 30_000
MANY_TASKS_CONF = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    MIN_BLOCK_ROWS_CONF_KEY: "128",
}


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame with key 0 in a third of the rows and a null key in another third; `rank` has ties and nulls."""
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 1000 END AS key",
        "nullif(pmod(hash(id), 4), 0) AS rank",
        "id",
        "nullif(hash(id, 1) % 7, 0) AS value",
    )


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_running_aggregates_match_plain_window_without_partition_skew(spark, skewed):
    window = (
        Window.partitionBy("key")
        .orderBy("rank", "id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    peak_expr = F.col("value") * F.col("id")
    expected_df = skewed.withColumns(
        {
            "line": F.count("*").over(window),
            "total": F.coalesce(F.sum("value").over(window), F.lit(0)),
            "peak": F.max(peak_expr).over(window),
        }
    )
    with changed_settings(spark, MANY_TASKS_CONF):
        actual_df = with_running_aggregates(
            skewed,
            ["key"],
            ["rank", "id"],
            {"line": F.lit(1), "total": F.col("value")},
            {"peak": peak_expr},
        )
        assert_same_result(actual_df, expected_df)
        assert (
            largest_task_share(actual_df) < 0.1 < 0.33 < largest_task_share(expected_df)
        )


def test_previous_row_matches_lag_across_blocks(spark, skewed):
    previous_row = F.lag(F.struct("rank", "id", "value")).over(
        Window.partitionBy("key").orderBy("rank", "id")
    )
    with changed_settings(spark, MANY_TASKS_CONF):
        actual_df = with_previous_row(skewed, ["key"], ["rank", "id"], ["value"])
        assert actual_df.exceptAll(
            skewed.withColumn("previous", previous_row)
        ).isEmpty()
        assert actual_df.count() == NUM_ROWS
        assert largest_task_share(actual_df) < 0.1


def test_quantiles_round_rank_up(spark):
    histogram_df = spark.range(1, 1002).selectExpr(
        "0 AS key", "id AS value", "1 AS rows"
    )
    probabilities = [Fraction(1, 2), Fraction(9, 10), Fraction(1)]
    ranked_df = rank_histogram(histogram_df, ["key"], "value", "rows")
    assert ranked_df.agg(
        *(quantile("value", probability) for probability in probabilities)
    ).first() == (501, 901, 1001)


@pytest.mark.parametrize("how", ["left", "anti"])
def test_skew_join_splits_hot_key_even_with_aggregated_lookup(spark, skewed, how):
    small_partitions_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with changed_settings(spark, small_partitions_conf):
        joined_df = lookup_join(
            skewed, skewed.filter("key > 500").groupBy("key").count(), ["key"], how
        )
        joined_df.collect()
        assert "skew=true" in physical_plan(joined_df)


@pytest.mark.parametrize("how", ["left", "semi", "anti"])
@pytest.mark.parametrize(
    "columns", [["key", "id AS row_id"], ["key"]], ids=["numbered", "copies"]
)
def test_salting_distributes_hot_keys_without_adaptive_execution(
    spark, skewed, columns, how
):
    df = skewed.selectExpr(*columns)
    lookup_df = skewed.filter("key IS NULL OR key > 500").groupBy("key").count()
    with changed_settings(
        spark, {**MANY_TASKS_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        salted_df = salted_lookup_join(df, lookup_df, ["key"], how, nulls_match=True)
        unsalted_df = lookup_join(df, lookup_df, ["key"], how)
        assert_same_result(salted_df, unsalted_df)
        assert largest_task_share(salted_df) < largest_task_share(unsalted_df) / 2


def test_outer_join_chain_distributes_hot_key(spark, skewed):
    with changed_settings(spark, MANY_TASKS_CONF):
        non_null_key_df = skewed.dropna(subset="key")
        assert (
            largest_task_share(
                join_outer_chain(
                    [non_null_key_df], ["key"], [non_null_key_df.groupBy("key").count()]
                )
            )
            < 0.1
        )


def test_outer_join_chain_hot_key_parallelism_scales_with_shuffle_partitions(
    spark, skewed
):
    with changed_settings(
        spark, {**MANY_TASKS_CONF, "spark.sql.shuffle.partitions": "128"}
    ):
        hot_key_df = skewed.filter("key = 0")
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in join_outer_chain([hot_key_df], ["key"])
            .select(F.spark_partition_id())
            .collect()
        )
    assert partition_sizes.total() == hot_key_df.count() and len(partition_sizes) > 115


@pytest.mark.parametrize("rows", [100_000, 3_000_000])
def test_skew_detection_sample_does_not_grow_with_table_size(spark, rows):
    written_dfs = []
    with watching_stored_plans(written_dfs.append):
        sample_df = bounded_sample(
            spark.range(rows).toDF("row_id"), ["row_id"], one_in=16, most_rows=1_000
        )
    assert 850 < sample_df.count() < 1_150
    assert not any("Exchange" in physical_plan(df) for df in (*written_dfs, sample_df))


@pytest.mark.parametrize(("payment_rows", "line_rows"), [(3_000, 1), (1, 3_000)])
def test_salted_range_join_distributes_hot_key_on_either_side(
    spark, payment_rows, line_rows
):
    join_key_exprs = ["1 AS branch_code", "'7' AS codigo_cobranca"]
    payments_df = spark.range(payment_rows).selectExpr(
        *join_key_exprs, "id AS ledger_row_id", "DATE '2025-01-01' AS registered_on"
    )
    detail_df = spark.range(line_rows).selectExpr(
        *join_key_exprs, "id AS detail_row_id", "DATE '2025-01-08' AS paid_on"
    )
    with changed_settings(spark, MANY_TASKS_CONF):
        joined_df = salted_range_join(payments_df, detail_df, max_days_apart=7, salts=8)
        assert joined_df.count() == 3_000 and largest_task_share(joined_df) < 0.3


def test_overview_computes_distinct_names_once(spark, dirty_dir):
    written_dfs = []
    with watching_stored_plans(written_dfs.append):
        student_overview_job(spark, dirty_dir)
    overview_df = next(df for df in written_dfs if "Contratos_ativos" in df.columns)
    overview_df.collect()
    final_plan = physical_plan(overview_df).rpartition("\n+- == Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^]]*\bNome#", final_plan)) == 1


def test_connected_components_on_long_chain_star_and_cycle(spark):
    nodes = random.Random(1).sample(range(10_000), 1_500)
    chain = nodes[:1_000]
    star = nodes[1_000:1_490]
    cycle = nodes[1_490:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((max(star), node) for node in star),
    ]
    edges += zip(cycle, cycle[1:] + cycle[:1], strict=True)
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert sorted_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b")
    ) == sorted(expected)


def test_scan_prunes_columns_pushes_down_filters_and_parses_values_once(
    spark, dirty_dir
):
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(revenue_rollup_job(spark, dirty_dir))
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert scanned_columns == [
        "branch_code",
        "forma_pagamento",
        "data_pagamento",
        "estado",
        "valor",
    ]
    assert "EqualTo(estado,confirmado)" in plan
    assert plan.count("RLIKE(data_pagamento") == 1


def test_top_debtors_applies_partial_group_limit_before_shuffle(spark, dirty_dir):
    assert re.search(
        r"WindowGroupLimit .* 20, Partial",
        physical_plan(top_debtors_job(spark, dirty_dir)),
    )


def test_mark_conflicts_are_unaffected_by_high_status_cardinality(spark, dirty_dir):
    attendance_df = read_table(spark, dirty_dir, "attendance")
    extra_statuses_df = raw_table(
        spark,
        "attendance",
        "presente",
        *((f"status {number}",) for number in range(63)),
    )
    actual_df = attendance_mark_conflicts(attendance_df.union(extra_statuses_df))
    assert_same_result(actual_df, attendance_mark_conflicts(attendance_df))
