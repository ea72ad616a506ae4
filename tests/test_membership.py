"""Test that membership flags are exact regardless of filter saturation and that wide rows are not shuffled."""

import re

import pytest

from caderneta.operators.membership import flag_members
from caderneta.plans.students.erasure import former_student_erasure_job
from tests.support import physical_plan, sorted_rows, watching_stored_plans

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize(
    "limits",
    [{}, {"max_words": 1}, {"max_words": 12, "max_strays": 0}],
    ids=["roomy", "full", "many strays"],
)
def test_flags_are_exact_for_duplicate_rows_and_null_keys(spark, limits):
    base_df = spark.range(2_000).selectExpr(
        "id AS row_id", "nullif(CAST(id % 1000 AS int), 3) AS key"
    )
    duplicated_df = base_df.union(base_df)
    members_df = spark.range(0, 1_200, 3).toDF("key")
    expected = [
        (row_id, key, key is not None and key % 3 == 0)
        for row_id, key in sorted_rows(duplicated_df)
    ]
    assert (
        sorted_rows(flag_members(duplicated_df, members_df, ["key"], "found", **limits))
        == expected
    )


def test_erasure_writes_feeds_without_shuffle(spark, dirty_dir):
    materialized_dfs = []
    with watching_stored_plans(materialized_dfs.append):
        former_student_erasure_job(spark, dirty_dir)
    plans = [physical_plan(df) for df in materialized_dfs if "erased" in df.columns]
    assert len(plans) == 4
    assert not any(re.search(r"\bExchange", plan) for plan in plans)
