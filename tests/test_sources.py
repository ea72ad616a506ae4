"""Tests for stored tables, exports, landed responses and the shared directory. The malformed responses are synthetic."""

import csv
import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caderneta.errors import ConcurrentWriteError, FeedError, MissingTableError
from caderneta.session import materialize, get_shared_dir
from caderneta.sources.exports import export_csv, publish, read_csv, read_export
from caderneta.sources.feeds import build_branch_table, read_table
from caderneta.sources.keyed import KeyedTable
from caderneta.sources.landing import land_pages, read_landing, scan_report_json
from caderneta.sources.pages import validate_pages
from caderneta.sources.stored import (
    KEEP_VERSIONS_SETTING,
    DEFAULT_PART,
    StoredTable,
    read_dataset,
    scan_branches,
    write_dataset,
)
from tests.dirty_tables import TEXTS
from tests.support import (
    arrow_table,
    assert_same_result,
    changed_settings,
    raw_table,
    sorted_rows,
)

ROW = json.dumps(["cell"] * 10)


def test_feed_is_validated_against_declared_schema(spark, tmp_path):
    pq.write_table(
        arrow_table("debts", []).drop_columns("juro"), tmp_path / "debts.parquet"
    )
    with pytest.raises(FeedError, match="juro:string"):
        read_table(spark, str(tmp_path), "debts")


def test_branch_labels_must_be_unique(spark):
    with pytest.raises(FeedError, match="label"):
        build_branch_table(spark, {1: "A", 2: "A"})


def test_overwrite_does_not_affect_existing_readers(spark, root):
    old_df = write_dataset(spark.range(3), root, "t").read()
    table = write_dataset(old_df.filter("id > 0"), root, "t")
    assert sorted_rows(read_dataset(spark, root, "t")) == [(1,), (2,)]
    assert old_df.count() == 3
    superseded_dirs = {
        file.removeprefix("file://").rsplit("/", 1)[0] for file in old_df.inputFiles()
    }
    assert set(table.unused_folders()) == superseded_dirs


def test_failed_publish_preserves_previous_table_and_export(spark, root):
    publish(spark.range(2), root, "t")
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('stop')) AS id"
    )
    with pytest.raises(Exception, match="stop"):
        publish(failing_df, root, "t")
    with pytest.raises(FeedError):
        publish(spark.range(5), root, "t", export_drop=["misspelled"])
    assert (
        sorted_rows(read_dataset(spark, root, "t"))
        == sorted_rows(read_export(spark, root, "t"))
        == [(0,), (1,)]
    )


def test_missing_table_error_includes_table_name(spark, root):
    with pytest.raises(MissingTableError, match="'absent'"):
        read_dataset(spark, root, "absent")


def test_stale_writer_raises_concurrent_write_error(spark, root):
    stale_writer = StoredTable(spark, root, "t")
    write_dataset(spark.range(1), root, "t")
    with pytest.raises(ConcurrentWriteError):
        stale_writer.replace(spark.range(5))
    assert read_dataset(spark, root, "t").count() == 1


def test_cleanup_removes_only_superseded_versions_written_by_this_process(spark, root):
    other_run_dir = Path(root, "t", "v00000001-rows-of-another-run")
    other_run_dir.mkdir(parents=True)
    other_table = write_dataset(spark.range(1), root, "u")
    stale_writer = publish(spark.range(1), root, "t")
    with changed_settings(spark, {KEEP_VERSIONS_SETTING: "2"}):
        *_, previous_table, table = [
            publish(spark.range(num_rows), root, "t") for num_rows in (2, 3, 4)
        ]
    assert sorted(
        int(file.stem) for file in Path(root, "t", "_commits").glob("*.json")
    ) == [3, 4]
    assert set(table.unused_folders()) == {
        str(other_run_dir),
        *map(table.path, previous_table.current.folders),
    }
    assert [
        df.count()
        for df in (
            other_table.read(),
            previous_table.read(),
            read_export(spark, root, "t"),
        )
    ] == [1, 3, 4]
    with pytest.raises(ConcurrentWriteError):
        stale_writer.replace(spark.range(9))


def test_small_upserts_are_compacted_without_rewriting_large_base(spark, root):
    table = KeyedTable(spark, root, "t", ["id"], compact_after=3)
    table.replace(spark.range(50_000).withColumn("value", F.hash("id")))
    base_part = StoredTable(spark, root, "t").current.parts[DEFAULT_PART]
    for key in (0, 1, 1):
        table.upsert(
            spark.range(key, key + 1).withColumn("value", F.lit(7)),
            deleted=F.col("id") == 0,
        )
    parts = StoredTable(spark, root, "t").current.parts
    assert (len(parts), parts[DEFAULT_PART]) == (2, base_part)
    assert sorted_rows(table.read().filter("id < 2")) == [(1, 7)]


def test_branch_scan_reads_only_selected_partitions(spark, root):
    write_dataset(spark.range(-1, 3).toDF("branch_code"), root, "t", by="branch_code")
    selected_df = scan_branches(spark, root, "t", [-1, 2, 2, 77])
    assert sorted_rows(selected_df) == [(-1,), (2,)]
    assert sorted(Path(file).parent.name for file in selected_df.inputFiles()) == [
        "part=-1",
        "part=2",
    ]


def test_partitioned_write_does_not_sort_or_shuffle(spark, root):
    write_dataset(
        spark.range(1_000, numPartitions=1).withColumn("branch", F.col("id") % 5),
        root,
        "t",
        by="branch",
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan and "Exchange" not in plan
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_task_can_write_more_partitions_than_max_concurrent_writers(spark, root):
    df = spark.range(700, numPartitions=1).withColumn("branch", F.col("id") % 70)
    table = write_dataset(df, root, "t", by="branch")
    assert sorted_rows(table.read()) == sorted_rows(df)
    assert sorted_rows(table.read([0, 69])) == sorted_rows(
        df.filter("branch IN (0, 69)")
    )


def test_upserts_replace_and_delete_by_key_across_compactions(spark, root):
    table = KeyedTable(spark, root, "t", ["key"], compact_after=3)
    expected_by_key = {}
    for changes in (
        {1: [1, 2], None: [3], 4: []},
        {1: [5]},
        {None: [], 2: [6]},
        {None: [7]},
        {2: [], 4: [8, 8]},
    ):
        rows = [
            (key, value)
            for key, values in changes.items()
            for value in values or [None]
        ]
        table.upsert(
            spark.createDataFrame(rows, "key int, value int"),
            deleted=F.col("value").isNull(),
        )
        expected_by_key.update(changes)
        expected_rows = [
            (key, value) for key, values in expected_by_key.items() for value in values
        ]
        assert sorted(sorted_rows(table.read()), key=str) == sorted(
            expected_rows, key=str
        )
    assert len(StoredTable(spark, root, "t").current.parts) == 2


def test_export_round_trips_special_characters_as_standard_csv(spark, tmp_path):
    rows = [
        (index, text, date(1500, 1, 2)) for index, text in enumerate([*TEXTS, "", None])
    ]
    df = spark.createDataFrame(rows, "place int, text string, day date")
    export_csv(df, str(tmp_path / "csv"), order=["place"])
    assert_same_result(read_csv(spark, str(tmp_path / "csv"), df.schema), df)
    exported_texts = []
    for file in sorted((tmp_path / "csv").glob("*.csv")):
        with file.open(newline="", encoding="utf-8") as csv_file:
            exported_texts += [record["text"] for record in csv.DictReader(csv_file)]
    assert exported_texts == [*TEXTS, "", ""]


def test_validate_pages_classifies_response_bodies(spark):
    expected = {
        **dict.fromkeys(
            [
                None,
                "",
                "<html>",
                '{"aaData": []',
                '{"aaData": []} x',
                '[{"aaData": []}]',
                "null",
                "{},{}",
            ],
            ("not_json", None, None),
        ),
        **dict.fromkeys(
            [
                '{"aaData": []}], "x": [1',
                '{"aaData": []}], "closed": true} <html>',
                "{1: 2}",
                '{"a": 01}',
            ],
            ("not_json", None, None),
        ),
        '{"aaData": 5, "e":1, "e":2}': ("no_data", None, None),
        f'{{"aaData": [{ROW}, {{"e":1, "e":2}}]}}': ("wrong_width", 2, 1),
        **dict.fromkeys(
            ["{}", '{"aaData": null}', '{"aaData": "[]"}', '{"AADATA": []}'],
            ("no_data", None, None),
        ),
        '\n{"x": {"aaData": 1},\n"aaData": [ ]}\n': ("empty", 0, 0),
        f'{{"aaData": [{ROW}, [], null]}}': ("wrong_width", 3, 2),
        f'{{"aaData": [{ROW}, {json.dumps(ROW)}, 5]}}': ("wrong_width", 3, 2),
        f'{{"aaData": [{ROW}, {ROW}]}}': ("ok", 2, 0),
    }
    validated_df = validate_pages(
        raw_table(
            spark,
            "report_pages",
            "feed body",
            *(("enrollments", body) for body in expected),
        )
    )
    actual_rows = sorted_rows(validated_df, "body", "verdict", "row_count", "bad_rows")
    assert {body: tuple(rest) for body, *rest in actual_rows} == expected


def test_unquoted_json_values_preserve_original_text(spark):
    unquoted_values = [
        "12345678.90",
        "0.0005",
        "-0",
        "1E+2",
        "123456789012345678901234.5",
        "false",
        '[1.50,{"a":2}]',
    ]
    row = ", ".join([*unquoted_values, json.dumps('1.50, "2.50"] \\'), "null", "7 "])
    bodies = [
        f'{{"n": 1.0, "aaData": [[{row}]]}}',
        f'{{"aaData": 5, "aaData": [[{row}]]}}',
    ]
    validated_df = validate_pages(
        raw_table(
            spark,
            "report_pages",
            "feed body",
            *(("enrollments", body) for body in bodies),
        )
    )
    assert (
        sorted_rows(validated_df, "verdict", "rows")
        == [("ok", [[*unquoted_values, '1.50, "2.50"] \\', None, "7"]])] * 2
    )


def test_landing_round_trips_all_pages_unchanged(spark, dirty_dir, root):
    pages_df = read_table(spark, dirty_dir, "report_pages")
    assert_same_result(read_landing(spark, land_pages(pages_df, root)), pages_df)


def test_scan_reads_single_response_files_and_reports_invalid_page_in_strict_mode(
    spark, tmp_path
):
    partition_dir = tmp_path / "feed=enrollments/branch_code=7/run_date=2025-06-30"
    partition_dir.mkdir(parents=True)
    cells = ["é\n", "", None, 12, True, *"abcde"]
    (partition_dir / "0041.json").write_text(json.dumps({"aaData": [cells]}, indent=2))
    (partition_dir / "0042.json").write_text("<html>")
    assert sorted_rows(scan_report_json(spark, str(tmp_path), "responses")) == [
        (
            41,
            0,
            "enrollments",
            7,
            date(2025, 6, 30),
            ["é\n", "", None, "12", "true", *"abcde"],
        )
    ]
    with pytest.raises(FeedError, match="'page_id': 42"):
        scan_report_json(spark, str(tmp_path), "responses", strict=True)


def test_shared_dir_must_be_configured_on_cluster():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_shared_dir(configured_session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_materialize_writes_to_shared_dir_instead_of_caching_on_executors(
    spark, tmp_path
):
    pq.write_table(arrow_table("debts", [{}, {}]), tmp_path / "debts.parquet")
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_paths = set(checkpoint_dir.iterdir())
    materialized_df = materialize(read_table(spark, str(tmp_path), "debts"))
    (tmp_path / "debts.parquet").write_bytes(b"")
    assert set(checkpoint_dir.iterdir()) - existing_paths
    assert (materialized_df.is_cached, materialized_df.count()) == (False, 2)
