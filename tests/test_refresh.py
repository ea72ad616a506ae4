"""Tests for error handling in the report refresh. The malformed responses and values are synthetic."""

import json
from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from caderneta import cli
from caderneta.errors import FeedError, MissingTableError
from caderneta.operators.bounded import broadcast_if_small
from caderneta.plans.history.publications import changes_table_name, extend_change_log
from caderneta.plans.reports import intake
from caderneta.plans.reports import run as tables
from caderneta.plans.reports.intake import INGEST_TABLE
from caderneta.plans.reports.refresh import PUBLISHED_TABLES, refresh_reports
from caderneta.sources.exports import read_export
from caderneta.sources.feeds import build_branch_table
from caderneta.sources.landing import land_pages
from caderneta.sources.stored import StoredTable, read_dataset
from tests.small_school import (
    BRANCHES,
    FEEDS,
    build_response_body,
    write_landing_page,
    write_all_landing_pages,
)
from tests.support import (
    SimulatedCrash,
    in_order,
    physical_plan,
    raw_table,
    sorted_rows,
    stopping_before_commit,
    watching_stored_plans,
)

LATER_DATE = "2019-04-08"


@pytest.fixture
def landing(tmp_path):
    return write_all_landing_pages(tmp_path / "landing")


@pytest.fixture
def refresh(spark, landing, root):
    return partial(
        refresh_reports, spark, str(landing), root, BRANCHES, layout="responses"
    )


def test_malformed_fetch_falls_back_and_empty_fetch_yields_no_rows(
    spark, landing, root, refresh
):
    write_landing_page(landing, "debts", 1, "<html>", LATER_DATE)
    write_landing_page(
        landing, "debts", 2, build_response_body("debts", []), LATER_DATE
    )
    assert refresh(jobs=["debts"]) == ["debts"]
    assert sorted_rows(read_dataset(spark, root, tables.DEBTS), "Unidade") == [
        ("A",),
        ("A",),
    ]

    refresh(jobs=["receivables"])
    assert sorted_rows(
        read_dataset(spark, root, tables.INVALID_PAGES), "feed", "verdict", "body"
    ) == [("debts", "not_json", "<html>")]


def test_default_payment_account_is_configurable(spark, root, refresh):
    refresh(jobs=["payments"], default_account="Banco")
    assert sorted_rows(read_dataset(spark, root, tables.PAYMENTS), "Conta") == [
        ("",),
        ("Banco",),
        *[("Caixa",)] * 3,
    ]


def test_invalid_ledger_rows_are_quarantined(spark, landing, root, refresh):
    write_landing_page(
        landing,
        "payment_ledger",
        1,
        build_response_body(
            "payment_ledger", [{"codigo_cobranca": "5", "valor": "1.234,50"}]
        ),
    )
    refresh(jobs=["payments"])
    assert sorted_rows(
        read_dataset(spark, root, tables.BAD_LEDGER_ROWS), "Unidade", "valor"
    ) == [("A", "1.234,50")]
    assert read_dataset(spark, root, tables.PAYMENTS).count() == 5


@pytest.mark.parametrize(
    ("body", "message"),
    [
        ("{", "not sound"),
        (build_response_body("debts", [{"valor_divida": "isento"}]), "isento"),
    ],
)
def test_strict_refresh_fails_before_publishing(
    spark, landing, root, refresh, body, message
):
    write_landing_page(landing, "debts", 1, body)
    with pytest.raises(FeedError, match=message):
        refresh(strict=True)
    assert not any(StoredTable(spark, root, name).exists for name in PUBLISHED_TABLES)


def test_strict_refresh_ignores_unlisted_branches(spark, landing, root, refresh):
    write_landing_page(landing, "debts", 3, "{")
    write_landing_page(
        landing, "debts", 3, build_response_body("debts", [{"valor_divida": "isento"}])
    )
    assert refresh(jobs=["debts"], strict=True) == ["debts"]
    assert sorted_rows(
        read_dataset(spark, root, tables.INVALID_PAGES), "branch_code", "body"
    ) == [(3, "{")]


def test_empty_file_is_quarantined_and_fails_strict_refresh_until_replaced(
    spark, landing, root, refresh
):
    write_landing_page(landing, "debts", 1, "")
    with pytest.raises(FeedError, match="'page_id': 13"):
        refresh(jobs=["debts"], strict=True)
    quarantine_df = read_dataset(spark, root, tables.INVALID_PAGES)
    assert sorted_rows(quarantine_df, "page_id", "verdict", "body") == [
        (13, "not_json", "")
    ]

    next(landing.rglob("13.json")).write_text(
        build_response_body("debts", [{"valor_divida": "1"}])
    )
    refresh(jobs=["debts"], strict=True)
    assert read_dataset(spark, root, tables.INVALID_PAGES).isEmpty()
    assert read_dataset(spark, root, tables.DEBTS).count() == 4


def test_incremental_refresh_parses_only_new_files_without_shuffling_bodies(
    spark, landing, root, refresh
):
    refresh(jobs=["debts"])
    write_landing_page(
        landing,
        "debts",
        1,
        build_response_body("debts", [{"valor_divida": "1"}]),
        LATER_DATE,
    )
    write_landing_page(landing, "debts", 2, "<html>", LATER_DATE)
    written_dfs = []
    with watching_stored_plans(written_dfs.append):
        refresh(jobs=["debts"])
    (parsed_df,) = (
        df
        for df in written_dfs
        if any(str(landing) in file for file in df.inputFiles())
    )
    (published_df,) = (
        df
        for df in written_dfs
        if "ValorDivida" in df.columns and INGEST_TABLE in df.inputFiles()[0]
    )
    assert sorted(Path(file).name for file in parsed_df.inputFiles()) == [
        "13.json",
        "14.json",
    ]
    assert "hashpartitioning" not in physical_plan(parsed_df) + physical_plan(
        published_df
    )
    assert sorted_rows(
        read_dataset(spark, root, tables.DEBTS), "Unidade", "ValorDivida"
    ) == [("A", "1"), ("B", None)]


def test_unquoted_and_very_large_amounts_preserve_precision(
    spark, landing, root, refresh
):
    amounts = {
        "5": "999999999999999.99",
        "6": "-999999999999999.98",
        "7": "12345678.90",
    }
    ledger_rows = [
        {"codigo_cobranca": code, "valor": amount, "estado": "confirmado"}
        for code, amount in amounts.items()
    ]
    write_landing_page(
        landing,
        "payment_ledger",
        1,
        build_response_body("payment_ledger", ledger_rows).replace(
            '"12345678.90"', "12345678.90"
        ),
    )
    detail_rows = [{"codigo_cobranca": code, "codigo_aluno": "77"} for code in "56"]
    write_landing_page(
        landing, "payment_detail", 1, build_response_body("payment_detail", detail_rows)
    )
    refresh()
    payments_df = read_dataset(spark, root, tables.PAYMENTS)
    assert sorted_rows(payments_df.filter("CodigoCobranca = 7"), "Valor") == [
        (Decimal("12345678.9"),)
    ]
    assert sorted_rows(
        read_dataset(spark, root, tables.OVERVIEW).filter("CodigoAluno = 77"),
        "Valor_Pago",
    ) == [(0.01,)]


def test_payments_can_be_filtered_by_date_range_and_exported_by_descending_code(
    spark, root, refresh
):
    refresh(
        jobs=["payments"],
        payment_dates=(date(2019, 2, 5), date(2019, 3, 1)),
        sort_payments=True,
    )
    exported_df = read_export(spark, root, tables.PAYMENTS).select(
        "CodigoCobranca", "CodigoAluno", "Valor"
    )
    assert exported_df.collect() == [("3", "11", 999.0), ("2", None, 150.5)]


def test_in_order_refresh_runs_jobs_sequentially(spark, root, refresh):
    with stopping_before_commit(tables.DEBTS), pytest.raises(SimulatedCrash):
        refresh(in_order=True)
    assert [
        name for name in PUBLISHED_TABLES if StoredTable(spark, root, name).exists
    ] == [tables.PAYMENTS]


def test_change_log_counts_duplicates_and_updates_incrementally(spark, landing, root):
    extend_log = partial(
        extend_change_log,
        spark,
        str(landing),
        root,
        build_branch_table(spark, BRANCHES),
        "responses",
    )
    initial_entries = sorted_rows(extend_log().read())
    unchanged_row, changed_row = FEEDS["debts"][:2]
    write_landing_page(
        landing,
        "debts",
        1,
        build_response_body(
            "debts",
            [unchanged_row, unchanged_row, {**changed_row, "valor_divida": "50.0"}],
        ),
        LATER_DATE,
    )
    change_log = extend_log()
    assert extend_log().current == change_log.current

    entries = sorted_rows(change_log.read())
    previous_run_date = date(2019, 4, 1)
    assert entries[:16] == initial_entries and all(
        entry[3:] == (None, entry[4], entry[4], 0) for entry in initial_entries
    )
    assert [entry[1:] for entry in entries[16:] if entry[5] or entry[6]] == [
        (tables.DEBTS, "A", previous_run_date, 3, 2, 1),
        (tables.OVERVIEW, "A", previous_run_date, 4, 1, 1),
    ]
    assert all(
        new[4] == old[4] + new[5] - new[6]
        for old, new in zip(initial_entries, entries[16:], strict=True)
    )
    changes_df = StoredTable(spark, root, changes_table_name(tables.DEBTS)).read(
        [LATER_DATE]
    )
    assert sorted_rows(changes_df, "ValorDivida", "copies") == [
        ("200.00", 1),
        ("50.0", 1),
        ("50.00", -1),
    ]


def test_change_log_carries_row_counts_forward_without_rescanning_tables(
    spark, landing, root
):
    def extend_log(*branch_rows: tuple) -> StoredTable:
        branches_df = broadcast_if_small(
            spark.createDataFrame(branch_rows, "branch_code long, unidade string")
        )
        return extend_change_log(spark, str(landing), root, branches_df, "responses")

    def record_input_files(df: DataFrame) -> None:
        if "previous_run" in df.columns:
            input_files.extend(df.inputFiles())

    input_files = []
    with watching_stored_plans(record_input_files):
        extend_log((1, "A"), (1, "A"), (2, None))
        write_landing_page(
            landing, "debts", 1, build_response_body("debts", []), LATER_DATE
        )
        write_landing_page(
            landing,
            "receivables",
            1,
            build_response_body("receivables", [{}, {}]),
            LATER_DATE,
        )
        change_log = extend_log((1, "A"), (2, "B"), (3, None))
    assert input_files and not [
        path for path in input_files if "/publications/" in path
    ]

    read_published = partial(read_dataset, spark, f"{root}/publications/1")
    labels = {
        name: sorted_rows(read_published(name), "Unidade") for name in PUBLISHED_TABLES
    }
    expected_counts = [
        (name, label, labels[name].count((label,)))
        for name in labels
        for label in ("A", "B", None)
    ]
    assert sorted_rows(
        change_log.read([LATER_DATE]), "table_name", "unidade", "row_count"
    ) == in_order(expected_counts)


def test_current_fetches_use_scan_filter_and_fall_back_to_semi_join_above_limit(
    spark, tmp_path, root, monkeypatch
):
    def build_page(
        page_id: int, branch_code: int | None, day: int, *amounts: str | None
    ) -> tuple:
        body = build_response_body(
            "debts", [{"valor_divida": amount} for amount in amounts]
        )
        return page_id, "debts", branch_code, date(2019, 4, day), body

    earlier_pages = [
        build_page(1, 1, 1, "replaced"),
        build_page(2, 2, 1, "kept"),
        build_page(3, 3, 1, "emptied"),
    ]
    later_pages = [
        *[build_page(4, 1, 8, "new", None)] * 2,
        build_page(5, 3, 8),
        build_page(6, 4, 8, "unlisted"),
        build_page(7, None, 8, "nobody's"),
    ]
    pages_df = raw_table(
        spark,
        "report_pages",
        "page_id feed branch_code run_date body",
        *earlier_pages,
        *later_pages,
    )
    feeds = ["debts", "receivables"]
    branches_df = build_branch_table(spark, {1: "A", 2: "B", 3: "C"})
    ingested = intake.ingest_new_files(
        spark, land_pages(pages_df), "bundles", root, feeds
    )

    def check_feeds_and_get_debts_plan() -> str:
        feed_dfs = ingested.current_feeds(feeds, branches_df)
        assert sorted_rows(feed_dfs["debts"], "branch_code", "valor_divida") == [
            (1, None),
            (1, "new"),
            (2, "kept"),
        ]
        assert feed_dfs["receivables"].isEmpty()
        return physical_plan(feed_dfs["debts"])

    assert "LeftSemi" not in check_feeds_and_get_debts_plan()
    monkeypatch.setattr(intake, "FILTERED_FETCHES", 2)
    assert "LeftSemi" in check_feeds_and_get_debts_plan()


def test_strict_refresh_can_be_retried_after_newer_run_replaces_invalid_run(
    spark, landing, root, refresh
):
    write_landing_page(landing, "debts", 1, "{")
    with pytest.raises(FeedError, match="not sound"):
        refresh(jobs=["debts"], strict=True, run_id="monday")
    write_landing_page(
        landing,
        "debts",
        1,
        build_response_body("debts", [{"valor_divida": "1"}]),
        LATER_DATE,
    )
    refresh(
        jobs=["debts"],
        strict=True,
        run_id="monday",
        since=date.fromisoformat(LATER_DATE),
    )
    assert sorted_rows(read_dataset(spark, root, tables.DEBTS), "ValorDivida") == [
        ("1",)
    ]


def test_overview_error_lists_missing_tables(refresh):
    with pytest.raises(
        MissingTableError,
        match="det_alunos_curso.*frequencia_sum.*cobranca.*dividas.*cobros",
    ):
        refresh(jobs=["overview"])


def test_interrupted_refresh_resumes_without_rerunning_completed_jobs(
    spark, root, refresh
):
    with stopping_before_commit(tables.RECEIVABLES), pytest.raises(SimulatedCrash):
        refresh(run_id="monday")
    assert not StoredTable(spark, root, tables.RECEIVABLES).exists

    assert refresh(run_id="monday") == ["receivables", "overview"]
    assert refresh(run_id="monday") == []
    assert {
        StoredTable(spark, root, name).current.version
        for name in [*PUBLISHED_TABLES, INGEST_TABLE]
    } == {1}
    assert read_dataset(spark, root, tables.OVERVIEW).count() == 7

    refresh(jobs=["debts"])
    assert refresh(jobs=["overview"], run_id="monday") == ["overview"]


@pytest.mark.usefixtures("spark")
def test_cli_refresh_and_locate(landing, root, capsys):
    cli.main(
        f"refresh --landing {landing} --out {root} --branch 1=A --layout responses --jobs debts".split()
    )
    assert capsys.readouterr().out == "Ran: debts\n"
    cli.main(["locate", tables.DEBTS, "--out", root])
    assert json.loads(capsys.readouterr().out)["csv"].startswith(
        f"{root}/{tables.DEBTS}/v00000001"
    )
    with pytest.raises(SystemExit, match="no stored table 'cobros'"):
        cli.main(["locate", tables.RECEIVABLES, "--out", root])


def test_cli_list_and_run(spark, dirty_dir, root, capsys):
    cli.main(["list"])
    assert "The largest debtors of each branch" in capsys.readouterr().out
    cli.main(
        ["run", "top_debtors", "--data", dirty_dir, "--out", root, "--places", "1"]
    )
    assert set(
        sorted_rows(read_dataset(spark, root, "results/top_debtors"), "place")
    ) == {(1,)}
