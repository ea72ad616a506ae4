"""Test that job results, or specified subsets of them, are invariant to irrelevant changes in the raw tables."""

from collections.abc import Mapping
from pathlib import Path

import pytest

from caderneta.catalog import get_all_jobs
from caderneta.schemas import TABLE_SCHEMAS
from tests.support import assert_same_result, run_sql, write_tables

JOBS = get_all_jobs()


def replaced(table: str, *replacements: str) -> dict[str, str]:
    return {table: f"SELECT * REPLACE ({', '.join(replacements)}) FROM {table}"}


def duplicate_rows_sql(table: str, *replacements: str) -> dict[str, str]:
    """Map `table` to a query that appends a copy of each row with a new `row_id` and `replacements` applied."""
    return {
        table: f"FROM {table} UNION ALL {replaced(table, 'row_id + 1000000000 AS row_id', *replacements)[table]}"
    }


def add_punctuation_sql(column: str) -> str:
    return rf"regexp_replace({column}, '([0-9])([0-9])', '(\1) \2-', 'g') AS {column}"


def write_modified_tables(
    source_dir: str, output_dir: Path, overrides: Mapping[str, str]
) -> str:
    tables = {
        name: run_sql(source_dir, overrides.get(name, f"FROM {name}")).to_pylist()
        for name in TABLE_SCHEMAS
    }
    return write_tables(output_dir, tables)


# Input change description -> (job name, SQL overrides by table, filter for the result rows to compare).
INVARIANCES = {
    "repeated enrollments": (
        "attendance_outside_enrollment",
        duplicate_rows_sql("enrollments"),
        "true",
    ),
    "rows behind a booking": (
        "room_double_bookings",
        duplicate_rows_sql("attendance", "'Ausente' AS presente"),
        "true",
    ),
    "later marks": (
        "rolling_class_attendance",
        duplicate_rows_sql("attendance", "'15/06/2025' AS data_aula"),
        "data_aula < DATE '2025-06-15'",
    ),
    "case, accents and spacing of names": (
        "duplicate_student_candidates",
        replaced(
            "enrollments",
            "' ' || replace(replace(nome, ' ', ' \t '), 'a', 'A' || chr(769)) AS nome",
        ),
        "true",
    ),
    "another branch's later debts": (
        "student_balance_sheet",
        duplicate_rows_sql(
            "debts", "-1 AS branch_code", "'31/12/9999' AS data_vencimento"
        ),
        "branch_code <> -1",
    ),
    "repeats and punctuation of phones": (
        "student_phone_list",
        replaced("enrollments", add_punctuation_sql("telefone"))
        | duplicate_rows_sql("debts", add_punctuation_sql("telefones")),
        "true",
    ),
    "further spellings and classes of a student": (
        "branch_scorecard",
        duplicate_rows_sql("enrollments", "nome || ' Jr' AS nome")
        | duplicate_rows_sql("attendance", "nome_turma || ' B' AS nome_turma"),
        "true",
    ),
}


@pytest.mark.parametrize("what", INVARIANCES)
def test_result_is_invariant_to_irrelevant_input_changes(
    spark, dirty_dir, tmp_path, what
):
    job_name, overrides, row_filter = INVARIANCES[what]
    data_dirs = dirty_dir, write_modified_tables(dirty_dir, tmp_path, overrides)
    before, after = (
        JOBS[job_name](spark, data_dir).filter(row_filter).toArrow()
        for data_dir in data_dirs
    )
    assert before.num_rows > 0
    assert_same_result(after, before)
