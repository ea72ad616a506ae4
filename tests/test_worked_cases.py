"""Test each analytical job on a small input against the hand-calculated result in `worked_cases`."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from caderneta.catalog import get_all_jobs
from caderneta.schemas import TABLE_SCHEMAS
from tests.support import assert_same_result, write_tables
from tests.worked_cases import CASES


def parse_table(text: str, schema: pa.Schema) -> pa.Table:
    def parse_cell(cell: str, data_type: pa.DataType):
        if not cell or pa.types.is_string(data_type):
            return {"": None, "''": ""}.get(cell, cell)
        if pa.types.is_floating(data_type):
            return float(Fraction(cell))
        return {pa.date32(): date.fromisoformat, pa.bool_(): "true".__eq__}.get(
            data_type, int
        )(cell)

    header, *lines = text.strip().splitlines()
    fields = [schema.field(name) for name in header.split()]
    rows = []
    for line in lines:
        repeat_count, cells = re.fullmatch(r"\s*(?:(\d+)x )?(.*)", line).groups("1")
        pairs = zip(fields, cells.split("|"), strict=True)
        rows += [
            {field.name: parse_cell(cell.strip(), field.type) for field, cell in pairs}
        ] * int(repeat_count)
    return pa.Table.from_pylist(rows, pa.schema(fields))


@pytest.fixture(scope="module")
def worked(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    jobs = get_all_jobs()
    base_dir = tmp_path_factory.mktemp("worked")

    def run_case(name: str) -> pa.Table:
        inputs = {
            table: text for table, text in CASES[name].items() if table in TABLE_SCHEMAS
        }
        parsed = {
            table: parse_table(text, to_arrow_schema(TABLE_SCHEMAS[table]))
            for table, text in inputs.items()
        }
        tables = {table: rows.to_pylist() for table, rows in parsed.items()}
        return (
            jobs[name](spark, write_tables(base_dir / name, tables))
            .where(CASES[name].get("where", "true"))
            .toArrow()
        )

    selected_cases = [
        item.callspec.params["name"]
        for item in request.session.items
        if "worked" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_case, name) for name in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_expected_result(worked, name):
    result = worked[name].result()
    expected = parse_table(CASES[name]["gives"], result.schema)
    assert_same_result(result.select(expected.column_names), expected)
