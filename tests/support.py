"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from caderneta.operators.skew import MIN_BLOCK_ROWS_CONF_KEY
from caderneta.schemas import TABLE_SCHEMAS
from caderneta.session import build_session
from caderneta.sources.stored import StoredTable

# Force small tables through the large-data code paths: shuffle joins, and groups split into blocks.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_BLOCK_ROWS_CONF_KEY: "4",
}


def local_session(
    shared_dir: Path | str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    spark = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": f"{shared_dir}/warehouse",
            **(settings or {}),
        }
    )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(str(shared_dir))
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopping_before_commit(name: str) -> Iterator[None]:
    """Raise `SimulatedCrash` after the named table's files are written but before they are committed."""
    original_commit = StoredTable.commit

    def commit_or_crash(table: StoredTable, *args, **kwargs) -> None:
        if table.name == name:
            raise SimulatedCrash(f"stopped before committing {name}")
        original_commit(table, *args, **kwargs)

    with mock.patch.object(StoredTable, "commit", commit_or_crash):
        yield


@contextmanager
def watching_stored_plans(look_at: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call `look_at` on each DataFrame before a write or checkpoint truncates its plan from the result's lineage."""

    def make_spy(method: Callable) -> Callable:
        def wrapper(instance, *args, **kwargs):
            look_at(instance._df if isinstance(instance, DataFrameWriter) else instance)
            return method(instance, *args, **kwargs)

        return wrapper

    targets = [
        *((DataFrameWriter, name) for name in ("parquet", "csv", "json")),
        (ClassicDataFrame, "checkpoint"),
    ]
    with ExitStack() as patches:
        for cls, name in targets:
            patches.enter_context(
                mock.patch.object(cls, name, make_spy(getattr(cls, name)))
            )
        yield


@contextmanager
def recording_reads() -> Iterator[set[tuple[str, str]]]:
    """Record every (table name, partition) pair opened through `StoredTable.read`."""
    original_read = StoredTable.read
    partitions_read = set()

    def read_and_record(
        table: StoredTable, parts: Iterable[object] | None = None
    ) -> DataFrame:
        parts = list(map(str, table.current.parts if parts is None else parts))
        partitions_read.update(
            (table.name, part) for part in parts if part in table.current.parts
        )
        return original_read(table, parts)

    with mock.patch.object(StoredTable, "read", read_and_record):
        yield partitions_read


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a raw Arrow table from partial rows, defaulting to sequential ids, branch 1 and nulls elsewhere."""
    full_rows = [
        {"row_id": index, "page_id": index, "branch_code": 1, **row}
        for index, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(full_rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def raw_table(spark: SparkSession, name: str, columns: str, *rows: tuple) -> DataFrame:
    """Build a raw DataFrame from values for the space-separated `columns`, using defaults for the rest."""
    return spark.createDataFrame(
        arrow_table(name, records(columns, *rows)), TABLE_SCHEMAS[name]
    )


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write every raw table to `data_dir` as Parquet and return the path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, query: str, **extra_tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in extra_tables.items():
            connection.register(name, table)
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(query).to_arrow_table()


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. AQE changes appear only after an action has run on `df` itself."""
    return df._jdf.queryExecution().executedPlan().toString()


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    return in_order(zip(*(column.to_pylist() for column in table.columns), strict=True))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        if isinstance(value, list | tuple):
            return True, [sort_key(item) for item in value]
        return value is not None, (
            float(f"{value:.9g}") if isinstance(value, float) else value
        )

    return sorted(rows, key=sort_key)


def assert_same_result(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in side.schema]
        for side in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        sorted_rows(actual), sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return found == wanted
