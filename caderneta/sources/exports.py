"""Write CSV exports for spreadsheet users, and publish tables together with their exports."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, StructType

from caderneta.errors import MissingTableError
from caderneta.functions import ColumnLike
from caderneta.operators.columns import cast_decimals_to_double, drop_columns
from caderneta.operators.ordering import sort_report
from caderneta.sources.stored import DEFAULT_PART, StoredTable

# Quotes are escaped by doubling and whitespace is preserved. Null is an empty field; an empty string is quoted.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark's CSV reader distinguishes "" from an empty field only when `nullValue` is non-empty.
_NULL_MARKER = "\uffff\ufffe"


def export_csv(
    df: DataFrame,
    path: str,
    order: Sequence[ColumnLike] = (),
    partition_by: str | None = None,
) -> None:
    """Write CSV files with a header to a new directory, optionally partitioned by the `partition_by` column.

    Within each directory, rows are sorted by `order` when the files are read in name order.
    """
    partition_columns = [f"for_{partition_by}"] if partition_by else []
    rows = df.withColumns({column: F.col(partition_by) for column in partition_columns})
    if partition_columns or order:
        rows = sort_report(rows, [*partition_columns, *order])
    rows.write.options(**_CSV_DIALECT).partitionBy(*partition_columns).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `export_csv` losslessly."""
    reader = spark.read.options(
        **_CSV_DIALECT, multiLine=True, nullValue=_NULL_MARKER, recursiveFileLookup=True
    )
    return reader.schema(schema).csv(path, mode="FAILFAST")


def publish(
    df: DataFrame,
    root: str,
    name: str,
    export_drop: Sequence[str] = (),
    export_order: Sequence[ColumnLike] = (),
    export_by: str | None = None,
    **metadata: Any,
) -> StoredTable:
    """Replace a stored table and its CSV export in a single commit so they stay consistent.

    The export is built from the written table, so `df` is evaluated only once. It omits the `export_drop`
    columns, casts decimals to doubles, and is sorted by `export_order` and partitioned by `export_by`.
    """
    table = StoredTable(df.sparkSession, root, name)
    staged_dir = table.stage(df)
    export_dir = table.new_folder("csv")
    export_df = drop_columns(
        df.sparkSession.read.schema(df.schema).parquet(table.path(staged_dir)),
        export_drop,
    )
    export_csv(
        cast_decimals_to_double(export_df),
        table.path(export_dir),
        export_order,
        export_by,
    )
    table.commit(
        {DEFAULT_PART: staged_dir},
        df.schema,
        {**metadata, "withheld": list(export_drop)},
        export_dir,
    )
    return table


def read_export(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a published table's current CSV export using the schema it was written with."""
    table = StoredTable(spark, root, name)
    if table.current.export is None:
        raise MissingTableError(f"The table '{name}' under {root} has no export")
    schema = StructType()
    for field in table.schema:
        if field.name not in table.current.notes["withheld"]:
            schema.add(
                field.name,
                (
                    DoubleType()
                    if isinstance(field.dataType, DecimalType)
                    else field.dataType
                ),
            )
    return read_csv(spark, table.path(table.current.export), schema)
