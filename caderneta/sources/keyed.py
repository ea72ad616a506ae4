"""Merge-on-read upserts into a stored table. Write cost scales with the changes rather than the table size."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from caderneta.operators.joins import lookup_join
from caderneta.sources.stored import DEFAULT_PART, StoredTable

_METADATA_FIELDS = [
    StructField("_version", IntegerType()),
    StructField("_deleted", BooleanType()),
]


class KeyedTable:
    """A stored table in which each upsert replaces all existing rows for the incoming keys.

    An upsert writes only its own rows, as a new part; reads return the latest rows for each key. After `compact_after`
    upserts accumulate, the newest parts are compacted into one. An older part is included only if the newer parts total
    at least half its size, so each row is rewritten a logarithmic number of times and a large base part only rarely.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        keys: Sequence[str],
        compact_after: int = 32,
    ):
        self._table = StoredTable(spark, root, name)
        self._keys = list(keys)
        self._compact_after = compact_after

    @property
    def exists(self) -> bool:
        """Whether the table exists."""
        return self._table.exists

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata recorded by the latest commit."""
        return self._table.current.notes

    def read(self) -> DataFrame:
        """Return the latest rows for each key, excluding tombstones."""
        return (
            self._newest(list(self._table.current.parts))
            .filter(~F.col("_deleted"))
            .drop("_version", "_deleted")
        )

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        self._table.create_if_missing(StructType([*schema, *_METADATA_FIELDS]))

    def replace(self, rows: DataFrame, **metadata: Any) -> None:
        """Overwrite the table with `rows`."""
        self._table.replace(self._stamp(rows, F.lit(False)), **metadata)

    def upsert(
        self, changes: DataFrame, deleted: Column | None = None, **metadata: Any
    ) -> None:
        """Upsert `changes` by key. Rows matching `deleted` are tombstones that only remove the key's existing rows."""
        versioned = self._stamp(changes, F.lit(False) if deleted is None else deleted)
        if not self._table.current.parts:
            self._table.replace(versioned.filter(~F.col("_deleted")), **metadata)
            return
        self._table.put(
            f"upsert-{self._table.current.version + 1}", versioned, **metadata
        )
        if len(self._upserts()) >= self._compact_after:
            self._compact(metadata)

    def _compact(self, metadata: dict[str, Any]) -> None:
        older_parts = list(self._table.current.parts)
        parts_to_merge = []
        total_size = 0
        while older_parts and (
            len(parts_to_merge) < 2
            or self._table.part_size(older_parts[-1]) <= 2 * total_size
        ):
            parts_to_merge.insert(0, older_parts.pop())
            total_size += self._table.part_size(parts_to_merge[0])
        if older_parts:
            self._table.put(
                parts_to_merge[-1],
                self._newest(parts_to_merge),
                instead_of=parts_to_merge,
                **metadata,
            )
        else:
            self.replace(self.read(), **metadata)

    def _newest(self, parts: list[str]) -> DataFrame:
        """Return the latest rows for each key, including tombstones. `parts` must be ordered oldest first."""
        rows = self._table.read(parts)
        if len(parts) < 2:
            return rows
        latest_versions = (
            self._table.read(parts[1:])
            .groupBy(*self._keys)
            .agg(F.max("_version").alias("_newest"))
        )
        joined = lookup_join(rows, latest_versions, self._keys)
        return joined.filter(
            F.col("_version") == F.coalesce("_newest", "_version")
        ).drop("_newest")

    def _upserts(self) -> list[str]:
        return [part for part in self._table.current.parts if part != DEFAULT_PART]

    def _stamp(self, rows: DataFrame, deleted: Column) -> DataFrame:
        version = F.lit(self._table.current.version + 1)
        return rows.withColumns(
            {"_version": version, "_deleted": deleted.eqNullSafe(True)}
        )
