"""Versioned Parquet tables with atomic commits.

Spark's `overwrite` mode deletes a table before writing its replacement, so a failed job loses both versions.
Here each write is staged in a new folder, and a small JSON commit then lists the folders that make up the table.
Readers see the snapshot before or after a commit, never a partial write. A table supports one writer at a time.

Nothing is deleted unless `KEEP_VERSIONS_SETTING` is set, and then only files written by the current process.
A retention policy can use `StoredTable.unused_folders` to find unreferenced folders from earlier runs.
"""

import json
import logging
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caderneta.errors import ConcurrentWriteError, MissingTableError
from caderneta.functions import ColumnLike, as_column
from caderneta.session import default_settings
from caderneta.sources.files import Folder

logger = logging.getLogger(__name__)

# Partition name used for unpartitioned tables.
DEFAULT_PART = "all"
# When set to n, `StoredTable.remove_superseded(n)` runs after each commit.
KEEP_VERSIONS_SETTING = "spark.caderneta.keepVersions"

# By default, Spark sorts all of a task's rows before a partitioned write. With this setting it keeps one writer open
# per partition instead, and sorts only the remaining rows once a task reaches this many writers.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}
# Each open Parquet writer buffers a row group, so use small row groups when many writers may be open.
_SMALL_ROW_GROUPS = {"parquet.block.size": str(8 << 20)}

_COMMITS = "_commits"
_PART = "part"


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version.

    `parts` maps each partition name, such as a branch, to its folder. `notes` holds the writer's progress metadata,
    which is committed atomically with the data. Metadata too large to inline is staged like data, with its folder
    stored in `notes["progress"]`.
    """

    version: int = 0
    schema: dict[str, Any] | None = None
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    export: str | None = None

    @property
    def folders(self) -> set[str]:
        """The top-level folders referenced by this commit."""
        return {
            name.split("/")[0]
            for name in [*self.parts.values(), self.export, self.notes.get("progress")]
            if name
        }


class StoredTable:
    """The table `name` under `root`, as of the latest commit at construction time."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark, self.name = spark, name
        self._folder = Folder(spark, f"{root}/{name}")
        latest = self._folder.last_name(f"{_COMMITS}/*.json")
        self.current = self._read_commit(f"{_COMMITS}/{latest}") if latest else Commit()

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self.current.version > 0

    @property
    def schema(self) -> StructType:
        """The table schema. Raises `MissingTableError` if the table does not exist."""
        if not self.exists:
            raise MissingTableError(
                f"There is no stored table '{self.name}' at {self._folder.path}"
            )
        return StructType.fromJson(self.current.schema)

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        schema = self.schema
        partition_folders = self.current.parts
        selected = (
            partition_folders
            if partitions is None
            else dict.fromkeys(map(str, partitions))
        )
        paths = [
            self.path(partition_folders[partition])
            for partition in selected
            if partition in partition_folders
        ]
        if not paths:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
            return self.spark.createDataFrame([], schema.toNullable()).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists:
            self.commit({}, schema, {})

    def replace(
        self, df: DataFrame, by: ColumnLike | None = None, **notes: Any
    ) -> None:
        """Overwrite the table with `df`, partitioned on `by` if given."""
        self.commit(
            {DEFAULT_PART: self.stage(df)} if by is None else self._stage_by(df, by),
            df.schema,
            notes,
        )

    def put(
        self,
        partition: str,
        df: DataFrame,
        instead_of: Iterable[str] = (),
        **notes: Any,
    ) -> None:
        """Add or overwrite one partition and drop those in `instead_of`, leaving the rest unchanged."""
        self.commit(
            {**self._parts_except(instead_of), partition: self.stage(df)},
            df.schema,
            notes,
        )

    def replace_parts(
        self, df: DataFrame, by: ColumnLike, partitions: Iterable[object], **notes: Any
    ) -> None:
        """Overwrite the given partitions with `df`. Any of them with no rows in `df` becomes empty."""
        self.commit(
            {**self._parts_except(partitions), **self._stage_by(df, by)},
            df.schema,
            notes,
        )

    def new_folder(self, kind: str = "rows") -> str:
        """Return a folder name that is unique across writes, including failed attempts at the same version."""
        return self._folder.new_name(f"v{self.current.version + 1:08d}-{kind}")

    def path(self, folder: str) -> str:
        """Return the full path of one of the table's folders."""
        return f"{self._folder.path}/{folder}"

    def stage(self, df: DataFrame) -> str:
        """Write `df` to a new folder, which is invisible to readers until a commit references it."""
        folder = self.new_folder()
        df.write.parquet(self.path(folder))
        return folder

    def commit(
        self,
        partitions: Mapping[str, str],
        schema: StructType,
        notes: Mapping[str, Any],
        export: str | None = None,
    ) -> None:
        """Atomically commit the staged folders as the next table version."""
        commit = Commit(
            self.current.version + 1,
            schema.jsonValue(),
            dict(partitions),
            dict(notes),
            export,
        )
        file = _commit_file(commit.version)
        text = json.dumps(asdict(commit))
        if self._is_forgotten() or not self._folder.create_text(file, text):
            raise ConcurrentWriteError(
                f"Another writer has changed the table '{self.name}'"
            )
        self.current = commit
        logger.info("Committed version %d of %s", commit.version, self._folder.path)
        if keep_versions := self.spark.conf.get(KEEP_VERSIONS_SETTING, None):
            self.remove_superseded(int(keep_versions))

    def remove_superseded(self, keep_versions: int = 1) -> None:
        """Delete folders and commits written by this process that the last `keep_versions` versions do not reference.

        Readers still using an older version will fail, so retain enough versions for the slowest reader.
        """
        if keep_versions < 1:
            raise ValueError("The current version has to be kept")
        retained_commits = [
            _commit_file(self.current.version - offset)
            for offset in range(min(keep_versions, self.current.version))
        ]
        referenced = set(retained_commits).union(
            *(
                self._read_commit(name).folders
                for name in retained_commits
                if self._folder.exists(name)
            )
        )
        for name in self._folder.own_names():
            if name not in referenced and self._is_past(name):
                self._folder.remove_own(name)

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded or abandoned writes, excluding any that may still be in progress."""
        referenced = self.current.folders
        return [
            self.path(name)
            for name in self._folder.names()
            if self._is_past(name) and name not in referenced
        ]

    def part_size(self, partition: str) -> int:
        """Return the size of a partition in bytes."""
        return self._folder.size(self.current.parts[partition])

    def _is_past(self, name: str) -> bool:
        next_version = self.current.version + 1
        return "v" < name < f"v{next_version:08d}" or _commit_file(
            0
        ) < name < _commit_file(next_version)

    def _is_forgotten(self) -> bool:
        """Check whether this snapshot is so stale that another writer may already have deleted the next commit."""
        if self.exists:
            return not self._folder.exists(_commit_file(self.current.version))
        return self._folder.last_name(f"{_COMMITS}/*.json") is not None

    def _read_commit(self, name: str) -> Commit:
        return Commit(**json.loads(self._folder.read_text(name)))

    def _parts_except(self, partitions: Iterable[object]) -> dict[str, str]:
        excluded = set(map(str, partitions))
        return {
            partition: folder
            for partition, folder in self.current.parts.items()
            if partition not in excluded
        }

    def _stage_by(self, df: DataFrame, by: ColumnLike) -> dict[str, str]:
        folder = self.new_folder()
        writer = (
            df.withColumn(_PART, as_column(by))
            .write.options(**_SMALL_ROW_GROUPS)
            .partitionBy(_PART)
        )
        with default_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            writer.parquet(self.path(folder))
        partition_folders = [
            name for name in self._folder.names(folder) if name.startswith(f"{_PART}=")
        ]
        return {
            unquote(name.removeprefix(f"{_PART}=")): f"{folder}/{name}"
            for name in partition_folders
        }


def _commit_file(version: int) -> str:
    return f"{_COMMITS}/{version:08d}.json"


def read_dataset(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table. Raises `MissingTableError` if it was never written."""
    return StoredTable(spark, root, name).read()


def write_dataset(
    df: DataFrame, root: str, name: str, by: ColumnLike | None = None
) -> StoredTable:
    """Overwrite a stored table, partitioned on `by` if given."""
    table = StoredTable(df.sparkSession, root, name)
    table.replace(df, by)
    return table


def scan_branches(
    spark: SparkSession, root: str, name: str, branch_codes: Iterable[int]
) -> DataFrame:
    """Read the given branches from a table partitioned by `branch_code`, pruning all other partitions."""
    return StoredTable(spark, root, name).read(branch_codes)
