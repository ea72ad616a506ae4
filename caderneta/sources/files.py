"""Manage small control files and list directories through Spark's Hadoop FileSystem API."""

import uuid
from collections import defaultdict

from pyspark.sql import SparkSession

# Paths created by this process, keyed by directory. Only these are ever deleted.
_created_paths: defaultdict[str, set[str]] = defaultdict(set)


class Folder:
    """A directory on a Hadoop-compatible file system. The directory does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._make_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted entry names in `subdir`, or an empty list if it does not exist."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._at(f"{subdir}/*"))
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name matching a glob, without fetching the other matches from the JVM."""
        matches = self._system.globStatus(self._at(pattern))
        return matches[-1].getPath().getName() if matches else None

    def exists(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._system.exists(self._at(name))

    def size(self, name: str) -> int:
        """Return the size of a subdirectory in bytes."""
        return self._system.getContentSummary(self._at(name)).getLength()

    def empty_files(self, pattern: str) -> list[tuple[str, int]]:
        """Return the path and modification time (epoch milliseconds) of each zero-byte file matching a glob."""
        empty_statuses = (
            status
            for status in self._system.globStatus(self._at(pattern))
            if status.getLen() == 0
        )
        return [
            (status.getPath().toString(), status.getModificationTime())
            for status in empty_statuses
            if status.isFile()
        ]

    def new_name(self, prefix: str) -> str:
        """Generate a unique name for a new subdirectory and register it as owned by this process."""
        name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        _created_paths[self.path].add(name)
        return name

    def own_names(self) -> list[str]:
        """List the files and subdirectories that this process created here and has not yet deleted."""
        return sorted(_created_paths[self.path])

    def remove_own(self, name: str) -> None:
        """Delete an entry listed in `own_names`. Raises `KeyError` for any other name."""
        _created_paths[self.path].remove(name)
        self._system.delete(self._at(name), True)

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a small text file. Returns False if the path already exists."""
        target_path = self._at(name)
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        if self._system.exists(target_path):
            return False
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        created = self._system.rename(temp_path, target_path)
        if created:
            _created_paths[self.path].add(name)
        return created

    def _at(self, name: str):
        return self._make_path(self.path, name)
