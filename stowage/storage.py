"""File system operations that the DataFrame API does not provide.

These use the Hadoop FileSystem client, so they work with any storage the cluster is configured
for. Only small metadata files are read and written here, never table data.
"""

from __future__ import annotations

import copy
import threading
import uuid

from pyspark.sql import SparkSession

# Distributed file systems reject a rename onto an existing file. Local file systems do not, so
# this lock serializes writers within a single application.
_RENAME_LOCK = threading.Lock()

# On local file systems Hadoop writes a checksum sidecar per file. Parquet has its own checksums.
_NO_CHECKSUM_CONF = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class Storage:
    """Client for the file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._fs.makeQualified(self._path(root)).toString()

    @property
    def is_mounted(self) -> bool:
        """Whether this is a mounted disk, where requests are cheap, rather than remote storage."""
        return self.root.startswith("file:")

    @property
    def parquet_options(self) -> dict[str, str]:
        """Parquet writer options for this file system."""
        return _NO_CHECKSUM_CONF if self.is_mounted else {}

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names directly under ``directory``, or ``[]`` if it does not exist."""
        if not self.exists(directory):
            return []
        statuses = self._fs.listStatus(self._path(directory))
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        # Concatenate in the JVM: fetching thousands of entries individually takes seconds.
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def usage(self, path: str) -> tuple[int, int]:
        """Return the total size in bytes and the file count under ``path``."""
        summary = self._fs.getContentSummary(self._path(path))
        return summary.getLength(), summary.getFileCount()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, path: str, content: str | bytes) -> bool:
        """Atomically create ``path`` with ``content``. Return False if it already exists."""
        temp_file = ManagedPath(self, path.rpartition("/")[0], prefix=".draft-")
        stream = self._fs.create(self._path(temp_file.path), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        with _RENAME_LOCK:
            if not self.exists(path) and self._fs.rename(
                self._path(temp_file.path), self._path(path)
            ):
                return True
        temp_file.remove()
        return False


class ManagedPath:
    """A new, randomly named path under ``parent``. The library never deletes any other path."""

    def __init__(self, storage: Storage, parent: str, prefix: str = ""):
        self._storage = storage
        self.path = f"{parent}/{prefix}{uuid.uuid4().hex}"

    def remove(self) -> None:
        self._storage._fs.delete(self._storage._path(self.path), True)

    def free(self) -> int:
        """Delete the path and return the number of bytes freed."""
        size_bytes = (
            self._storage.usage(self.path)[0] if self._storage.exists(self.path) else 0
        )
        self.remove()
        return size_bytes

    def entries(self) -> dict[str, ManagedPath]:
        """Return this directory's entries as managed paths, keyed by name."""
        entries = {name: copy.copy(self) for name in self._storage.names_in(self.path)}
        for name, entry in entries.items():
            entry.path = f"{self.path}/{name}"
        return entries

    def make_temporary_folder(self) -> None:
        """Create the directory and mark it for deletion when the application exits."""
        path = self._storage._path(self.path)
        self._storage._fs.mkdirs(path)
        self._storage._fs.deleteOnExit(path)
