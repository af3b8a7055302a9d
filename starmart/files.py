"""File utilities for any Hadoop-compatible file system: local disk, HDFS or an object store."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from threading import Lock
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

PATH_CLASS = "org.apache.hadoop.fs.Path"
# HDFS rejects a rename onto an existing file. On file systems that allow it, this lock prevents races, but only
# between threads of the same application.
_PUBLISH_LOCK = Lock()


class Folder:
    """A folder that may or may not exist yet. ``folder / name`` is a subfolder and ``str(folder)`` the full path."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._new_path = getattr(spark._jvm, PATH_CLASS)
        path = self._new_path(location)
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(path)
        self._location = self._path.toString()

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self._location}/{name}")

    def holds(self, name: str) -> bool:
        return self._system.exists(self._new_path(self._path, name))

    def files(self) -> dict[str, int]:
        """Return a mapping of file name to size in bytes (non-recursive)."""
        return {
            status.getPath().getName(): status.getLen()
            for status in self._entries()
            if status.isFile()
        }

    def folders(self) -> list[str]:
        """Return the sorted names of the immediate subfolders."""
        return sorted(
            status.getPath().getName()
            for status in self._entries()
            if status.isDirectory()
        )

    def temporary_child(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when the Spark application exits."""
        temp_folder = self / f"{prefix}-{uuid4().hex}"
        self._system.mkdirs(temp_folder._path)
        self._system.deleteOnExit(temp_folder._path)
        return temp_folder

    @contextmanager
    def child_for_block(self, prefix: str) -> Iterator[Folder]:
        """Yield a uniquely named subfolder that is deleted when the context exits."""
        temp_folder = self.temporary_child(prefix)
        try:
            yield temp_folder
        finally:
            self._system.delete(temp_folder._path, True)
            self._system.cancelDeleteOnExit(temp_folder._path)

    def read_json(self, name: str) -> Any:
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._system.create(self._new_path(self._path, name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        self.write_bytes(name, json.dumps(content).encode())

    def publish_json(self, name: str, content: Any) -> None:
        """Atomically create a JSON file. Fails if the file already exists."""
        temp_name = f".draft-{uuid4().hex}"
        self.write_json(temp_name, content)
        paths = self._new_path(self._path, temp_name), self._new_path(self._path, name)
        with _PUBLISH_LOCK:
            if self.holds(name) or not self._system.rename(*paths):
                raise (FileExistsError if self.holds(name) else OSError)(
                    f"cannot create {self._location}/{name}"
                )

    def latest_record(self) -> Any:
        """Return the most recently added record, or None if there are none."""
        names = self._record_names()
        return self.read_json(max(names)) if names else None

    def add_record(self, content: Any) -> None:
        """Atomically write ``content`` as the next numbered record. Readers see either it or the previous record."""
        latest_name = max(self._record_names(), default="0.json")
        self.publish_json(
            f"{int(latest_name.removesuffix('.json')) + 1:012d}.json", content
        )

    def first_bytes(self, name: str, num_bytes: int) -> bytes:
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def move_child(self, name: str, target: Folder) -> None:
        """Move a file or folder, including its contents, into ``target`` on the same file system."""
        self._system.mkdirs(target._path)
        if not self._system.rename(
            self._new_path(self._path, name), self._new_path(target._path, name)
        ):
            raise OSError(f"cannot move {self._location}/{name} to {target}")

    def _record_names(self) -> list[str]:
        return [name for name in self.files() if name.endswith(".json")]

    def _entries(self) -> list[Any]:
        return (
            list(self._system.listStatus(self._path))
            if self._system.exists(self._path)
            else []
        )


def total_size_is_below(
    spark: SparkSession, uris: Iterable[str], limit_bytes: int
) -> bool:
    """Return whether the total file size is below ``limit_bytes``. Short-circuits once the limit is reached."""
    for uri in uris:
        path = getattr(spark._jvm, PATH_CLASS)(unquote(uri))
        limit_bytes -= (
            path.getFileSystem(spark._jsc.hadoopConfiguration())
            .getFileStatus(path)
            .getLen()
        )
        if limit_bytes <= 0:
            return False
    return True
