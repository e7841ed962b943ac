"""File utilities for tables on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

# Directories created by this run. The library never deletes any others.
_made_in_this_run: set[str] = set()


class Location:
    """A file or directory path. ``location / name`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = self._resolved()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolved()
        return fs.exists(path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        fs, path = self._resolved()
        return fs.getContentSummary(path).getLength()

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        fs, path = self._resolved()
        if not fs.exists(path):
            fs.mkdirs(path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths that match a glob pattern, or an empty list if the directory is missing."""
        fs, path = (self / pattern)._resolved()
        if not (statuses := fs.globStatus(path)):
            return []
        # Fetching paths individually costs three Py4J calls each, so the JVM joins them as "{dir/a,dir/b}".
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
        base_dir = paths[0].toString().rsplit("/", pattern.count("/") + 1)[0]
        return sorted(f",{listing[1:-1]}".split(f",{base_dir}/")[1:])

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern, without fetching their names."""
        fs, path = (self / pattern)._resolved()
        return len(fs.globStatus(path) or ())

    def publish_as(self, target: Location) -> None:
        """Atomically rename a fully written directory to ``target``. An existing target is never overwritten."""
        fs, path = self._resolved()
        if target.exists():
            raise FileExistsError(target.path)
        if not fs.rename(path, target._resolved()[1]):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def set_modified(self, epoch_millis: int) -> None:
        """Set the file's modification time, which a streaming file source uses to order its input."""
        fs, path = self._resolved()
        fs.setTimes(path, epoch_millis, -1)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, creating parent directories as needed."""
        fs, path = self._resolved()
        stream = fs.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Write ``value`` to a small JSON file."""
        self.write_bytes(json.dumps(value).encode())

    def read_json(self) -> Any:
        """Return the parsed JSON, or None if the file is missing or partially written."""
        fs, path = self._resolved()
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def note_as_made(self) -> None:
        """Record that this run created the directory."""
        _made_in_this_run.add(self.path)

    def remove_if_made_in_this_run(self) -> None:
        """Delete the directory if this run created it. Otherwise, cleanup is left to its owner."""
        if self.path in _made_in_this_run:
            fs, path = self._resolved()
            fs.delete(path, True)
            _made_in_this_run.discard(self.path)

    def _resolved(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class VersionedJsonFile:
    """A small JSON value stored as one file per version, so an interrupted write leaves the previous one intact."""

    def __init__(self, folder: Location) -> None:
        self._folder = folder

    def __len__(self) -> int:
        return self._folder.count("*.json")

    def read(self) -> Any:
        """Return the latest fully written value, or None if there is none."""
        for version in range(len(self), 0, -1):
            if (value := self._file(version).read_json()) is not None:
                return value
        return None

    def read_after(self, count: int) -> list[Any]:
        """Return all versions after the first ``count``, in order, with None for partially written ones."""
        return [self._file(index + 1).read_json() for index in range(count, len(self))]

    def write(self, value: Any) -> None:
        """Write a list or object as a new version."""
        self._file(len(self) + 1).write_json(value)

    def _file(self, number: int) -> Location:
        return self._folder / f"{number:08d}.json"
