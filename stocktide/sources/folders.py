"""Directory listing and small-file I/O on Hadoop-compatible file systems. Never deletes files."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._files.exists(self._entry(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return sorted entry names in the directory or ``subdir``; empty if it doesn't exist."""
        if not self.exists(subdir):
            return []
        entries = self._files.listStatus(self._entry(subdir))
        return sorted(entry.getPath().getName() for entry in entries)

    def names_holding(self, file_name: str) -> list[str]:
        """Return the names of subdirectories that contain ``file_name``, using a single glob."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        entries = (
            self._files.globStatus(self._to_path(f"{escaped_path}/*/{file_name}")) or []
        )
        return [entry.getPath().getParent().getName() for entry in entries]

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry; the destination must not already exist."""
        self._files.mkdirs(self._entry(new_name).getParent())
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def make(self, subdir: str = "") -> None:
        """Create the directory or ``subdir`` if it doesn't exist."""
        self._files.mkdirs(self._entry(subdir))

    def pin(self, name: str, text: str) -> None:
        """Write ``text`` to a marker file if absent; raise if the existing content differs."""
        if not self.exists(name):
            # Write to a temporary file and rename it so that a partial write is never committed.
            temp_path = self._entry(f"{name}.{uuid.uuid4().hex}")
            with closing(self._files.create(temp_path)) as stream:
                stream.write(text.encode())
            if self._files.rename(temp_path, self._entry(name)):
                return
        with closing(self._files.open(self._entry(name))) as stream:
            existing_text = bytes(stream.readAllBytes()).decode()
        if existing_text != text:
            raise ValueError(f"{self.path} holds {existing_text}, not {text}")

    def _entry(self, name: str):
        return self._to_path(f"{self.path}/{name}")
