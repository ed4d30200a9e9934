"""Tables backed by plain Parquet directories.

Spark can't overwrite Parquet that the same job reads, and a failed overwrite loses the old rows.
Each write therefore goes to a new subdirectory and is committed once Spark adds ``_SUCCESS``.
A DataFrame keeps the snapshot it was read from. Tables support only one writer at a time.
"""

import math
import re
from collections.abc import Iterable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from stocktide.schemas import conform
from stocktide.session import PARQUET_OPTIONS
from stocktide.sources.folders import Folder

_WRITE_DIR_PATTERN = re.compile(r"write=(\d+)-(append|replace)(?:-(-?\d+))?")
_UNPARTITIONED = ""

_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    **PARQUET_OPTIONS,
}


class _Commit(NamedTuple):
    number: int
    kind: str
    mark: int | None
    name: str


class _ParquetDataset:
    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]
        self.schema = schema

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def create(self) -> None:
        """Create the table if it does not exist. Fail if it exists with a different schema."""
        self._folder.pin("_schema.txt", self.schema.simpleString())

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return conform(df, self.schema).write.options(**_WRITE_OPTIONS)


class Log(_ParquetDataset):
    """An append-only Parquet directory that supports batch and streaming reads."""

    def append(self, df: DataFrame) -> None:
        """Append rows as new files without modifying existing ones."""
        self.create()
        self._writer(df).parquet(self.path, mode="append")

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stream(self) -> DataFrame:
        """Read the log as a streaming file source."""
        return self.spark.readStream.schema(self.schema).parquet(self.path)


class Table(_ParquetDataset):
    """A table with atomic writes.

    A write may include a ``mark``, a numeric marker of how much input has been processed. It is
    committed together with the rows, so a rerun can resume where the job left off.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.partition_by = partition_by

    def read(self, after: int | None = None, through: float = math.inf) -> DataFrame:
        """Read the current rows, limited to ``after < mark <= through`` if ``after`` is given."""
        commits = self._current()
        return self._scan(
            [c for c in commits if after is None or after < c.mark <= through]
        )

    def append(self, df: DataFrame, mark: int | None = None) -> DataFrame:
        """Append rows and return them as stored."""
        return self._write(df, "append", mark)

    def replace(self, df: DataFrame, mark: int | None = None) -> DataFrame:
        """Overwrite all rows, regardless of their schema, and return the new rows as stored."""
        return self._write(df, "replace", mark)

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return next((commit.number for commit in self._current()), 0)

    def next_version(self) -> int:
        """Return the version for the next write. Versions of failed writes are never reused."""
        return 1 + max(
            (commit.number for commit in _parse_commits(self._folder.names())),
            default=0,
        )

    def marks(self) -> list[int]:
        """Return the marks of the commits in the current snapshot, newest first."""
        return [commit.mark for commit in self._current() if commit.mark is not None]

    def mark(self) -> int | None:
        """Return the most recent of :meth:`marks`, or None if there are none."""
        return next(iter(self.marks()), None)

    def _write(self, df: DataFrame, mode: str, mark: int | None) -> DataFrame:
        dir_name = f"write={self.next_version():08d}-{mode}" + (
            "" if mark is None else f"-{mark}"
        )
        self._writer(df).parquet(
            f"{self.path}/{dir_name}", partitionBy=self.partition_by
        )
        return self._scan(_parse_commits([dir_name]))

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins.
            return self.spark.createDataFrame([], self.schema).limit(0)
        paths = [f"{self.path}/{commit.name}" for commit in commits]
        reader = self.spark.read.schema(self.schema)
        if self.partition_by:
            return reader.option("basePath", self.path).parquet(*paths).to(self.schema)
        return reader.parquet(*paths)

    def _current(self) -> list[_Commit]:
        """Return the successful commits from the last overwrite onward, newest first."""
        commits = _parse_commits(self._folder.names_holding("_SUCCESS"))
        replace_positions = (
            i for i, commit in enumerate(commits, 1) if commit.kind == "replace"
        )
        return commits[: next(replace_positions, None)]


def _parse_commits(dir_names: Iterable[str]) -> list[_Commit]:
    """Parse directory names into commits, newest first, ignoring names that don't match."""
    matches = filter(None, map(_WRITE_DIR_PATTERN.fullmatch, dir_names))
    return sorted(
        (_Commit(int(m[1]), m[2], m[3] and int(m[3]), m[0]) for m in matches),
        reverse=True,
    )
