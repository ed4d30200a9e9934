"""Readers for the input Parquet tables, using explicit schemas."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stocktide import schemas

_HISTORY = "inventory_events_raw"


@dataclass(frozen=True)
class Inputs:
    """The input tables in ``folder``; each ``<name>.parquet`` is a file or a directory of files."""

    spark: SparkSession
    folder: str

    @cached_property
    def history(self) -> DataFrame:
        """The initial delivery of historical sale and restock events."""
        return self._read(_HISTORY, schemas.EVENTS)

    @cached_property
    def live(self) -> DataFrame:
        """The incremental delivery of new, late-arriving and redelivered events."""
        return self._read("inventory_events_live", schemas.EVENTS)

    @cached_property
    def baseline(self) -> DataFrame:
        """Opening and minimum stock, one row per pair."""
        return self._read("inventory_baseline", schemas.BASELINE)

    @cached_property
    def baseline_feed(self) -> DataFrame:
        """A newer master data extract, with missing data and duplicates."""
        return self._read("baseline_feed", schemas.BASELINE)

    @cached_property
    def market_lines(self) -> DataFrame:
        """External market price files, one row per line of text."""
        return self._read("market_reference_lines", schemas.TEXT_LINES)

    def history_stream(self) -> DataFrame:
        """Read the initial delivery as a stream, directly from its source path."""
        # The file stream source accepts a directory or a glob, not a file; the braces make a glob.
        pattern = f"{self.folder}/{{{_HISTORY}}}.parquet"
        return self.spark.readStream.schema(schemas.EVENTS).parquet(pattern)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
