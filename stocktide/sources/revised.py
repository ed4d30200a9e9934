"""Versioned storage for clean events and collisions. Each run rewrites only the reopened rows.

A *revision* is one run of the decision step. It first records, for each affected store-product
pair, the window from which that pair is recomputed. Its rows are then appended and supersede the
pair's earlier rows from that window onward.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.events import is_pending
from stocktide.functions.time import timestamp_literal, local_week_start
from stocktide.operators.figures import union_tables
from stocktide.operators.merge import apply_sync_actions
from stocktide.plans.decisions import (
    filter_current_rows_for_revision,
    filter_current_rows,
)
from stocktide.schemas import CLEAN
from stocktide.sources.tables import Table

# A filter applied before any join, to reduce the join's input.
RowFilter = Callable[[DataFrame], DataFrame]


def _no_filter(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class VersionedRows:
    """Rows versioned by pair and window, in a table whose commits are marked with a revision."""

    table: Table
    reopenings: Table

    def revision(self) -> int:
        """Return the latest revision committed to this table, or 0 if there is none."""
        return self.table.mark() or 0

    def append(self, rows: DataFrame, revision: int) -> DataFrame:
        """Append the rows of a revision and return them as stored."""
        return self.table.append(rows.withColumn("revision", F.lit(revision)), revision)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with the given current rows, dropping superseded versions."""
        self.table.replace(
            rows.withColumn("revision", F.lit(self.revision())), self.revision()
        )

    def read(
        self,
        row_filter: RowFilter = _no_filter,
        after: int = 0,
        as_of: int | None = None,
    ) -> DataFrame:
        """Read rows newer than revision ``after`` and current at ``as_of`` (default: latest)."""
        rows = row_filter(self.table.read(after))
        latest = as_of or self.revision()
        oldest = min(
            (mark for mark in self.table.marks() if mark > after), default=latest
        )
        if oldest == latest:
            return rows
        reopenings_df = self.reopenings.read(after=oldest, through=latest)
        if oldest + 1 == latest:
            return filter_current_rows_for_revision(rows, reopenings_df, latest)
        return filter_current_rows(rows, reopenings_df)


@dataclass(frozen=True)
class CollisionLog:
    """Collisions stored as a change log of sync actions."""

    syncs: VersionedRows

    def read(self, row_filter: RowFilter = _no_filter) -> DataFrame:
        """Return the current collisions."""
        return apply_sync_actions(self.syncs.read(row_filter)).drop("revision")


@dataclass(frozen=True)
class CleanEvents:
    """A view over pending, open-period and archived clean events, with one row per event.

    Attributes:
        pending: new events, marked with the revision that will decide them.
        decisions: the working table for the open period.
        archive: events from closed periods.
        carried: each pair's closing stock, marked with the period cutoff in epoch seconds.
    """

    pending: Table
    decisions: VersionedRows
    archive: VersionedRows
    carried: Table

    def read(
        self, row_filter: RowFilter = _no_filter, since: int | None = None
    ) -> DataFrame:
        """Read all events, or those whose window starts at or after ``since`` (epoch seconds)."""
        pending_df = _with_time_lower_bound(row_filter, since)(
            self.pending.read(after=self.decisions.revision())
        )
        return self.stored(row_filter, since).unionByName(pending_df)

    def stored(
        self, row_filter: RowFilter = _no_filter, since: int | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but without new events. Skips the archive if ``since`` excludes it."""
        row_filter = _with_time_lower_bound(row_filter, since)
        closed_before = self.carried.mark()
        if closed_before is None or since is not None and since >= closed_before:
            return self.open_events(row_filter)
        return self.open_events(row_filter).unionByName(self.closed_events(row_filter))

    def decided(self, since: int | None = None) -> DataFrame:
        """Return the events that have a decision."""
        return self.stored(since=since).filter(~is_pending())

    def open_events(self, row_filter: RowFilter = _no_filter) -> DataFrame:
        """Read open-period events from the working table."""
        rows = self.decisions.read(
            lambda rows: row_filter(rows.filter(~self.is_closed()))
        )
        return rows.select(CLEAN.names)

    def closed_events(self, row_filter: RowFilter = _no_filter) -> DataFrame:
        """Read closed-period events from the archive."""
        rows = self.archive.read(lambda rows: row_filter(rows.filter(self.is_closed())))
        return rows.select(CLEAN.names)

    def is_closed(self) -> Column:
        """Return a predicate for rows whose window starts before the latest period cutoff."""
        closed_before = self.carried.mark()
        if closed_before is None:
            return F.lit(False)
        return F.col("window_start") < timestamp_literal(closed_before)

    def copies(self) -> DataFrame:
        """Read every event at least once, with no joins. Duplicates differ only in decision."""
        pending_df = self.pending.read(after=self.decisions.revision())
        return union_tables(
            pending_df, self.decisions.table.read(), self.archive.table.read()
        )


def _with_time_lower_bound(row_filter: RowFilter, since: int | None) -> RowFilter:
    if since is None:
        return row_filter
    partition_filter = F.col("window_week") >= local_week_start(
        timestamp_literal(since), 0
    )
    return lambda rows: row_filter(
        rows.filter(
            partition_filter & (F.col("window_start") >= timestamp_literal(since))
        )
    )
