"""Handle data skew by splitting groups too large for one task into ordered, similar-sized slices.

Slices are ranges of the full sort key rather than time intervals, so they stay small even when
a third of all rows fall into the same second.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.operators.joins import fits_broadcast, salted_join
from stocktide.session import (
    checkpoint_reliably,
    estimate_bytes,
    materialize_to_parquet,
)

SLICE = "_slice"
SLICES = "_slices"

# Session config key and default for the row count above which a group is sliced.
SLICE_ROWS_SETTING = "spark.stocktide.sliceRows"
DEFAULT_SLICE_ROWS = 1_000_000

# Expected number of sampled rows per slice when estimating group sizes.
_SAMPLES_PER_SLICE = 200

# Each task sorts its rows several times, so target only a fraction of a slice per task.
_TASKS_PER_SLICE = 2

# Approximate size of one row in a Parquet file.
_STORED_ROW_BYTES = 16

_GROUP = "_group"


class HotGroups(NamedTuple):
    """A lookup table of slice counts by hot group hash, and the total slice count."""

    keys: Sequence[str]
    table: DataFrame
    slices: int

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add a ``_slices`` column with the group's slice count, or null if it is not hot."""
        hashed = rows.withColumn(_GROUP, F.xxhash64(*self.keys))
        if fits_broadcast(self.table):
            return hashed.join(F.broadcast(self.table), _GROUP, "left").drop(_GROUP)
        return salted_join(
            checkpoint_reliably(hashed), self.table, [_GROUP], F.struct("*")
        ).drop(_GROUP)


class Split(NamedTuple):
    """A disjoint split of all input rows. Hot rows have a ``_slice`` ID ascending in sort order."""

    ordinary: DataFrame
    hot: DataFrame | None


class SizeEstimate(NamedTuple):
    """A table's estimated row count and its hot groups, if any."""

    rows: int
    hot: HotGroups | None


def estimate_sizes(rows: DataFrame, keys: Sequence[str]) -> SizeEstimate:
    """Sample the input to estimate its row count and find groups larger than one slice.

    The estimates only select each group's execution strategy; results are exact either way.
    """
    rows_per_slice = _get_rows_per_slice(rows)
    samples_per_slice = min(rows_per_slice, _SAMPLES_PER_SLICE)
    key_hash = F.xxhash64(*keys).alias(_GROUP)
    sample = rows.select(key_hash).sample(samples_per_slice / rows_per_slice, seed=0)
    num_slices = F.ceil(F.col("count") / samples_per_slice)
    sample_counts = checkpoint_reliably(sample.groupBy(_GROUP).count())
    total_samples, total_slices = sample_counts.agg(
        F.sum("count"), F.sum(F.when(num_slices > 1, num_slices))
    ).first()
    slice_counts = sample_counts.filter(num_slices > 1).select(
        _GROUP, num_slices.alias(SLICES)
    )
    hot_groups = HotGroups(keys, slice_counts, total_slices) if total_slices else None
    return SizeEstimate(
        (total_samples or 0) * rows_per_slice // samples_per_slice, hot_groups
    )


def exceeds_slice(table: DataFrame) -> bool:
    """Estimate from file size whether a table exceeds one slice, without running a Spark job."""
    return estimate_bytes(table) > _STORED_ROW_BYTES * _get_rows_per_slice(table)


def find_hot_groups(rows: DataFrame, keys: Sequence[str]) -> HotGroups | None:
    """Return the groups estimated to be larger than one slice, or None if there are none."""
    return estimate_sizes(rows, keys).hot


def gathered(rows: DataFrame, keys: Sequence[str], expected_rows: int) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with ``expected_rows``.

    Spark sizes partitions by compressed bytes, which are a poor proxy for memory usage.
    """
    num_tasks = math.ceil(_TASKS_PER_SLICE * expected_rows / _get_rows_per_slice(rows))
    if num_tasks <= 1:
        return rows.repartition(*keys)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(parallelism * math.ceil(num_tasks / parallelism), *keys)


def group_hash(keys: Sequence[str]) -> Column:
    """Hash ``keys`` for use as a leading sort key, which avoids most full-key comparisons."""
    return F.xxhash64(*keys)


def split_hot_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    census: DataFrame | None = None,
    header_rows: DataFrame | None = None,
) -> Split:
    """Split the input into ordinary groups, repartitioned by :func:`gathered`, and sliced hot groups.

    ``rows`` is read more than once, so it should be a table or a checkpoint. If it is an expensive
    plan, pass ``census``: a cheap table for size estimation whose groups are at least as large.
    ``rows`` is then evaluated only once. ``header_rows`` are extra rows, a few per group, that are
    unioned with the ordinary rows before repartitioning.
    """
    expected_rows, hot_groups = estimate_sizes(rows if census is None else census, keys)
    sliced = None
    if hot_groups is not None:
        if census is not None:
            rows = materialize_to_parquet(rows)
        num_slices = max(
            hot_groups.slices, rows.sparkSession.sparkContext.defaultParallelism
        )
        marked = hot_groups.mark(rows)
        is_hot = F.isnotnull(SLICES)
        sliced = partition_by_range(
            marked.filter(is_hot).drop(SLICES), [*keys, *order], num_slices
        )
        rows = marked.filter(~is_hot).drop(SLICES)
    if header_rows is not None:
        rows = rows.unionByName(header_rows, allowMissingColumns=True)
    return Split(gathered(rows, keys, expected_rows), sliced)


def partition_by_range(
    rows: DataFrame, order: Sequence[Column | str], num_slices: int | None = None
) -> DataFrame:
    """Range-partition by ``order`` and store the partition ID in a ``_slice`` column.

    Checkpointing fixes the range boundaries, so every later pass sees each slice as one partition
    with the same rows. If ``num_slices`` is omitted, Spark chooses the partition count.
    """
    # Break ties by input partition ID so that a heavily repeated sort key is also distributed.
    range_keys = [*order, F.spark_partition_id()]
    partitioned = (
        rows.repartitionByRange(num_slices, *range_keys)
        if num_slices
        else rows.repartitionByRange(*range_keys)
    )
    sliced = partitioned.withColumn(SLICE, F.spark_partition_id())
    return checkpoint_reliably(sliced.sortWithinPartitions(*order))


def _get_rows_per_slice(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
