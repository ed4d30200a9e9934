"""Skew-resistant running aggregates, global ranks and interval lookups.

All use a two-level prefix scan so that no single task processes an entire hot group: aggregate
each slice, scan those aggregates to get each slice's offset, then scan the slices in parallel.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.operators.lookups import join_lookup
from stocktide.operators.slicing import (
    SLICE,
    group_hash,
    partition_by_range,
    split_hot_groups,
)
from stocktide.session import checkpoint_reliably

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
Total = tuple[Callable[[str], Column], Column]


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    exclusive: bool = False,
    census: DataFrame | None = None,
    **totals: Total,
) -> DataFrame:
    """Add a per-group running aggregate column for each entry in ``totals``.

    Args:
        rows: the input. It is read more than once, so it should be a table or checkpoint unless
            ``census`` is provided.
        keys: the grouping columns. If empty, the whole table is one group.
        order: the sort order within a group; ties are broken arbitrarily.
        exclusive: exclude the current row, so that the first row of each group gets null.
        census: see :func:`stocktide.operators.slicing.split_hot_groups`.
    """
    rows = rows.withColumns({name: value for name, (_, value) in totals.items()})
    if not keys:
        return _scan_slices(
            partition_by_range(rows, order), keys, order, totals, exclusive
        )
    ordinary, hot = split_hot_groups(rows, keys, order, census)
    scanned = _scan(ordinary, keys, order, totals, exclusive)
    if hot is None:
        return scanned
    return scanned.unionByName(_scan_slices(hot, keys, order, totals, exclusive))


def with_global_rank(
    rows: DataFrame, order_cols: Sequence[str], rank_col: str, descending: bool = False
) -> DataFrame:
    """Add a global rank column: 1 plus the number of rows that sort strictly earlier.

    Only the distinct values of ``order_cols`` are sorted, so ties add no sorting cost. Null sorts
    as the smallest value. ``rows`` is read twice.
    """
    order = [F.desc(column) if descending else F.asc(column) for column in order_cols]
    value_counts = rows.groupBy(*order_cols).count()
    running_counts = running(
        value_counts, [], order, exclusive=True, _earlier=(F.sum, F.col("count"))
    )
    # Wrap the join key in a struct for null-safe equality.
    join_key = F.struct(*order_cols).alias("_value")
    ranks = checkpoint_reliably(
        running_counts.select(join_key, (F.zeroifnull("_earlier") + 1).alias(rank_col))
    )
    return join_lookup(rows.select("*", join_key), ranks, ["_value"]).drop("_value")


def with_interval_totals(
    points: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    point_col: str,
    weights: Sequence[str],
) -> DataFrame:
    """For each point, sum the ``weights`` of the spans in its group that contain ``point_col``.

    Each span is the half-open interval ``[span_start, span_end)``. A sweep line adds its weights
    to a running sum at the start and subtracts them at the end. This avoids a range join and keeps
    the work linear regardless of how many spans overlap.
    """
    endpoints = spans.select(
        *keys,
        *weights,
        F.stack(F.lit(2), "span_start", F.lit(1), "span_end", F.lit(-1)).alias(
            point_col, "_sign"
        ),
    )
    timeline = points.unionByName(endpoints, allowMissingColumns=True)
    totals = {
        name: (F.sum, F.zeroifnull(F.col(name) * F.col("_sign"))) for name in weights
    }
    scanned = running(timeline, keys, [point_col, F.asc_nulls_last("_sign")], **totals)
    return scanned.filter(F.col("_sign").isNull()).drop("_sign")


def _scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    totals: dict[str, Total],
    exclusive: bool,
) -> DataFrame:
    frame_end = -1 if exclusive else Window.currentRow
    group_window = Window.partitionBy(
        [group_hash(keys), *keys] if keys else []
    ).orderBy(*order)
    frame = group_window.rowsBetween(Window.unboundedPreceding, frame_end)
    return rows.withColumns(
        {name: agg_fn(name).over(frame) for name, (agg_fn, _) in totals.items()}
    )


def _scan_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    totals: dict[str, Total],
    exclusive: bool,
) -> DataFrame:
    """Scan each slice, seeded with an offset row that aggregates all preceding slices."""
    slice_totals = sliced.groupBy(*keys, SLICE).agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in totals.items())
    )
    offsets = _scan(slice_totals, keys, [SLICE], totals, exclusive=True)
    with_offsets = sliced.unionByName(
        checkpoint_reliably(offsets.withColumn("_carried", F.lit(True))),
        allowMissingColumns=True,
    )
    # Force one task per slice; otherwise Spark would coalesce slices that compress well.
    repartitioned = with_offsets.repartitionById(
        max(1, sliced.rdd.getNumPartitions()), SLICE
    )
    offset_first_order = [F.asc_nulls_last("_carried"), *order]
    scanned = _scan(
        repartitioned, [*keys, SLICE], offset_first_order, totals, exclusive
    )
    return scanned.filter(F.col("_carried").isNull()).drop("_carried", SLICE)
