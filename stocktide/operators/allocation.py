"""Apply ordered deposits and all-or-nothing withdrawals to each group's stock balance.

Whether a withdrawal succeeds depends on which earlier ones did, so no window function can compute
it. Spark shuffles and sorts the groups, and each partition is scanned sequentially in one pass.

A hot group is split into slices that are scanned in parallel, each from its exact opening stock.
The opening stocks are computed without moving the whole group to one task:

1. Scan each slice from a few trial openings. A scan also yields the range of openings that lead to
   the same decisions, so a few triples summarize most of the slice's behaviour.
2. Propagate the stock from slice to slice using only these triples. If none covers a slice's
   opening, estimate its closing stock so that propagation can continue.
3. Rescan the uncovered slices in parallel from their propagated openings, and repeat step 2 until
   no estimates are needed.

A group's first uncovered slice always has its exact opening, so the loop terminates with an exact
result. It usually takes two passes, since the balance after a stockout is independent of the opening.
"""

from collections.abc import Sequence
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.operators import stock_walk
from stocktide.operators.joins import broadcast_if_fits, fits_broadcast
from stocktide.operators.slicing import SLICE, group_hash, split_hot_groups
from stocktide.operators.stock_walk import MOVE, OPENING, probe, probe_all_magnitudes
from stocktide.schemas import BINARY, LONG, build_schema
from stocktide.session import checkpoint_reliably


def allocate(
    df: DataFrame,
    openings: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    move: Column,
    opening: Column,
    columns: Sequence[str],
    census: DataFrame | None = None,
) -> DataFrame:
    """Return ``keys`` and ``columns`` of each row with its ``stock_before`` and ``stock_after``.

    Args:
        df: the stock movements. Groups missing from ``openings`` get a null stock.
        openings: one row per group.
        keys: the grouping columns, which must not contain nulls.
        order: a total order of each group's rows.
        move: a row's signed quantity, never 0: positive adds stock, negative requests a withdrawal.
        opening: a group's stock before its first row, evaluated on ``openings``.
        columns: the other columns to return. Spark can't prune columns through the Python step.
        census: see :func:`stocktide.operators.slicing.split_hot_groups`.
    """
    openings = openings.select(*keys, opening.cast("long").alias(OPENING))
    # Sort each opening ahead of its group as a header row to avoid joining it to every row.
    headers = openings.dropna(subset=OPENING)
    regular_df, hot_df = split_hot_groups(df, keys, order, census, headers)
    # The move is derived from existing columns, so add it after the shuffle.
    move = move.cast("long")
    moves = regular_df.withColumn(MOVE, F.when(F.isnull(OPENING), move))
    regular_result = _scan_partitions(moves, keys, order, columns)
    if hot_df is None:
        return regular_result
    hot_df = hot_df.withColumn(MOVE, move)
    slice_openings = _compute_slice_openings(hot_df, openings, keys, order)
    slice_keys = [*keys, SLICE]
    if fits_broadcast(slice_openings):
        hot_with_openings = hot_df.join(F.broadcast(slice_openings), slice_keys, "left")
    else:
        hot_with_openings = hot_df.unionByName(
            slice_openings, allowMissingColumns=True
        ).repartition(*slice_keys)
    return (
        _scan_partitions(hot_with_openings, slice_keys, order, columns)
        .drop(SLICE)
        .unionByName(regular_result)
    )


def _scan_partitions(
    moves: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Sort each partition and compute running stock. Groups must not span partitions."""
    hashed = moves.withColumn("_hash", group_hash(keys))
    ordered = hashed.sortWithinPartitions(
        "_hash", *keys, F.asc_nulls_last(OPENING), *order
    )
    ordered = ordered.select(*keys, *columns, MOVE, OPENING)
    schema = build_schema(
        ordered.drop(MOVE, OPENING).schema, stock_before=LONG, stock_after=LONG
    )
    return ordered.mapInArrow(partial(stock_walk.walk_partition, keys=keys), schema)


def _compute_slice_openings(
    hot_df: DataFrame,
    openings: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Compute the exact opening stock of every slice of the hot groups."""
    slice_keys = [*keys, SLICE]

    @F.pandas_udf("array<array<bigint>>")
    def compute_initial_outcomes(moves: pd.Series) -> pd.Series:
        return moves.map(probe_all_magnitudes)

    @F.pandas_udf("array<bigint>")
    def compute_outcome(moves: pd.Series, opening_stocks: pd.Series) -> pd.Series:
        return pd.Series(map(probe, moves, opening_stocks.tolist()), dtype=object)

    ordered = hot_df.sortWithinPartitions(*keys, *order).select(*slice_keys, MOVE)
    packed = checkpoint_reliably(
        ordered.mapInArrow(
            partial(stock_walk.pack_partition, keys=slice_keys),
            build_schema(ordered.drop(MOVE).schema, _moves=BINARY),
        )
    )
    slices = packed.select(
        *slice_keys,
        compute_initial_outcomes("_moves").alias("_outcomes"),
        F.lit(False).alias("_settled"),
    ).join(openings, list(keys))
    while True:
        slices = checkpoint_reliably(
            slices.groupBy(*keys).applyInPandas(stock_walk.chain, slices.schema)
        )
        unresolved = slices.where(~F.col("_settled"))
        if unresolved.isEmpty():
            return slices.select(*slice_keys, OPENING)
        probed = packed.join(broadcast_if_fits(unresolved), slice_keys).withColumn(
            "_outcomes", F.array_append("_outcomes", compute_outcome("_moves", OPENING))
        )
        slices = slices.where("_settled").unionByName(probed.drop("_moves"))
