"""Executor-side functions for :mod:`stocktide.operators.allocation`."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOVE = "_move"
OPENING = "_opening"

_UNBOUNDED = 2**62


class SliceOutcome(NamedTuple):
    """A slice's ``net`` stock change, and the openings ``low..high`` that give the same decisions."""

    low: int
    high: int
    net: int


def compute_running_stock(stock: int, moves: np.ndarray) -> np.ndarray:
    """Return the stock after each move, skipping withdrawals that exceed the available stock."""
    stock_after = stock + np.cumsum(moves)
    shortfall_indices = np.flatnonzero((stock_after < 0) & (moves < 0))
    # The cumulative sum is valid up to the first rejection; only the remaining moves need a loop.
    if len(shortfall_indices):
        remaining_moves = moves[shortfall_indices[0] :].tolist()
        stock = int(stock_after[shortfall_indices[0]]) - remaining_moves[0]
        stock_after[shortfall_indices[0] :] = [
            stock := (stock + move if move > 0 or stock + move >= 0 else stock)
            for move in remaining_moves
        ]
    return stock_after


def walk_partition(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Compute ``stock_before`` and ``stock_after`` for each move in a sorted partition.

    The first row of each group must hold its opening stock, or null if unknown. Only one batch is
    in memory at a time. Rows that contain only an opening stock are dropped.
    """
    stock = None
    for batch, runs in _iter_key_runs(batches, keys):
        moves = batch[MOVE].fill_null(0).to_numpy()
        stock_before, stock_after = np.zeros((2, batch.num_rows), np.int64)
        null_mask = np.zeros(batch.num_rows, bool)
        for start, stop, is_new_group in runs:
            if is_new_group:
                stock = batch[OPENING][start].as_py()
            if stock is None:
                null_mask[start:stop] = True
                continue
            stock_after[start:stop] = compute_running_stock(stock, moves[start:stop])
            stock_before[start], stock_before[start + 1 : stop] = (
                stock,
                stock_after[start : stop - 1],
            )
            stock = int(stock_after[stop - 1])
        yield (
            batch.drop_columns([MOVE, OPENING])
            .append_column("stock_before", pa.array(stock_before, mask=null_mask))
            .append_column("stock_after", pa.array(stock_after, mask=null_mask))
            .filter(batch[MOVE].is_valid())
        )


def pack_partition(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Reduce each slice of a sorted partition to one row with its moves serialized as bytes."""
    keyed_chunks = (
        (_key_at(batch, keys, start), batch[start:stop])
        for batch, runs in _iter_key_runs(batches, keys)
        for start, stop, _ in runs
    )
    for _, slice_chunks in groupby(keyed_chunks, itemgetter(0)):
        slice_batch = pa.concat_batches([chunk for _, chunk in slice_chunks])
        packed_moves = pa.array([slice_batch[MOVE].to_numpy().tobytes()], pa.binary())
        yield slice_batch[:1].select(keys).append_column("_moves", packed_moves)


def probe(packed_moves: bytes, opening: int) -> SliceOutcome:
    """Simulate a slice from one opening stock and find the range of openings with that outcome."""
    moves = np.frombuffer(packed_moves, np.int64)
    stock_after = compute_running_stock(opening, moves)
    deltas = np.diff(stock_after, prepend=opening)
    min_surplus = stock_after[deltas < 0].min(initial=_UNBOUNDED)
    min_shortfall = (-moves - stock_after)[deltas == 0].min(initial=_UNBOUNDED)
    return SliceOutcome(
        opening - int(min_surplus),
        opening + int(min_shortfall) - 1,
        int(stock_after[-1]) - opening,
    )


def probe_all_magnitudes(packed_moves: bytes) -> list[SliceOutcome]:
    """Probe opening stocks from total demand down to zero, dividing the lower bound by 4 each step."""
    moves = np.frombuffer(packed_moves, np.int64)
    outcomes = [probe(packed_moves, -int(moves[moves < 0].sum()))]
    while outcomes[-1].low > 0:
        outcomes.append(probe(packed_moves, outcomes[-1].low // 4))
    return outcomes


def chain(slices: pd.DataFrame) -> pd.DataFrame:
    """Propagate stock through one group's slices using only their precomputed outcomes.

    If no outcome covers a slice's opening stock, the slice is marked unsettled and its closing
    stock is estimated from the nearest higher opening that is covered. Both openings usually lead
    to a stockout and therefore to the same closing stock.
    """
    slices = slices.sort_values("_slice")
    stock, openings, settled = int(slices[OPENING].iloc[0]), [], []
    for outcomes in slices["_outcomes"]:
        nearest = min(
            SliceOutcome(*outcome)
            for outcome in outcomes
            if SliceOutcome(*outcome).high >= stock
        )
        openings.append(stock)
        settled.append(nearest.low <= stock)
        stock = int(max(stock, nearest.low) + nearest.net)
    # Nothing depends on the last slice's closing stock.
    settled[-1] = True
    return slices.assign(**{OPENING: openings, "_settled": settled})


def _iter_key_runs(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[tuple[int, int, bool]]]]:
    """Yield each non-empty batch with its runs of equal keys as ``(start, stop, is_new_group)``."""
    last_key = None
    for batch in filter(len, batches):
        key_changed = np.zeros(batch.num_rows - 1, bool)
        for key in keys:
            key_changed |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
                zero_copy_only=False
            )
        bounds = [0, *(np.flatnonzero(key_changed) + 1).tolist(), batch.num_rows]
        continues_group = _key_at(batch, keys, 0) == last_key
        last_key = _key_at(batch, keys, -1)
        yield batch, [
            (start, stop, start > 0 or not continues_group)
            for start, stop in pairwise(bounds)
        ]


def _key_at(batch: pa.RecordBatch, keys: Sequence[str], index: int) -> tuple:
    return tuple(batch[key][index].as_py() for key in keys)
