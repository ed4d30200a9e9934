"""Test that allocation matches a sequential reference regardless of how groups are sliced."""

import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stocktide.operators.allocation import allocate
from stocktide.operators.slicing import SLICE_ROWS_SETTING
from stocktide.operators.stock_walk import OPENING, chain, probe, probe_all_magnitudes

MOVEMENT_STRATEGY = st.sampled_from([-(2**31), -50, -7, -3, -2, -1, 1, 4, 30])
MOVEMENT_LIST_STRATEGY = st.lists(MOVEMENT_STRATEGY, min_size=1, max_size=25)
OPENING_STOCK_STRATEGY = st.integers(-10, 120)


def allocate_sequentially(stock, movements):
    """Return the stock level before and after each movement."""
    steps = []
    for movement in movements:
        is_accepted = movement > 0 or -movement <= stock
        steps.append((stock, stock + movement if is_accepted else stock))
        stock = steps[-1][1]
    return steps


def pack_movements(movements):
    return np.array(movements, np.int64).tobytes()


def lose_shuffle_files(spark):
    """Unregister all shuffle output to simulate executor loss."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def solve_opening_stocks(opening_stock, slices):
    """Return each slice's opening stock and the number of passes needed to converge."""
    slice_states = pd.DataFrame(
        {
            "_slice": range(len(slices)),
            "_outcomes": [
                probe_all_magnitudes(pack_movements(movements)) for movements in slices
            ],
            OPENING: opening_stock,
        }
    )
    for num_passes in range(1, len(slices) + 1):
        slice_states = chain(slice_states)
        if slice_states["_settled"].all():
            return slice_states[OPENING].tolist(), num_passes
        for slice_id in slice_states.index[~slice_states["_settled"]]:
            outcome = probe(
                pack_movements(slices[slice_id]), int(slice_states[OPENING][slice_id])
            )
            slice_states["_outcomes"][slice_id].append(outcome)
    raise AssertionError("every pass must settle at least one more slice")


@hypothesis_settings(deadline=None, database=None)
@given(MOVEMENT_LIST_STRATEGY, OPENING_STOCK_STRATEGY, OPENING_STOCK_STRATEGY)
def test_outcome_range_covers_exactly_the_opening_stocks_with_same_decisions(
    movements, probed_stock, other_stock
):
    def compute_deltas(opening_stock):
        return [
            after - before
            for before, after in allocate_sequentially(opening_stock, movements)
        ]

    outcome = probe(pack_movements(movements), probed_stock)
    assert outcome.net == sum(compute_deltas(probed_stock))
    assert (outcome.low <= other_stock <= outcome.high) == (
        compute_deltas(other_stock) == compute_deltas(probed_stock)
    )


@hypothesis_settings(deadline=None, database=None)
@given(st.lists(MOVEMENT_LIST_STRATEGY, min_size=1, max_size=8), OPENING_STOCK_STRATEGY)
def test_chaining_finds_correct_opening_stock_for_each_slice(slices, opening_stock):
    expected = [opening_stock]
    for movements in slices[:-1]:
        expected.append(allocate_sequentially(expected[-1], movements)[-1][1])
    assert solve_opening_stocks(opening_stock, slices)[0] == expected


def test_hundreds_of_realistic_slices_converge_in_few_passes():
    rng = random.Random(1)
    movements = []
    for _ in range(28):
        movements.append(rng.randint(4_000, 7_000))
        sales = [-1, -2, -12, -999, -2_000_000_000]
        weights = [800, 170, 29, 0.7, 0.3]
        movements += rng.choices(sales, weights, k=4_000)
    slices = [movements[start : start + 400] for start in range(0, len(movements), 400)]
    assert len(slices) > 250
    assert solve_opening_stocks(100, slices)[1] <= 6


@pytest.mark.parametrize("slice_rows", [25, 1_000_000])
def test_allocation_matches_sequential_reference(spark, settings, slice_rows):
    settings(SLICE_ROWS_SETTING, slice_rows)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(3)
    groups = {
        "often empty": (5, rng.choices([-1, -2, -9, 25], [60, 20, 15, 5], k=400)),
        "never quite empty": (7, rng.choices([-2, -4, 11], [6, 3, 1], k=150)),
        "beyond 32 bits": (2**31 - 1, rng.choices([2**31 - 1, -5], k=90)),
        "in debt": (-40, rng.choices([-1, 3], k=90)),
        "small": (1, [-2, -1, -1]),
        "idle": (3, []),
    }
    rows = [
        (name, *step)
        for name, (_, movements) in groups.items()
        for step in enumerate(movements)
    ]
    opening_stocks = [(name, stock) for name, (stock, _) in groups.items()]
    rows += [("without opening", seq_no, 1) for seq_no in range(70)]
    rng.shuffle(rows)
    allocated_df = allocate(
        spark.createDataFrame(pd.DataFrame(rows, columns=["name", "no", "move"])),
        spark.createDataFrame(pd.DataFrame(opening_stocks, columns=["name", "stock"])),
        keys=["name"],
        order=["no"],
        move=F.col("move"),
        opening=F.col("stock"),
        columns=["no"],
    )
    expected = [("without opening", seq_no, None, None) for seq_no in range(70)]
    for name, (stock, movements) in groups.items():
        expected += [
            (name, seq_no, *step)
            for seq_no, step in enumerate(allocate_sequentially(stock, movements))
        ]
    assert sorted(map(tuple, allocated_df.collect())) == sorted(expected)
    lose_shuffle_files(spark)
    assert sorted(map(tuple, allocated_df.collect())) == sorted(expected)
