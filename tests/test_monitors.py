"""Test that monitor results do not depend on how the stream is split into batches."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from stocktide.jobs.master_data import load_baseline, release_quarantined
from stocktide.jobs.refresh import refresh
from stocktide.queries import monitors_sql
from stocktide.queries.common import create_baseline_warehouse
from stocktide.sources.inputs import Inputs
from stocktide.streaming import monitors
from stocktide.streaming.ingest import Delivery, ingest, store_clean
from tests.rows import (
    to_row_multiset,
    baseline,
    events,
    index_by_key,
    make_baseline_row,
    run_sql,
    make_sale,
)

MONITORS_UNDER_TEST = (
    monitors.window_sales,
    monitors.pane_sales,
    monitors.rival_counts,
    monitors.hourly_arrivals,
)


@pytest.fixture(scope="module")
def streamed(spark, awkward_tables):
    """Ingest the history in three batches spanning its full time range; duplicates share a batch."""
    inputs = Inputs(spark, awkward_tables)
    warehouse = create_baseline_warehouse(inputs)
    for bucket in range(3):
        warehouse.log.append(
            inputs.history.filter(F.pmod(F.hash("event_id"), 3) == bucket)
        )
        ingest(
            warehouse,
            sinks=[store_clean, *(monitor.record for monitor in MONITORS_UNDER_TEST)],
        )
    return warehouse


@pytest.mark.parametrize(
    ("view", "statement"),
    [
        pytest.param(
            monitors.contested_windows, monitors_sql.STREAM_WINDOW_DEMAND, id="windows"
        ),
        pytest.param(
            monitors.sliding_demand, monitors_sql.STREAM_SLIDING_VELOCITY, id="sliding"
        ),
        pytest.param(
            monitors.sale_bursts, monitors_sql.STREAM_SALE_BURSTS, id="bursts"
        ),
        pytest.param(
            monitors.rivalled_sales, monitors_sql.STREAM_CHANNEL_RIVALS, id="rivals"
        ),
        pytest.param(
            monitors.source_health, monitors_sql.STREAM_SOURCE_HEALTH, id="health"
        ),
    ],
)
def test_out_of_order_batches_match_reference_sql(
    streamed, awkward_tables, small_slices, view, statement
):
    assert to_row_multiset(view(streamed)) == to_row_multiset(
        run_sql(awkward_tables, statement)
    )


def test_batch_replay_is_idempotent(streamed):
    before = [
        to_row_multiset(monitor.read(streamed)) for monitor in MONITORS_UNDER_TEST
    ]
    for monitor in MONITORS_UNDER_TEST:
        monitor.record(Delivery(streamed, 3, streamed.log.read()))
    assert [
        to_row_multiset(monitor.read(streamed)) for monitor in MONITORS_UNDER_TEST
    ] == before


def test_backfilled_monitor_matches_incremental_monitor(spark, warehouse):
    incremental_monitors = [
        monitors.window_sales,
        monitors.stock_levels,
        monitors.late_events,
    ]
    backfilled_monitors = [
        replace(monitor, name=f"late_{monitor.name}")
        for monitor in incremental_monitors
    ]

    def refresh_and_catch_up(active_monitors):
        refresh(warehouse, stop_after="decisions")
        with ThreadPoolExecutor(4) as pool:
            list(pool.map(lambda monitor: monitor.catch_up(warehouse), active_monitors))

    load_baseline(warehouse, baseline(spark, make_baseline_row(5)))
    unknown_product_sale = make_sale("c", 0, product_id="x")
    warehouse.log.append(
        events(spark, make_sale("a", 0), make_sale("b", 50, 4), unknown_product_sale)
    )
    refresh_and_catch_up(incremental_monitors)
    load_baseline(warehouse, baseline(spark, make_baseline_row(3, "x")))
    release_quarantined(warehouse)
    warehouse.log.append(events(spark, make_sale("d", 20, 2)))
    refresh_and_catch_up(incremental_monitors)
    refresh_and_catch_up([*backfilled_monitors, monitors.hourly_arrivals])

    for backfilled, incremental in zip(backfilled_monitors, incremental_monitors):
        assert to_row_multiset(backfilled.read(warehouse)) == to_row_multiset(
            incremental.read(warehouse)
        )
    levels_df = monitors.stock_levels.read(warehouse).drop("store_id", "week_start")
    assert sorted(to_row_multiset(levels_df)) == [
        ("tea", 1, 2, 3, 4),
        ("tea", 2, 0, 5, 0),
        ("x", 1, 2, 1, 0),
    ]
    assert index_by_key(monitors.source_health(warehouse), "_source", "row_count") == {
        "till": 4
    }
