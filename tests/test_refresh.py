"""End-to-end refresh tests: initial loads, late events, resends, failures and master data changes."""

import shutil
from decimal import Decimal
from pathlib import Path

import pytest
import xxhash

from stocktide.jobs.decide import decide_stock
from stocktide.jobs.master_data import load_baseline, release_quarantined, sync_baseline
from stocktide.jobs.periods import close_period
from stocktide.jobs.refresh import refresh
from stocktide.plans.decisions import decide
from stocktide.policy import ACCEPTED, REJECTED, Policy
from stocktide.queries import common
from stocktide.schemas import DECISION_COLUMNS
from stocktide.session import checkpoint_reliably
from stocktide.sources.inputs import Inputs
from stocktide.sources.warehouse import Warehouse
from stocktide.streaming.ingest import ingest
from tests.rows import (
    DAY,
    timestamp_at,
    to_row_multiset,
    baseline,
    events,
    index_by_key,
    make_baseline_row,
    make_restock,
    make_sale,
)

PAIRS = [
    make_baseline_row(7, "tea", min_stock=2),
    make_baseline_row(5, "lamp"),
    make_baseline_row(4, "jam"),
    make_baseline_row(0, "rope", "south"),
    make_baseline_row(30, "salt", "south", min_stock=30),
]

FIRST_HOUR = [
    # Conflicting duplicates of one event ID; the later arrival has the higher channel priority.
    make_sale("tea box", 40, 4, "WEB"),
    make_sale("tea box", 40, 3, "APP", arrived=500),
    # Sales are never partially filled: a small one is still accepted after a large one is rejected.
    make_sale("tea crate", 55, 6),
    make_sale("tea bag", 57),
    # Window boundaries: the first and last second of one window, and the first of the next.
    make_sale("lamps early", 120, 2, "WEB", product_id="lamp"),
    make_sale("lamps in bulk", 123, 4, "APP", product_id="lamp"),
    make_sale("lamps at the till", 129, 2, product_id="lamp"),
    make_sale("last lamp", 130, product_id="lamp"),
    # A restock covers an earlier sale in the same window.
    make_sale("rope order", 3601, 8, "APP", product_id="rope", store_id="south"),
    make_restock("rope van", 3609, 12, "WEB", product_id="rope", store_id="south"),
    # These rows are deliberately invalid.
    make_sale("refund", 900, event_type="RETURN"),
    make_sale("undated", None),
    make_sale("unlisted", 700, product_id="fig"),
    make_sale("unlisted", 700, product_id="fig", arrived=2000),
]


def deliver_and_refresh(warehouse, *rows, **options):
    warehouse.log.append(events(warehouse.spark, *rows))
    refresh(warehouse, **options)


def seed_baseline(warehouse, *baseline_rows):
    return load_baseline(warehouse, baseline(warehouse.spark, *baseline_rows))


def decisions(warehouse):
    return index_by_key(warehouse.clean.read(), "event_id", *DECISION_COLUMNS)


def list_silver_files(warehouse):
    return set(Path(warehouse.path, "silver").rglob("*"))


def list_first_week_files(warehouse):
    return {
        file
        for file in list_silver_files(warehouse)
        if "window_week=2025-03-03" in file.parts
    }


@pytest.fixture(scope="module")
def first_hour(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("first_hour")))
    seed_baseline(warehouse, *PAIRS)
    deliver_and_refresh(warehouse, *FIRST_HOUR)
    return warehouse


@pytest.fixture
def own_copy(spark, first_hour, tmp_path):
    """Return a copy of the `first_hour` warehouse that a test can safely modify."""
    shutil.copytree(first_hour.root, tmp_path / "copy")
    return Warehouse(spark, str(tmp_path / "copy"))


def test_initial_refresh_builds_gold_tables(first_hour):
    assert index_by_key(
        first_hour.inventory.read(), "product_id", "current_stock", "last_event_time"
    ) == {
        "tea": (3, timestamp_at(57)),
        "lamp": (0, timestamp_at(130)),
        "jam": (4, None),
        "rope": (4, timestamp_at(3609)),
        "salt": (30, None),
    }
    assert set(to_row_multiset(first_hour.channel_sales.read())) == {
        ("north", "POS", 4, 6, 4),
        ("north", "APP", 3, 4, 2),
        ("north", "WEB", 2, 0, 1),
        ("south", "APP", 8, 0, 1),
        ("south", "WEB", 0, 0, 0),
    }
    columns = ("units_per_hour", "hours_to_stockout", "alert_level")
    assert index_by_key(first_hour.alerts.read(), "product_id", *columns) == {
        "tea": (Decimal("0.167"), 18, "CRITICAL"),
        "lamp": (Decimal("0.208"), 0, "OUT_OF_STOCK"),
        "jam": (0, None, "OK"),
        "rope": (Decimal("0.333"), 12, "CRITICAL"),
        "salt": (0, None, "CRITICAL"),
    }


def test_late_events_update_only_affected_rows(warehouse):
    seed_baseline(
        warehouse,
        make_baseline_row(2),
        make_baseline_row(0, "jam"),
        make_baseline_row(0, "oil"),
    )
    two_weeks = 14 * DAY
    deliver_and_refresh(
        warehouse,
        make_sale("long ago", 0),
        make_sale("oil", 0, product_id="oil"),
        make_sale("web", two_weeks + 1, 1, "WEB"),
        make_sale("jam", two_weeks + 1, product_id="jam"),
        make_sale("hopeless", two_weeks + 60),
    )
    processed_at_before = index_by_key(
        warehouse.clean.read(), "event_id", "processed_at"
    )
    first_week_files = list_first_week_files(warehouse)
    collisions_before = to_row_multiset(
        warehouse.collisions.read().select("product_id", "window_start", "resolved_at")
    )
    assert collisions_before.total() == 3

    deliver_and_refresh(
        warehouse,
        make_sale("pos", two_weeks + 5),
        make_restock("truck", two_weeks - 60, 1, product_id="jam"),
        make_sale("web", two_weeks + 1, 1, "POS"),
    )
    assert decisions(warehouse) == {
        "long ago": (ACCEPTED, 2, 1),
        "oil": (REJECTED, 0, 0),
        "pos": (ACCEPTED, 1, 0),
        "web": (REJECTED, 0, 0),
        "hopeless": (REJECTED, 0, 0),
        "truck": (ACCEPTED, 0, 1),
        "jam": (ACCEPTED, 1, 0),
    }
    staged = index_by_key(warehouse.staged(), "event_id", "changed")
    assert staged == dict.fromkeys(["pos", "web", "truck", "jam"], True) | {
        "hopeless": False
    }
    processed_at_after = index_by_key(
        warehouse.clean.read(), "event_id", "processed_at"
    )
    unchanged_ids = {
        event_id
        for event_id, _ in processed_at_before.items() & processed_at_after.items()
    }
    assert unchanged_ids == {"long ago", "oil", "hopeless"}
    assert first_week_files and list_first_week_files(warehouse) == first_week_files
    collisions_after = to_row_multiset(
        warehouse.collisions.read().select("product_id", "window_start", "resolved_at")
    )
    assert [row[:2] for row in collisions_before - collisions_after] == [
        ("jam", timestamp_at(two_weeks))
    ]
    assert [row[:2] for row in collisions_after - collisions_before] == [
        ("tea", timestamp_at(two_weeks))
    ]


def test_new_master_data_releases_quarantined_events_once(own_copy):
    before = decisions(own_copy)
    inserted_df = seed_baseline(
        own_copy, make_baseline_row(99), make_baseline_row(3, "fig")
    )
    assert index_by_key(inserted_df, "product_id", "initial_stock") == {"fig": 3}
    assert seed_baseline(own_copy, make_baseline_row(4, "fig")).isEmpty()
    assert release_quarantined(own_copy).count() == 1
    assert release_quarantined(own_copy).isEmpty()
    decide_stock(own_copy)
    assert decisions(own_copy) == before | {"unlisted": (ACCEPTED, 3, 2)}
    assert decide_stock(own_copy).isEmpty()


def test_opening_stock_correction_recomputes_decisions_without_new_events(
    spark, own_copy
):
    corrected_rows = [
        make_baseline_row(6, "lamp") if row["product_id"] == "lamp" else row
        for row in PAIRS
    ]
    sync_baseline(own_copy, baseline(spark, *corrected_rows))
    assert index_by_key(decide_stock(own_copy), "event_id", *DECISION_COLUMNS) == {
        "lamps at the till": (ACCEPTED, 6, 4),
        "lamps in bulk": (ACCEPTED, 4, 0),
        "lamps early": (REJECTED, 0, 0),
        "last lamp": (REJECTED, 0, 0),
    }


def test_pair_removed_from_baseline_retains_stored_events(spark, own_copy):
    before = to_row_multiset(own_copy.clean.read())
    sync_baseline(own_copy, baseline(spark, make_baseline_row(1, "rope", "south")))
    changed = index_by_key(decide_stock(own_copy), "event_id", "stock_after")
    assert changed == {"rope van": 13, "rope order": 5}
    after = to_row_multiset(own_copy.clean.read())
    assert sorted(row[0] for row in (before - after) + (after - before)) == sorted(
        [*changed] * 2
    )


def test_changing_window_length_requires_reset(warehouse):
    ingest(warehouse)
    ingest(warehouse, Policy(warning_hours=96))
    with pytest.raises(ValueError, match='"window_seconds": 10'):
        ingest(warehouse, Policy(window_seconds=30))
    ingest(warehouse.reset(), Policy(window_seconds=30))


def test_replaying_only_open_period_reproduces_its_decisions(spark, awkward_tables):
    inputs = Inputs(spark, awkward_tables)
    expected_df = checkpoint_reliably(decide(common.clean(inputs), inputs.baseline))
    period = close_period(common.create_decided_warehouse(inputs))
    columns = ["event_id", *DECISION_COLUMNS]
    assert not period.closed_events.isEmpty()
    combined_df = period.closed_events.union(period.open_events)
    assert to_row_multiset(combined_df.select(columns)) == to_row_multiset(
        expected_df.select(columns)
    )
    replayed_df = decide(period.open_events, period.baseline)
    assert to_row_multiset(replayed_df.select(columns)) == to_row_multiset(
        period.open_events.select(columns)
    )
