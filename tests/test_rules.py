"""Test the business rules against hand-calculated cases."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from stocktide.plans import gold
from stocktide.plans.collisions import collisions
from stocktide.plans.contention import find_displaced_sales
from stocktide.plans.decisions import decide
from stocktide.plans.validation import clean_events, deduplicate_rejected_rows, validate
from stocktide.policy import ACCEPTED, DEFAULT_POLICY, REJECTED, Policy
from stocktide.schemas import DECISION_COLUMNS
from stocktide.session import checkpoint_reliably
from tests.rows import (
    DAY,
    HOUR,
    START,
    baseline,
    events,
    index_by_key,
    make_baseline_row,
    make_restock,
    make_sale,
)


def decided(spark, baseline_rows, event_rows, policy=DEFAULT_POLICY):
    baseline_df = baseline(spark, *baseline_rows)
    clean_df = clean_events(
        validate(events(spark, *event_rows), baseline_df, policy), policy
    )
    return checkpoint_reliably(decide(clean_df, baseline_df))


def alerts(spark, baseline_rows, event_rows, policy=DEFAULT_POLICY):
    decided_df = decided(spark, baseline_rows, event_rows, policy)
    inventory_df = gold.inventory(decided_df, baseline(spark, *baseline_rows))
    alerts_df = gold.alerts(
        gold.compute_stock_outlook(inventory_df, decided_df, policy)
    )
    return index_by_key(alerts_df, "product_id", "alert_level", "hours_to_stockout")


def test_reject_reason_is_first_failed_rule(spark):
    # Deliberately corrupted rows: each fails its own rule and all subsequent rules.
    faults = [
        ("NULL_EVENT_ID", {"event_id": None}),
        ("INVALID_CHANNEL", {"channel": "pos"}),
        ("INVALID_EVENT_TYPE", {"event_type": None}),
        ("INVALID_QUANTITY", {"quantity": 0}),
        ("NULL_EVENT_TIME", {"event_time": None}),
        ("UNKNOWN_PRODUCT_STORE", {"store_id": None}),
    ]
    rows = [make_sale("", 0, _source="valid")]
    for reason, fault in reversed(faults):
        rows.append(rows[-1] | fault | {"_source": reason})
    validated_df = validate(events(spark, *rows), baseline(spark, make_baseline_row(1)))
    assert index_by_key(
        validated_df, "_source", "reject_reason", "channel_priority"
    ) == {
        "valid": (None, 1),
        **{
            reason: (reason, 99 if i < 2 else 1) for i, (reason, _) in enumerate(faults)
        },
    }


def test_deduplication_keeps_highest_priority_valid_row(spark):
    events_df = events(
        spark,
        make_sale("a", 0, -1, "POS", arrived=1),
        make_sale("a", 0, 1, "WEB", arrived=2),
        make_sale("a", 0, 2, "APP", arrived=4),
        make_sale("a", 0, 3, "APP", arrived=3),
        make_sale("A", 0, 4, "WEB"),
    )
    clean_df = clean_events(validate(events_df, baseline(spark, make_baseline_row(1))))
    assert index_by_key(clean_df, "event_id", "quantity") == {"a": 3, "A": 4}


def test_window_start_rounds_down_for_pre_epoch_timestamps(spark):
    pre_epoch_df = events(spark, make_sale("a", -START.timestamp() - 0.5))
    clean_df = clean_events(
        validate(pre_epoch_df, baseline(spark, make_baseline_row(1)))
    )
    window_start = datetime(1969, 12, 31, 23, 59, 50, tzinfo=UTC)
    assert index_by_key(clean_df, "event_id", "window_start") == {"a": window_start}


def test_row_hash_ignores_ingestion_metadata_but_not_null_position(spark):
    events_df = events(
        spark,
        make_sale("a", 0, product_id=None, store_id="x", arrived=9, _source="resend"),
        make_sale("a", 0, product_id=None, store_id="x", _source="first"),
        make_sale("a", 0, product_id="x", store_id=None, _source="swapped"),
    )
    hashes = index_by_key(
        deduplicate_rejected_rows(validate(events_df, baseline(spark))),
        "_source",
        "row_hash",
    )
    assert set(hashes) == {"first", "swapped"}
    assert hashes["first"] != hashes["swapped"]


def test_window_orders_by_restock_then_priority_then_time_without_partial_fills(spark):
    rows = [
        make_sale("web", 1, 1, "WEB"),
        make_sale("too many", 2, 3, "APP"),
        make_sale("app", 3, 2, "APP"),
        make_sale("pos", 4, 2),
        make_restock("truck", 9, 4, "WEB"),
        make_sale("next window", 10),
    ]
    assert index_by_key(
        decided(spark, [make_baseline_row(0)], rows), "event_id", *DECISION_COLUMNS
    ) == {
        "truck": (ACCEPTED, 0, 4),
        "pos": (ACCEPTED, 4, 2),
        "too many": (REJECTED, 2, 2),
        "app": (ACCEPTED, 2, 0),
        "web": (REJECTED, 0, 0),
        "next window": (REJECTED, 0, 0),
    }


def test_single_channel_excess_demand_is_oversell_attempt(spark):
    collisions_df = collisions(
        decided(
            spark,
            [make_baseline_row(1)],
            [make_sale("a", 1), make_sale("b", 2), make_sale("c", 11, 5)],
        )
    )
    epoch = int(START.timestamp())
    columns = ("collision_type", "accepted_channels", "rejected_channels")
    assert index_by_key(collisions_df, "collision_id", *columns) == {
        f"north|tea|{epoch}": ("OVERSELL_ATTEMPT", "POS", "POS"),
        f"north|tea|{epoch + 10}": ("OVERSELL_ATTEMPT", "", "POS"),
    }


def test_alert_thresholds_use_rate_rounded_to_six_decimals(spark):
    remaining_and_sold = {
        "under a day": (7, 7),
        "over a day": (8, 8),
        "72 h": (9, 3),
        "over 72 h": (6, 2),
    }
    baseline_rows = [
        make_baseline_row(remaining + sold, name)
        for name, (remaining, sold) in remaining_and_sold.items()
    ]
    event_rows = [
        make_sale(name, DAY, sold, product_id=name)
        for name, (_, sold) in remaining_and_sold.items()
    ]
    baseline_rows += [
        make_baseline_row(4, "low", min_stock=5),
        make_baseline_row(-1, "owed"),
        make_baseline_row(9, "yesterday", min_stock=None),
    ]
    event_rows += [make_sale("exactly a day old", 0, 8, product_id="yesterday")]
    assert alerts(spark, baseline_rows, event_rows) == {
        "under a day": ("CRITICAL", Decimal(24)),
        "over a day": ("WARNING", Decimal(24)),
        "72 h": ("WARNING", Decimal(72)),
        "over 72 h": ("OK", Decimal(72)),
        "low": ("CRITICAL", None),
        "owed": ("OUT_OF_STOCK", None),
        "yesterday": ("OK", None),
    }


def test_alert_hours_are_configurable(spark):
    policy = Policy(velocity_hours=2, critical_hours=1, warning_hours=5)
    rows = [make_sale("old", 0, 6), make_sale("recent", 3 * HOUR, 4)]
    assert alerts(spark, [make_baseline_row(20)], rows, policy) == {
        "tea": ("WARNING", Decimal(5))
    }


def test_channels_and_window_length_are_configurable(spark):
    policy = Policy({"WEB": 1, "KIOSK": 2, "POS": 2, "FAX": 7}, window_seconds=60)
    rows = [
        make_sale("pos", 1),
        make_sale("app", 2, 1, "APP"),
        make_sale("fax", 3, 1, "FAX"),
        make_sale("web", 59, 1, "WEB"),
    ]
    decided_df = decided(spark, [make_baseline_row(1)], rows, policy)
    collisions_df = collisions(decided_df, policy)
    assert index_by_key(collisions_df, "channels_involved", "accepted_channels") == {
        "WEB,POS,FAX": "WEB"
    }
    displaced_df = find_displaced_sales(decided_df, policy)
    assert index_by_key(displaced_df, "event_id", "overtaking_sales") == {
        "pos": 1,
        "fax": 1,
    }


@pytest.mark.parametrize(
    "rules", [{"channel_priority": {}}, {"window_seconds": 0}, {"critical_hours": 73}]
)
def test_invalid_policy_raises_value_error(rules):
    with pytest.raises(ValueError):
        Policy(**rules)
