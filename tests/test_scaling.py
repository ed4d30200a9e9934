"""Test that partition sizes stay bounded as tables grow and that unnecessary shuffles are avoided."""

import re

import pytest
from pyspark.sql import functions as F

from stocktide.jobs.decide import log_collisions
from stocktide.operators import slicing
from stocktide.operators.allocation import allocate
from stocktide.operators.joins import BROADCAST_BYTES_SETTING
from stocktide.operators.slicing import SLICE_ROWS_SETTING
from stocktide.plans import ageing, collisions, validation
from stocktide.plans.validation import UNKNOWN_PAIR
from stocktide.policy import DEFAULT_POLICY
from stocktide.queries import common
from stocktide.queries import monitors as monitor_queries
from stocktide.queries.history import stock_ageing
from stocktide.schemas import EVENTS, ORDER_COLUMNS
from stocktide.sources.inputs import Inputs
from stocktide.streaming import ingest, monitors
from tests.rows import (
    HOUR,
    timestamp_at,
    to_row_multiset,
    index_by_key,
    make_baseline_row,
    make_restock,
    make_sale,
    write_inputs,
)
from tests.test_physical_plans import get_physical_plan, get_shuffle_keys


def get_max_partition_size(df):
    return max(df.rdd.glom().map(len).collect())


def test_allocation_partition_count_scales_with_rows(spark, settings):
    settings(SLICE_ROWS_SETTING, 1_000)
    allocated_df = allocate(
        spark.range(12_000).selectExpr("id div 10 AS key", "id"),
        spark.range(1_200).selectExpr("id AS key"),
        keys=["key"],
        order=["id"],
        move=F.lit(-1),
        opening=F.lit(5),
        columns=[],
    )
    assert get_max_partition_size(allocated_df) <= 1_000


def test_bursts_prefilter_isolated_sales_and_span_midnight(
    spark, tmp_path, monkeypatch
):
    midnight = 18 * HOUR
    row_counts = []
    original_running = monitors.running
    seconds = [*range(0, 5_000, 100), midnight - 20, midnight - 10, midnight]
    history = [make_sale(f"at {second}", second) for second in seconds]

    def running_spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_running(df, *args, **kwargs)

    monkeypatch.setattr(monitors, "running", running_spy)
    input_dir = write_inputs(tmp_path, history=history, baseline=[make_baseline_row(1)])
    bursts_df = monitor_queries.stream_sale_bursts(spark, input_dir)
    assert list(to_row_multiset(bursts_df)) == [
        ("north", "tea", timestamp_at(midnight - 20), timestamp_at(midnight), 3, 3, 1)
    ]
    assert max(row_counts) == 2


def test_full_resend_skips_event_id_prefilter(spark, small_tables, monkeypatch):
    inputs = Inputs(spark, small_tables)
    warehouse = common.create_baseline_warehouse(inputs)
    ingest.store_clean(ingest.Delivery(warehouse, 1, inputs.history))
    monkeypatch.setattr(
        ingest, "narrowed_to", lambda *_: pytest.fail("the ids were screened")
    )
    assert ingest.store_clean(ingest.Delivery(warehouse, 2, inputs.history)).isEmpty()


def test_event_log_is_smaller_than_default_parquet(
    spark, warehouse, medium_tables, tmp_path
):
    history_df = Inputs(spark, medium_tables).history
    history_df.write.parquet(str(tmp_path / "plain"))
    warehouse.log.append(history_df)
    warehouse_bytes, plain_bytes = (
        sum(file.stat().st_size for file in (tmp_path / name).rglob("*.parquet"))
        for name in ("warehouse", "plain")
    )
    assert warehouse_bytes < 0.75 * plain_bytes


def test_collision_log_aggregates_only_windows_with_rejections(
    spark, tmp_path, monkeypatch
):
    history = [make_sale(f"no {second}", second) for second in range(0, 200, 5)]
    inputs = Inputs(
        spark, write_inputs(tmp_path, history=history, baseline=[make_baseline_row(39)])
    )
    row_counts = []
    original_collisions = collisions.collisions

    def collisions_spy(df, policy):
        row_counts.append(df.count())
        return original_collisions(df, policy)

    monkeypatch.setattr(collisions, "collisions", collisions_spy)
    collisions_df = log_collisions(common.create_decided_warehouse(inputs))
    assert list(
        to_row_multiset(collisions_df.select("window_start", "events_count"))
    ) == [(timestamp_at(190), 2)]
    assert row_counts == [2]


def test_alerts_read_only_required_columns(spark, small_tables, capsys):
    outlook_df = common.outlook(Inputs(spark, small_tables))
    assert "ReadSchema: struct<event_time:timestamp>" in get_physical_plan(
        outlook_df, capsys
    )


def test_ageing_scans_each_sale_once(spark, tmp_path, monkeypatch):
    history = [
        make_restock("lot", 0, 9),
        *(make_sale(f"no {n}", n * HOUR, 2) for n in range(1, 6)),
    ]
    row_counts, original_running = [], ageing.running

    def running_spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_running(df, *args, **kwargs)

    monkeypatch.setattr(ageing, "running", running_spy)
    lots_df = stock_ageing(
        spark, write_inputs(tmp_path, history=history, baseline=[make_baseline_row(3)])
    )
    lot_metrics = index_by_key(
        lots_df, "lot_no", "units_sold", "units_left", "mean_shelf_hours"
    )
    assert lot_metrics == {0: (3, 0, None), 1: (7, 2, pytest.approx(26 / 7))}
    assert max(row_counts) == 5 + 2 * 2


@pytest.fixture(scope="module")
def two_runs(spark, tmp_path_factory):
    """Load two batches with a late sale of the last unit, a resend, an ID conflict and an invalid row."""
    history = [make_sale("a", 0), make_sale("b", 50), make_sale("bad", 0, -1)]
    live = [
        make_sale("late", 20),
        make_sale("a", 0, _source="relay"),
        make_sale("b", 50, 7),
    ]
    input_dir = write_inputs(
        tmp_path_factory.mktemp("two_runs"),
        history=history,
        live=live,
        baseline=[make_baseline_row(2)],
    )
    inputs = Inputs(spark, input_dir)
    return common.create_warehouse_from_deliveries(inputs, inputs.history, inputs.live)


def test_reading_revised_events_does_not_shuffle(two_runs, capsys):
    clean_df = two_runs.clean.read()
    assert get_shuffle_keys(get_physical_plan(clean_df, capsys)) == []
    assert index_by_key(clean_df, "event_id", "stock_before") == {
        "a": 2,
        "late": 1,
        "b": 0,
    }


def test_panes_are_shuffled_before_explode(spark, small_tables, capsys):
    plan = get_physical_plan(
        monitor_queries.stream_sliding_velocity(spark, small_tables), capsys
    )
    assert re.findall("Exchange|Expand|Generate", plan) == ["Generate", "Exchange"]


def test_validation_does_not_shuffle_with_large_baseline(
    spark, settings, tmp_path, capsys
):
    settings(BROADCAST_BYTES_SETTING, 1_000)
    settings("spark.sql.autoBroadcastJoinThreshold", 1)
    baseline_rows = [
        make_baseline_row(1),
        *(make_baseline_row(1, f"product {n}") for n in range(100)),
    ]
    history = [
        make_sale("a", 0),
        make_sale("b", 0, product_id="x"),
        make_sale("c", 0, store_id=None),
    ]
    inputs = Inputs(
        spark, write_inputs(tmp_path, history=history, baseline=baseline_rows)
    )
    validated_df = common.validated(inputs)
    assert get_shuffle_keys(get_physical_plan(validated_df, capsys)) == []
    reasons = index_by_key(validated_df, "event_id", "reject_reason")
    assert reasons == {"a": None, "b": UNKNOWN_PAIR, "c": UNKNOWN_PAIR}


def test_daily_history_partition_count_scales_with_pairs(spark, settings, tmp_path):
    settings(SLICE_ROWS_SETTING, 1_000)
    baseline_rows = [
        make_baseline_row(1),
        *(make_baseline_row(1, f"product {n}") for n in range(1_500)),
    ]
    inputs = Inputs(
        spark,
        write_inputs(tmp_path, history=[make_sale("a", 0)], baseline=baseline_rows),
    )
    assert get_max_partition_size(common.load_daily_history(inputs)) <= 1_000


@pytest.fixture
def compared_copies(monkeypatch):
    """Record the input row count of each deduplication by event ID."""
    row_counts = []
    original_best_per_key = validation.best_per_key

    def best_per_key_spy(df, keys, order):
        if keys == ["event_id"]:
            row_counts.append(df.count())
        return original_best_per_key(df, keys, order)

    monkeypatch.setattr(validation, "best_per_key", best_per_key_spy)
    return row_counts


def test_large_batch_shuffles_only_duplicate_ids(
    spark, small_slices, compared_copies, tmp_path
):
    history = [
        make_sale(f"no {second}", second, channel="APP") for second in range(200)
    ]
    history += [
        make_sale("no 1", 1, 5),
        make_sale("no 2", 2, 5, "WEB"),
        make_sale("no 3", 3, -5),
    ]
    history += [make_sale(None, 0), make_sale(None, 1), history[4]]
    inputs = Inputs(
        spark, write_inputs(tmp_path, history=history, baseline=[make_baseline_row(1)])
    )
    warehouse = common.create_warehouse_from_deliveries(
        inputs, inputs.history, stop_after="ingest"
    )
    quantities = index_by_key(warehouse.clean.read(), "event_id", "quantity")
    assert quantities == {f"no {second}": 1 for second in range(200)} | {"no 1": 5}
    assert compared_copies == [7]


def test_initial_decisions_do_not_shuffle_constant_or_derived_columns(
    spark, tmp_path, monkeypatch
):
    history = [make_sale("a", 0), make_sale("b", 50)]
    inputs = Inputs(
        spark, write_inputs(tmp_path, history=history, baseline=[make_baseline_row(1)])
    )
    shuffled_columns = set()
    original_gathered = slicing.gathered

    def gathered_spy(df, *args):
        shuffled_columns.update(df.columns)
        return original_gathered(df, *args)

    monkeypatch.setattr(slicing, "gathered", gathered_spy)
    staged_df = common.create_decided_warehouse(inputs).staged()
    assert index_by_key(
        staged_df, "event_id", "stock_before", "old_status", "window_week"
    ) == {
        "a": (1, "PENDING", timestamp_at(0).date()),
        "b": (0, "PENDING", timestamp_at(0).date()),
    }
    extra_columns = shuffled_columns - {*EVENTS.names, *ORDER_COLUMNS}
    assert extra_columns == {"processed_at", "delivery", "intake", "_opening"}


def test_large_incremental_batch_joins_only_overlapping_ids(
    spark, small_slices, tmp_path, monkeypatch
):
    history = [make_sale(f"old {second}", second) for second in range(200)]
    live = [make_sale(f"new {second}", second, 2) for second in range(200)] + [
        make_sale("old 1", 1, 2)
    ]
    inputs = Inputs(
        spark,
        write_inputs(
            tmp_path, history=history, live=live, baseline=[make_baseline_row(1)]
        ),
    )
    row_counts = []
    original_absent_rows = validation.absent_rows

    def absent_rows_spy(target, source, *args, **kwargs):
        row_counts.append((target.count(), source.count()))
        return original_absent_rows(target, source, *args, **kwargs)

    monkeypatch.setattr(validation, "absent_rows", absent_rows_spy)
    warehouse = common.create_baseline_warehouse(inputs)
    ingest.store_clean(ingest.Delivery(warehouse, 1, inputs.history))
    inserted_df = ingest.store_clean(ingest.Delivery(warehouse, 2, inputs.live))
    assert index_by_key(inserted_df, "event_id", "quantity") == {
        f"new {second}": 2 for second in range(200)
    }
    assert row_counts == [(1, 1)]


def test_monitors_read_batch_without_joining_later_revisions(two_runs, capsys):
    first_batch_df = monitors.Intake(two_runs, 1, DEFAULT_POLICY).events()
    assert "Join" not in get_physical_plan(first_batch_df, capsys)
    assert index_by_key(first_batch_df, "event_id", "quantity") == {"a": 1, "b": 1}
