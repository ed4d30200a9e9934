"""Test incremental processing, before and after a period close, and recovery from interruptions."""

import re
import shutil

import duckdb
import pytest

from stocktide.jobs.decide import decide_stock, log_collisions
from stocktide.jobs.master_data import correct_baseline, sync_baseline
from stocktide.jobs.periods import close_period
from stocktide.jobs.refresh import refresh, read_stock_outlook
from stocktide.operators.joins import BROADCAST_BYTES_SETTING
from stocktide.operators.lookups import join_lookup
from stocktide.plans.decisions import rewound_baseline
from stocktide.policy import ACCEPTED, REJECTED
from stocktide.sources.tables import Table
from stocktide.sources.warehouse import Warehouse
from stocktide.streaming.ingest import Delivery, store_clean
from tests.rows import (
    DAY,
    START,
    timestamp_at,
    to_row_multiset,
    baseline,
    events,
    index_by_key,
    make_baseline_row,
    make_restock,
    make_sale,
)
from tests.test_refresh import decisions, deliver_and_refresh, seed_baseline

PAIRS = [make_baseline_row(2), make_baseline_row(5, "jam"), make_baseline_row(5, "oil")]
HISTORY = [
    make_sale(f"{product} {day}", day * DAY, product_id=product)
    for product in ("tea", "jam", "oil")
    for day in (0, 1, 20)
]
UNIX_EPOCH_OFFSET_SECONDS = -int(START.timestamp())


@pytest.fixture(scope="module")
def first_run(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("first_run")))
    seed_baseline(warehouse, *PAIRS)
    deliver_and_refresh(warehouse, *HISTORY)
    return warehouse


@pytest.fixture
def running(spark, first_run, tmp_path):
    """Return a warehouse copy with three weeks of history, in which the last tea sale was rejected."""
    ignore = shutil.ignore_patterns("progress")
    return Warehouse(
        spark, str(shutil.copytree(first_run.root, tmp_path / "copy", ignore=ignore))
    )


def ingest_rows(warehouse, *rows):
    store_clean(Delivery(warehouse, 9, events(warehouse.spark, *rows)))


def carried(warehouse):
    return index_by_key(warehouse.clean.carried.read(), "product_id", "initial_stock")


@pytest.mark.parametrize("broadcast_bytes", [1, 2**26])
def test_very_late_event_reprocesses_only_its_product_store_pair(
    running, settings, broadcast_bytes
):
    settings(BROADCAST_BYTES_SETTING, broadcast_bytes)
    ingest_rows(
        running,
        make_restock("old", UNIX_EPOCH_OFFSET_SECONDS, 1),
        make_sale("new", 19 * DAY, product_id="jam"),
        *HISTORY,
    )
    decide_stock(running)
    staged = index_by_key(running.staged(), "event_id", "stock_after")
    assert staged == {
        "old": 3,
        "tea 0": 2,
        "tea 1": 1,
        "tea 20": 0,
        "new": 2,
        "jam 20": 1,
    }
    assert len(decisions(running)) == len(HISTORY) + 2
    assert index_by_key(log_collisions(running), "product_id", "merge_action") == {
        "tea": "DELETE"
    }
    assert log_collisions(running).isEmpty()


def test_baseline_update_reprocesses_pair_only_if_opening_stock_changes(spark, running):
    version = running.baseline.version()
    correct_baseline(running, baseline(spark, *PAIRS))
    assert running.baseline.version() == version

    correct_baseline(
        running, baseline(spark, make_baseline_row(2, store_name="Renamed"))
    )
    seed_baseline(running, make_baseline_row(1, "fig"))
    decide_stock(running)
    assert running.revision() == 1

    correct_baseline(running, baseline(spark, make_baseline_row(6, "jam")))
    decide_stock(running)
    staged = index_by_key(running.staged(), "event_id", "stock_after")
    assert staged == {"jam 0": 5, "jam 1": 4, "jam 20": 3}


def test_alerts_use_partition_pruning_and_predicate_pushdown(running, settings, capsys):
    settings("spark.sql.maxMetadataStringLength", 1000)
    read_stock_outlook(running).explain()
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: \[[^\]]*window_week#\d+ >= 2025-03-17", plan)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(event_time,2025-03-22", plan)


def test_stored_ids_are_prefiltered_before_shuffle(
    running, settings, monkeypatch, capsys
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(running.clean.pending, "append", lambda df, mark: df.explain())
    ingest_rows(running, make_sale("new", 0))
    pre_shuffle_plan = capsys.readouterr().out.rpartition(
        "Exchange hashpartitioning(event_id"
    )[2]
    assert re.search(
        r"Filter .*word_0.*\n.*BroadcastHashJoin \[block(.*\n)+.*FileScan",
        pre_shuffle_plan,
    )


def test_noop_refresh_preserves_published_tables_and_alert_changes(running):
    deliver_and_refresh(
        running, make_sale("all the jam", 21 * DAY, 2, product_id="jam")
    )
    refresh(running)
    alerts = duckdb.read_parquet(f"{running.root}/published/stock_alerts/*.parquet")
    stock = alerts.select("product_id, current_stock").fetchall()
    assert sorted(stock) == [("jam", 0), ("oil", 2), ("tea", 0)]
    alert_changes = index_by_key(
        running.alert_changes.read(), "product_id", "direction"
    )
    assert alert_changes == {"jam": "WORSE", "oil": "BETTER"}


def test_open_period_is_processed_without_archive_after_period_close(
    spark, running, tmp_path
):
    close_period(running)
    assert carried(running) == {"tea": 0, "jam": 3, "oil": 3}
    assert running.clean.decisions.table.read().count() == 3
    ingest_rows(
        running,
        make_sale("new", 19 * DAY, 3, product_id="jam"),
        make_sale("jam 0", 19 * DAY),
    )

    ignore = shutil.ignore_patterns("closed_events")
    warehouse_copy = Warehouse(
        spark, str(shutil.copytree(running.root, tmp_path / "open", ignore=ignore))
    )
    changes = index_by_key(
        decide_stock(warehouse_copy), "event_id", "resolution_status", "stock_before"
    )
    assert changes == {"new": (ACCEPTED, 3), "jam 20": (REJECTED, 0)}


def test_pair_reinserted_after_period_close_uses_new_opening_stock(spark, running):
    sync_baseline(running, baseline(spark, *PAIRS[1:]))
    close_period(running)
    seed_baseline(running, make_baseline_row(7))
    changes = index_by_key(decide_stock(running), "event_id", "stock_after")
    assert changes == {"tea 0": 6, "tea 1": 5, "tea 20": 4}
    assert carried(running) == {"tea": 5, "jam": 3, "oil": 3}


def test_period_close_and_backdated_events_recover_from_failure_after_each_write(
    running, monkeypatch
):
    original_write = Table._write
    written_paths = set()

    def write_and_fail_once(table, *args):
        result = original_write(table, *args)
        if table.path not in written_paths:
            written_paths.add(table.path)
            raise InterruptedError
        return result

    def retry_until_success(job):
        written_paths.clear()
        while True:
            try:
                return job(running)
            except InterruptedError:
                assert len(decisions(running)) >= len(HISTORY)

    with monkeypatch.context() as patched:
        patched.setattr(Table, "_write", write_and_fail_once)
        retry_until_success(close_period)
    ingest_rows(
        running, make_sale("backdated", DAY // 2), make_restock("found", 2 * DAY, 4)
    )
    monkeypatch.setattr(Table, "_write", write_and_fail_once)
    retry_until_success(decide_stock)
    retry_until_success(log_collisions)

    closed_statuses = index_by_key(
        running.clean.closed_events(), "event_id", "resolution_status"
    )
    assert len(closed_statuses) == 8 and (
        closed_statuses["backdated"],
        closed_statuses["tea 1"],
    ) == (ACCEPTED, REJECTED)
    assert (
        decisions(running)["tea 20"] == (ACCEPTED, 4, 3)
        and carried(running)["tea"] == 4
    )
    assert list(to_row_multiset(running.collisions.read().select("window_start"))) == [
        (timestamp_at(DAY),)
    ]
    totals = index_by_key(
        running.totals.read(), "product_id", "units_sold", "units_rejected"
    )
    assert totals == {"tea": (3, 1), "jam": (3, 0), "oil": (3, 0)}


def test_reprocessed_events_are_read_with_column_pruning(
    running, monkeypatch, settings, capsys
):
    def rewind_and_explain(latest_df, openings_df):
        rewound_df = rewound_baseline(latest_df, openings_df)
        rewound_df.explain()
        return rewound_df

    settings("spark.sql.maxMetadataStringLength", 1000)
    close_period(running)
    ingest_rows(
        running, make_restock("found", 2 * DAY, 4), make_sale("backdated", DAY // 2)
    )
    monkeypatch.setattr(
        "stocktide.plans.decisions.rewound_baseline", rewind_and_explain
    )
    changes = index_by_key(decide_stock(running), "event_id", "stock_after")
    assert changes == {"backdated": 0, "tea 1": 0, "found": 4, "tea 20": 3}
    columns = "store_id:string,stock_before:bigint,stock_after:bigint>"
    assert f"ReadSchema: struct<product_id:string,{columns}" in capsys.readouterr().out


def test_non_broadcast_lookup_joins_only_rows_near_reprocessed_ranges(
    spark, running, settings, monkeypatch
):
    join_inputs = []

    def spy_join_lookup(df, *args):
        join_inputs.append(sorted(index_by_key(df, "event_id", "revision").items()))
        return join_lookup(df, *args)

    correct_baseline(running, baseline(spark, make_baseline_row(6, "jam")))
    ingest_rows(running, make_sale("new", 19 * DAY, product_id="oil"))
    decide_stock(running)
    broadcast_result = decisions(running)
    settings(BROADCAST_BYTES_SETTING, 1)
    monkeypatch.setattr("stocktide.plans.decisions.join_lookup", spy_join_lookup)
    assert (
        decisions(running) == broadcast_result
        and len(broadcast_result) == len(HISTORY) + 1
    )
    assert join_inputs == [[("jam 0", 1), ("jam 1", 1), ("jam 20", 1), ("oil 20", 1)]]
