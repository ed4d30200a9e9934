"""Test the join-based upsert operators."""

import pytest
from pyspark.sql import functions as F

from stocktide.operators.merge import (
    absent_rows,
    best_per_key,
    full_sync,
    apply_sync_actions,
    update_changed,
)
from stocktide.schemas import INT, TEXT, TIME, build_schema
from tests.rows import START, timestamp_at, to_row_multiset, create_df, index_by_key

SCHEMA = build_schema(key=TEXT, value=INT, stamp=TIME)
LATER = timestamp_at(60)


def table(spark, timestamp, values):
    return create_df(
        spark,
        SCHEMA,
        ({"key": k, "value": v, "stamp": timestamp} for k, v in values.items()),
    )


@pytest.fixture
def target(spark):
    values = {"same": 1, "null": None, "filled": None, "emptied": 4, "gone": 5, None: 6}
    return table(spark, START, values)


@pytest.fixture
def source(spark):
    values = {"same": 1, "null": None, "filled": 3, "emptied": None, "new": 7, None: 6}
    return table(spark, LATER, values)


def test_insert_adds_only_missing_keys_and_is_idempotent(target, source):
    inserted_df = absent_rows(target, source, ["key"])
    assert index_by_key(inserted_df, "key", "value") == {"new": 7}
    assert absent_rows(target.union(inserted_df), source, ["key"]).isEmpty()


def test_composite_key_must_match_on_all_columns(target, source):
    inserted_df = absent_rows(target, source, ["key", "value"])
    assert index_by_key(inserted_df, "key", "value") == {
        "filled": 3,
        "emptied": None,
        "new": 7,
    }


def test_update_sets_timestamp_only_on_changed_rows(target, source):
    merged_df = update_changed(target, source, ["key"], ["value"], "stamp")
    rows_by_key = index_by_key(merged_df, "key", "value", "stamp")
    assert {
        key: (value, timestamp != START)
        for key, (value, timestamp) in rows_by_key.items()
    } == {
        "same": (1, False),
        "null": (None, False),
        "filled": (3, True),
        "emptied": (None, True),
        "gone": (5, False),
        None: (6, False),
    }


def test_full_sync_mirrors_source_and_preserves_unchanged_rows(target, source):
    actions_df = full_sync(target, source, ["key"], ["value"])
    assert index_by_key(actions_df, "key", "merge_action", "value", "stamp") == {
        "same": ("KEEP", 1, START),
        "null": ("KEEP", None, START),
        "filled": ("UPDATE", 3, LATER),
        "emptied": ("UPDATE", None, LATER),
        "gone": ("DELETE", 5, START),
        "new": ("INSERT", 7, LATER),
        None: ("KEEP", 6, START),
    }
    synced_df = apply_sync_actions(actions_df)
    resynced_df = full_sync(synced_df, source, ["key"], ["value"])
    assert to_row_multiset(resynced_df) == to_row_multiset(
        synced_df.withColumn("merge_action", F.lit("KEEP"))
    )


def test_keeps_top_ranked_row_per_key(target, source):
    deduplicated_df = best_per_key(
        target.union(source), ["key"], [F.desc("value"), "stamp"]
    )
    assert index_by_key(
        deduplicated_df.filter("key IN ('same', 'filled', 'emptied')"),
        "key",
        "value",
        "stamp",
    ) == {
        "same": (1, START),
        "filled": (3, LATER),
        "emptied": (4, START),
    }
