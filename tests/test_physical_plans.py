"""Test the physical plan properties that determine job performance at scale."""

import re

from stocktide.plans import gold
from stocktide.queries import common, feed
from stocktide.sources.inputs import Inputs


def get_physical_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def get_shuffle_keys(plan):
    """Return the first partitioning key of each hash shuffle, in execution order."""
    return re.findall(r"Exchange hashpartitioning\((\w+)#", plan)[::-1]


def test_deciding_raw_events_shuffles_once_by_id_and_once_by_pair(
    spark, small_tables, capsys
):
    plan = get_physical_plan(common.decided(Inputs(spark, small_tables)), capsys)
    assert get_shuffle_keys(plan) == ["event_id", "store_id"]
    assert plan.count("MapInArrow") == 1


def test_events_are_partially_deduplicated_before_shuffle(spark, small_tables, capsys):
    plan = get_physical_plan(common.clean(Inputs(spark, small_tables)), capsys)
    assert re.search(
        r"Exchange hashpartitioning\(event_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, small_tables, capsys):
    plan = get_physical_plan(feed.arrival_lag_profile(spark, small_tables), capsys)
    assert (
        "ReadSchema: struct<event_time:timestamp,_ingested_at:timestamp,_source:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(event_time)]" in plan


def test_alerts_as_of_time_avoids_nested_loop_and_cartesian_joins(
    spark, small_tables, capsys
):
    plan = get_physical_plan(
        gold.alerts(common.outlook(Inputs(spark, small_tables))), capsys
    )
    assert "NestedLoop" not in plan and "Cartesian" not in plan
