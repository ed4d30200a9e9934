"""Test that sliced prefix scans match standard window functions and keep slice sizes bounded."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stocktide.operators.running import with_interval_totals, with_global_rank, running
from stocktide.operators.slicing import SLICE, split_hot_groups
from tests.rows import to_row_multiset, index_by_key


@pytest.fixture
def skewed(spark):
    """Return 900 rows: a third with a null key, a third with one hot key, the rest in groups of ten."""
    return spark.range(900, numPartitions=9).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id div 30 END AS key",
        "if(id % 7 = 0, NULL, pmod(hash(id), 50)) AS value",
    )


@pytest.mark.parametrize("exclusive", [False, True])
def test_running_aggregates_match_window_functions(skewed, small_slices, exclusive):
    aggregations = {"total": (F.sum, F.col("value")), "least": (F.min, F.col("value"))}
    window_spec = Window.partitionBy("key").orderBy(F.desc("id"))
    window_spec = window_spec.rowsBetween(
        Window.unboundedPreceding, -1 if exclusive else 0
    )
    expected_columns = {
        name: agg_func(value).over(window_spec)
        for name, (agg_func, value) in aggregations.items()
    }
    result = running(
        skewed, ["key"], [F.desc("id")], exclusive=exclusive, **aggregations
    )
    assert to_row_multiset(result) == to_row_multiset(
        skewed.withColumns(expected_columns)
    )


@pytest.mark.parametrize("order", ["id", "key"], ids=["distinct", "all tied"])
def test_split_hot_groups_bounds_slice_size_and_preserves_rows(
    skewed, small_slices, order
):
    regular_df, hot_df = split_hot_groups(skewed, ["key"], [order])
    combined_df = regular_df.unionByName(hot_df, allowMissingColumns=True)
    assert to_row_multiset(combined_df.drop(SLICE)) == to_row_multiset(skewed)
    assert (
        combined_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0] <= 100
    )


@pytest.mark.parametrize("descending", [False, True])
def test_global_rank_matches_unpartitioned_window(skewed, settings, descending):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    window_spec = Window.orderBy(F.desc("value") if descending else "value")
    expected_df = skewed.withColumn("place", F.rank().over(window_spec))
    assert to_row_multiset(
        with_global_rank(skewed, ["value"], "place", descending)
    ) == to_row_multiset(expected_df)


def test_intervals_include_start_and_exclude_end(spark):
    points_df = spark.range(7).selectExpr("'a' AS key", "id AS time")
    intervals_df = spark.createDataFrame(
        [("a", 1, 4, 1), ("a", 3, 5, 10), ("a", 4, 4, 100), ("b", 0, 9, 1000)],
        ["key", "span_start", "span_end", "weight"],
    )
    totals_df = with_interval_totals(
        points_df, intervals_df, ["key"], "time", ["weight"]
    )
    assert index_by_key(totals_df, "time", "weight") == dict(
        enumerate([0, 1, 1, 11, 10, 0, 0])
    )
