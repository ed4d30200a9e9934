"""Test that lookup joins broadcast only within the size limit and otherwise salt hot keys."""

import pytest
from pyspark.sql import functions as F

from stocktide.operators.joins import BROADCAST_BYTES_SETTING, fits_broadcast
from stocktide.operators.lookups import join_lookup, narrowed_to
from stocktide.operators.slicing import SLICE_ROWS_SETTING, find_hot_groups
from stocktide.session import checkpoint_reliably, estimate_bytes
from tests.rows import to_row_multiset

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third with key 0, a third with a null key, the rest in small groups."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id div 30 END AS key"
    return spark.range(1_800, numPartitions=10).selectExpr(key_expr, "id")


@pytest.fixture
def table(spark):
    return spark.range(40).selectExpr("id AS key", "string(id) AS name")


def test_broadcast_check_uses_uncompressed_size_not_file_size(
    spark, settings, tmp_path
):
    settings(BROADCAST_BYTES_SETTING, 100_000)
    spark.range(2_000).selectExpr("repeat('x', 100) AS text", "id").write.parquet(
        f"{tmp_path}/t"
    )
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 100_000
    texts_df = spark.read.parquet(f"{tmp_path}/t")
    assert not fits_broadcast(texts_df)
    assert fits_broadcast(texts_df.filter("id < 500"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(rows, table, settings, small_slices, how):
    settings(BROADCAST_THRESHOLD_KEY, -1)
    assert to_row_multiset(join_lookup(rows, table, ["key"], how)) == to_row_multiset(
        rows.join(table, "key", how)
    )


def test_hot_key_is_distributed_across_partitions(rows, table, settings, small_slices):
    settings(BROADCAST_THRESHOLD_KEY, -1)
    settings("spark.sql.adaptive.enabled", "false")
    joined_df = join_lookup(rows, table, ["key"], "left").withColumn(
        "task", F.spark_partition_id()
    )
    assert (
        joined_df.groupBy("key", "task").count().agg(F.max("count")).first()[0] <= 240
    )


def test_prefilters_rows_by_key_with_and_without_auto_broadcast(rows, table, settings):
    keys_df = table.select("key").filter("key = 0")
    assert narrowed_to(rows, keys_df).count() == 610
    settings(BROADCAST_THRESHOLD_KEY, -1)
    assert to_row_multiset(narrowed_to(rows, keys_df)) == to_row_multiset(
        rows.filter("key = 0")
    )


def test_number_of_hot_groups_is_not_capped(spark, settings):
    settings(SLICE_ROWS_SETTING, 1)
    df = spark.range(120_000).selectExpr("id % 20000 AS key")
    assert find_hot_groups(df, ["key"]).slices == 120_000


def test_size_estimates_stay_bounded_after_repeated_self_joins(spark):
    df = spark.range(10, numPartitions=1)
    for _ in range(8):
        df = checkpoint_reliably(df.join(df, "id"))
    assert estimate_bytes(df) < 2**63 and df.count() == 10 and fits_broadcast(df)


def test_binary_and_array_columns_count_towards_broadcast_limit(spark, settings):
    settings(BROADCAST_BYTES_SETTING, 1000)
    single_row_df = spark.range(1)
    assert fits_broadcast(
        single_row_df.selectExpr("binary(space(400))", "sequence(1, 50)")
    )
    assert not fits_broadcast(
        single_row_df.selectExpr("binary(space(600))", "sequence(1, 50)")
    )
