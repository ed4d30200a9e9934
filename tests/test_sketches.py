"""Check that approximate queries stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from pathlib import Path

import pytest

from stocktide.operators.bloom import build_filter, with_membership
from stocktide.plans.sketches import find_hot_pairs
from stocktide.queries import feed
from stocktide.queries.common_sql import HISTORY_CTES, local_date
from tests.rows import to_row_multiset, index_by_key, run_sql


@pytest.fixture(params=["medium_tables", "awkward_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    exact_sql = f"""
        SELECT store_id, day, count(*), count(DISTINCT event_id), count(DISTINCT product_id)
        FROM (SELECT *, {local_date("_ingested_at")} AS day FROM inventory_events_raw)
        GROUP BY GROUPING SETS ((store_id, day), (store_id))"""
    exact_counts = {
        row[:3]: row[3:] for row in to_row_multiset(run_sql(tables, exact_sql))
    }
    approx_counts = {
        row[:3]: row[3:]
        for row in to_row_multiset(feed.approx_distinct_counts(spark, tables))
    }
    assert approx_counts.keys() == exact_counts.keys()
    for key, counts in exact_counts.items():
        assert approx_counts[key] == pytest.approx(counts, rel=0.04)


def test_approx_lag_quantiles_are_observed_values_within_rank_error(spark, tables):
    exact_sql = f"""{HISTORY_CTES}
        SELECT store_id, channel,
               list_sort(list(epoch_us(_ingested_at) - epoch_us(event_time))) AS lags
        FROM valid GROUP BY ALL"""
    rows = run_sql(tables, exact_sql).to_pylist()
    lags_by_group = {(row["store_id"], row["channel"]): row["lags"] for row in rows}
    for store, channel, count, *quantiles in to_row_multiset(
        feed.approx_lag_quantiles(spark, tables)
    ):
        lags = lags_by_group.pop((store, channel))
        assert count == len(lags)
        for probability, lag in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            assert lag in lags
            assert bisect_left(lags, lag) <= (probability + 0.002) * count + 1
            assert bisect_right(lags, lag) >= (probability - 0.002) * count - 1
    assert not lags_by_group


def test_approx_hot_pairs_returns_pairs_above_frequency_threshold(spark, tables):
    exact_sql = """
        SELECT store_id, product_id, count(*) AS rows, (sum(count(*)) OVER ())::BIGINT AS total
        FROM inventory_events_raw WHERE store_id IS NOT NULL AND product_id IS NOT NULL
        GROUP BY store_id, product_id QUALIFY rows * 1000 > total"""
    assert to_row_multiset(feed.approx_hot_pairs(spark, tables)) == to_row_multiset(
        run_sql(tables, exact_sql)
    )


def test_finds_hot_pairs_just_above_threshold_regardless_of_row_distribution(spark):
    product_expr = """CASE WHEN id < 201 THEN 'first' WHEN id >= 19799 THEN 'last'
                      WHEN id % 97 = 0 THEN 'scattered' ELSE string(id) END AS product_id"""
    events_df = spark.range(20_000, numPartitions=5).selectExpr(
        "'north' AS store_id", product_expr
    )
    counts_by_product = index_by_key(
        find_hot_pairs(events_df, share=0.01), "product_id", "estimated_rows"
    )
    assert counts_by_product == {"first": 201, "last": 201, "scattered": 202}


def test_approx_resend_screen_has_no_false_negatives(spark, tables):
    exact_sql = """
        SELECT event_id, count(*),
               EXISTS (FROM inventory_events_raw r WHERE r.event_id = l.event_id)
        FROM inventory_events_live l WHERE event_id IS NOT NULL GROUP BY event_id"""
    actual = to_row_multiset(feed.approx_resend_screen(spark, tables))
    expected = to_row_multiset(run_sql(tables, exact_sql))
    mismatches = actual - expected
    assert {row[:2] for row in actual} == {row[:2] for row in expected}
    assert all(maybe_seen for _, _, maybe_seen in mismatches)
    assert len(mismatches) <= max(2, 0.005 * sum(not seen for _, _, seen in expected))


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    keys_df = spark.range(100_000).selectExpr(
        "md5(string(id)) AS key", "id < 50000 AS added"
    )
    build_filter(keys_df.filter("added"), "key").write.parquet(str(tmp_path / "filter"))
    assert (
        sum(file.stat().st_size for file in Path(tmp_path).rglob("*.parquet"))
        < 3 * 50_000
    )
    membership_df = with_membership(
        keys_df, "key", spark.read.parquet(str(tmp_path / "filter")), "found"
    )
    positive_counts = index_by_key(
        membership_df.filter("found").groupBy("added").count(), "added", "count"
    )
    assert positive_counts[True] == 50_000
    assert positive_counts[False] < 0.002 * 50_000
