"""Test model convergence, accuracy against naive baselines on holdout data, and data leakage."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stocktide.models.anomalies import score_feeds
from stocktide.models.clusters import cluster_stores
from stocktide.models.forecast import forecast_week
from stocktide.models.min_stock import MISS_COST, tune_min_stock
from stocktide.models.risk import predict_stockout_risk
from stocktide.plans.stock_history import build_daily_history
from stocktide.queries import common, models
from stocktide.queries.common_sql import HISTORY_CTES
from stocktide.schemas import PAIR_KEYS
from stocktide.session import checkpoint_reliably
from stocktide.sources.inputs import Inputs
from tests.rows import (
    DAY,
    HOUR,
    timestamp_at,
    to_row_multiset,
    baseline,
    events,
    index_by_key,
    make_baseline_row,
    run_sql,
    make_sale,
    write_inputs,
)


@pytest.fixture(scope="module")
def snapshot(spark, medium_tables):
    return checkpoint_reliably(common.load_daily_history(Inputs(spark, medium_tables)))


def perturb_last_days(snapshot, days):
    is_recent = F.col("stock_date") > F.date_sub(
        snapshot.agg(F.max("stock_date")).scalar(), days
    )
    metric_columns = (
        "units_restocked",
        "units_sold",
        "units_rejected",
        "closing_stock",
    )
    return snapshot.withColumns(
        {name: F.when(is_recent, 77).otherwise(F.col(name)) for name in metric_columns}
    )


@pytest.fixture
def barely_linked_tables(tmp_path):
    """Write two stores linked only by a zero-sales pair, so the fit has no finite optimum."""
    sales = {
        ("north", "tea"): 400,
        ("north", "jam"): 0,
        ("south", "jam"): 300,
        ("south", "oil"): 1,
    }
    return write_inputs(
        tmp_path,
        baseline=[make_baseline_row(0, product, store) for store, product in sales],
        history=[
            make_sale(f"{product}-{i}", 0, store_id=store, product_id=product)
            for (store, product), count in sales.items()
            for i in range(count)
        ],
    )


@pytest.mark.parametrize(
    "tables", ["medium_tables", "awkward_tables", "barely_linked_tables"]
)
def test_demand_factors_reproduce_store_and_product_totals(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    result = models.demand_factor_fit(spark, input_dir).toArrow()
    observed_sql = f"""{HISTORY_CTES}
        SELECT store_id, product_id, count(event_id)
        FROM baseline LEFT JOIN sales USING (store_id, product_id) GROUP BY ALL"""
    assert to_row_multiset(
        result.select([*PAIR_KEYS, "observed_sales"])
    ) == to_row_multiset(run_sql(input_dir, observed_sql))
    fit = result.to_pandas()
    assert np.allclose(fit.expected_sales, fit.store_factor * fit.product_factor)
    for key, factor in (("store_id", "store_factor"), ("product_id", "product_factor")):
        totals = fit.groupby(key)[["observed_sales", "expected_sales"]].sum()
        error = (totals.expected_sales - totals.observed_sales).abs()
        assert (error <= np.maximum(0.5, 0.001 * totals.observed_sales)).all()
        assert (totals.expected_sales[totals.observed_sales == 0] == 0).all()
        assert (fit.groupby(key)[factor].nunique() == 1).all() and (
            fit[factor] >= 0
        ).all()


def test_stores_are_assigned_to_nearest_centroid(spark, medium_tables):
    sale_hours_sql = f"{HISTORY_CTES} SELECT store_id, hour(event_time - INTERVAL 6 HOUR) AS hour FROM sales"
    sales = run_sql(medium_tables, sale_hours_sql).to_pandas()
    counts = pd.crosstab(sales.store_id, sales.hour).reindex(
        columns=range(24), fill_value=0
    )
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = models.store_demand_clusters(spark, medium_tables).toPandas()
    result = result.set_index("store_id").sort_index()
    assert result.sale_events.to_dict() == counts.sum(axis=1).to_dict()
    assert set(result.cluster_no) == {0, 1, 2, 3}

    centroids = profiles.groupby(result.cluster_no).mean().to_numpy()
    distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.cluster_no).all()
    assert np.allclose(distances.min(axis=1), result.distance)
    busiest_quarter = counts.to_numpy().reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    naive_squared_errors = (
        profiles - profiles.groupby(busiest_quarter).transform("mean")
    ) ** 2
    assert result.distance.sum() <= naive_squared_errors.to_numpy().sum()


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    hours = {"a": [1, 2, 2], "b": [1, 1, 2, 2, 2, 2], "c": [1, 2, 2], "d": [3]}
    rows = [
        make_sale("x", hour * HOUR, store_id=store)
        for store in hours
        for hour in hours[store]
    ]
    cluster_by_store = index_by_key(
        cluster_stores(events(spark, *rows)), "store_id", "cluster_no"
    )
    assert cluster_by_store == {"a": 0, "b": 0, "c": 0, "d": 1}


def test_forecast_beats_naive_forecast_without_leakage(snapshot):
    result = forecast_week(snapshot)
    holdout = result.toPandas()
    error = (holdout.forecast_units - holdout.actual_units).abs().sum()
    naive_error = (holdout.naive_units - holdout.actual_units).abs().sum()
    assert error < 0.65 * naive_error
    perturbed_result = forecast_week(perturb_last_days(snapshot, 7))
    assert to_row_multiset(perturbed_result.drop("actual_units")) == to_row_multiset(
        result.drop("actual_units")
    )


def test_stockout_risk_predicts_rejections_without_leakage(snapshot):
    result = predict_stockout_risk(snapshot)
    holdout = result.toPandas()
    risk = holdout.risk.to_numpy()
    has_rejection = holdout.refused.to_numpy()
    assert (risk[has_rejection][:, None] > risk[~has_rejection]).mean() > 0.9
    assert ((risk - has_rejection) ** 2).mean() < 0.7 * has_rejection.var()
    perturbed_result = predict_stockout_risk(perturb_last_days(snapshot, 3))
    assert to_row_multiset(perturbed_result.drop("refused")) == to_row_multiset(
        result.drop("refused")
    )


def test_tuned_min_stock_reduces_holdout_cost_without_leakage(
    spark, medium_tables, snapshot
):
    baseline_df = Inputs(spark, medium_tables).baseline
    result = tune_min_stock(snapshot, baseline_df)
    holdout = result.toPandas()
    assert len(holdout) == baseline_df.count()
    current_cost = (MISS_COST * holdout.missed_current + holdout.needless_current).sum()
    tuned_cost = (MISS_COST * holdout.missed_tuned + holdout.needless_tuned).sum()
    assert tuned_cost < current_cost
    perturbed_result = tune_min_stock(perturb_last_days(snapshot, 7), baseline_df)
    fitted_columns = [*PAIR_KEYS, "tuned_min_stock"]
    assert to_row_multiset(perturbed_result.select(fitted_columns)) == to_row_multiset(
        result.select(fitted_columns)
    )


def test_training_includes_earliest_of_sixty_days_and_excludes_holdout(spark):
    baseline_df = baseline(spark, *(make_baseline_row(400, str(i)) for i in range(5)))

    def run_models(boost_condition):
        """Run all three models with sales boosted on matching days. One sale is dated 1970."""
        decided_df = spark.range(301).selectExpr(
            "'north' AS store_id",
            "string(id % 5) AS product_id",
            "id div 5 AS day",
            "timestamp_seconds(if(id = 300, 0, (20000 + day) * 86400 + 43200)) AS event_time",
            "'SALE' AS event_type",
            f"1 + pmod(hash(id), 5) + if({boost_condition}, 9, 0) AS quantity",
            "if(day > 40 AND hash(id) > 0, 'REJECTED_NO_STOCK', 'ACCEPTED') AS resolution_status",
        )
        daily_df = checkpoint_reliably(build_daily_history(decided_df, baseline_df))
        assert daily_df.count() == 5 * 61
        low_stock_df = daily_df.withColumn(
            "closing_stock", F.expr("pmod(closing_stock, 9)")
        )
        return (
            to_row_multiset(
                forecast_week(daily_df).select("product_id", "forecast_units")
            ),
            to_row_multiset(
                predict_stockout_risk(daily_df).select("product_id", "risk")
            ),
            to_row_multiset(
                tune_min_stock(low_stock_df, baseline_df).select(
                    "product_id", "tuned_min_stock"
                )
            ),
        )

    with ThreadPoolExecutor(3) as pool:
        control, boosted_early, boosted_holdout = pool.map(
            run_models, ["false", "day < 10", "day BETWEEN 57 AND 59"]
        )
    assert boosted_holdout == control and all(
        original != boosted for original, boosted in zip(control, boosted_early)
    )


def test_only_injected_faults_are_flagged_as_anomalies(spark):
    # Ten stores send 60 sales a day; four store-days are deliberately corrupted.
    faults = {
        ("s1", 2): {"channel": "?"},
        ("s2", 3): {"event_time": timestamp_at(-DAY)},
    }
    rows = [
        make_sale(f"{store}-{day}-{i}", day * DAY + i, store_id=store)
        | faults.get((store, day), {})
        | ({"quantity": 500} if (store, day) == ("s3", 4) and i < 30 else {})
        for store in (f"s{i}" for i in range(10))
        for day in range(8)
        for i in range(0 if (store, day) == ("s4", 7) else 60)
    ]
    baseline_df = baseline(
        spark, *(make_baseline_row(9, store_id=f"s{i}") for i in range(10))
    )
    scores_df = checkpoint_reliably(score_feeds(events(spark, *rows), baseline_df))
    assert scores_df.count() == 80
    anomalies = index_by_key(
        scores_df.dropna(subset="anomaly"),
        "store_id",
        "anomaly",
        F.day("arrival_date") - 3,
    )
    assert anomalies == {
        "s1": ("INVALID", 2),
        "s2": ("LATE", 3),
        "s3": ("OUTSIZED", 4),
        "s4": ("VOLUME", 7),
    }


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (models.demand_forecast, "forecast_units"),
        (models.stockout_risk_model, "risk"),
        (models.min_stock_tuning, "tuned_min_stock"),
        (models.feed_anomaly_detection, "anomaly_score"),
    ],
)
def test_results_are_finite_for_edge_cases_and_cold_start(
    spark, awkward_tables, tmp_path, query, column
):
    single_sale_dir = write_inputs(
        tmp_path,
        baseline=[make_baseline_row(3), make_baseline_row(0, "jam")],
        history=[make_sale("a", 0)],
    )
    for input_dir in (awkward_tables, single_sale_dir):
        values = query(spark, input_dir).toPandas()[column]
        assert len(values) and np.isfinite(values).all() and (values >= 0).all()
