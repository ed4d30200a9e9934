"""Dashboard KPIs and reports computed from historical events."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.plans import dashboard, gold
from stocktide.plans.collisions import collisions
from stocktide.queries.common import decided, outlook
from stocktide.schemas import ORDER_COLUMNS
from stocktide.session import checkpoint_reliably
from stocktide.sources.inputs import Inputs


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total stock, out-of-stock, critical and at-risk pair counts, and oversell units avoided."""
    outlook_df = checkpoint_reliably(outlook(Inputs(spark, data_dir)))
    return dashboard.compute_kpis(inventory=outlook_df, alerts=outlook_df)


def channel_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by units sold."""
    events_df = decided(Inputs(spark, data_dir), "channel")
    return dashboard.rank_channels(gold.channel_sales(events_df))


def store_stock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores, grouped by name, by total stock."""
    inputs = Inputs(spark, data_dir)
    return dashboard.rank_stores(
        gold.inventory(decided(inputs, "event_time"), inputs.baseline)
    )


def alerts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store-product pairs with open alerts, most urgent first."""
    return dashboard.get_open_alerts(gold.alerts(outlook(Inputs(spark, data_dir))))


def collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all collisions, most recent first."""
    events_df = decided(Inputs(spark, data_dir), "window_start", "channel")
    return dashboard.sort_collisions_by_recency(collisions(events_df))


def product_decision_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events for the most rejected product, numbered by event time and decision order."""
    events_df = decided(Inputs(spark, data_dir), "channel", *ORDER_COLUMNS)
    return dashboard.build_decision_trail(checkpoint_reliably(events_df))
