"""KPIs and ranked reports built from the gold tables and the collision log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.events import decision_order, is_refused
from stocktide.operators.figures import combine_single_rows
from stocktide.operators.running import with_global_rank, running
from stocktide.plans.gold import urgency_rank
from stocktide.policy import CRITICAL, OK, OUT_OF_STOCK, WARNING
from stocktide.schemas import DECISION_COLUMNS, PAIR_KEYS
from stocktide.session import checkpoint_reliably


def compute_kpis(inventory: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return one row with total stock, pair counts per alert level and units of oversell avoided."""
    level = F.col("alert_level")
    return combine_single_rows(
        inventory.agg(
            F.sum("current_stock").alias("total_inventory"),
            F.zeroifnull(F.sum("units_rejected")).alias("oversell_avoided"),
        ),
        alerts.agg(
            F.count_if(level == OUT_OF_STOCK).alias("out_of_stock"),
            F.count_if(level == CRITICAL).alias("critical"),
            F.count_if(level == WARNING).alias("at_risk"),
        ),
    ).select(
        "total_inventory", "out_of_stock", "critical", "at_risk", "oversell_avoided"
    )


def rank_channels(channel_sales: DataFrame) -> DataFrame:
    """Rank channels by units sold across all stores, in descending order."""
    totals = channel_sales.groupBy("channel").agg(
        F.sum("units_sold").alias("units_sold"),
        F.sum("units_rejected").alias("units_rejected"),
    )
    # There is only one row per policy channel, so an unpartitioned window is safe.
    rank = F.rank().over(Window.orderBy(F.desc("units_sold"))).cast("long")
    return totals.withColumn("report_rank", rank).orderBy("report_rank", "channel")


def rank_stores(inventory: DataFrame) -> DataFrame:
    """Rank stores, grouped by name, by total stock in descending order."""
    totals = inventory.groupBy("store_name").agg(
        F.sum("current_stock").alias("total_stock")
    )
    report = with_global_rank(
        checkpoint_reliably(totals), ["total_stock"], "report_rank", descending=True
    )
    return report.orderBy("report_rank", "store_name")


def get_open_alerts(alerts: DataFrame) -> DataFrame:
    """Return non-OK pairs ranked by alert level, then by hours to stockout with nulls first."""
    open_alerts = alerts.filter(F.col("alert_level") != OK).select(
        *PAIR_KEYS,
        "store_name",
        "product_name",
        "current_stock",
        "units_per_hour",
        "hours_to_stockout",
        "alert_level",
        urgency_rank("alert_level").alias("urgency"),
    )
    report = with_global_rank(
        checkpoint_reliably(open_alerts),
        ["urgency", "hours_to_stockout"],
        "report_rank",
    )
    return report.drop("urgency").orderBy("report_rank", *PAIR_KEYS)


def sort_collisions_by_recency(collisions: DataFrame) -> DataFrame:
    """Return the full collision log, ranked with the most recent window first."""
    projected = collisions.select(
        "window_start",
        *PAIR_KEYS,
        "collision_type",
        "channels_involved",
        "units_requested",
        "stock_available",
        "accepted_channels",
        "rejected_channels",
    )
    report = with_global_rank(
        checkpoint_reliably(projected), ["window_start"], "report_rank", descending=True
    )
    return report.orderBy("report_rank", *PAIR_KEYS)


def most_contested_product(decisions: DataFrame) -> Column:
    """Return a scalar subquery for the product with the most rejected sales, or null if none."""
    rejection_counts = decisions.filter(is_refused()).groupBy("product_id").count()
    return (
        rejection_counts.orderBy(F.desc("count"), "product_id")
        .limit(1)
        .select("product_id")
        .scalar()
    )


def build_decision_trail(
    decisions: DataFrame, product_id: str | None = None
) -> DataFrame:
    """Return a product's events, numbered per store in event-time order and in decision order.

    ``product_id`` defaults to the product with the most rejected sales.
    """
    running_count = (F.sum, F.lit(1))
    target_product = (
        most_contested_product(decisions) if product_id is None else product_id
    )
    events = checkpoint_reliably(
        decisions.filter(F.col("product_id") == target_product)
    )
    with_time_no = checkpoint_reliably(
        running(events, PAIR_KEYS, ["event_time", "event_id"], time_no=running_count)
    )
    return running(
        with_time_no, PAIR_KEYS, decision_order(), decision_no=running_count
    ).select(
        "event_id",
        *PAIR_KEYS,
        "channel",
        "channel_priority",
        "event_type",
        "event_time",
        "quantity",
        *DECISION_COLUMNS,
        "time_no",
        "decision_no",
    )
