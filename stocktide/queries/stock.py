"""Standalone queries for stock decisions, the collision log and the gold tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.jobs.decide import decide_stock, log_collisions
from stocktide.jobs.refresh import write_alerts, write_inventory
from stocktide.operators.merge import INSERT
from stocktide.plans import collisions, gold
from stocktide.queries.common import decided, create_decided_warehouse, outlook
from stocktide.schemas import DECISION_COLUMNS, PAIR_KEYS, PAIR_WINDOW_KEYS
from stocktide.session import checkpoint_reliably
from stocktide.sources.inputs import Inputs
from stocktide.sources.warehouse import Warehouse
from stocktide.streaming.ingest import Delivery, store_clean


def resolve_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean table after every historical event has been accepted or rejected."""
    warehouse = create_decided_warehouse(Inputs(spark, data_dir))
    return warehouse.clean.read().select(
        "event_id",
        *PAIR_KEYS,
        "channel",
        "channel_priority",
        "event_type",
        "quantity",
        "event_time",
        "window_start",
        *DECISION_COLUMNS,
    )


def merge_changed_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the live delivery and return the updated events with their old and new decisions."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_decided_warehouse(inputs)
    store_clean(Delivery(warehouse, 2, inputs.live))
    return decide_stock(warehouse).selectExpr(
        "event_id",
        *PAIR_KEYS,
        "old_status",
        "resolution_status AS new_status",
        "old_stock_before",
        "stock_before AS new_stock_before",
        "old_stock_after",
        "stock_after AS new_stock_after",
    )


def collision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the log of historical windows that contain a rejected sale."""
    df = collisions.collisions(
        decided(Inputs(spark, data_dir), "window_start", "channel")
    )
    log = Warehouse.scratch(spark).collisions
    log.syncs.append(
        df.withColumns({"resolved_at": F.now(), "merge_action": F.lit(INSERT)}), 1
    )
    return log.read().drop("resolved_at")


def merge_collision_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collision log rows inserted, updated, deleted or kept after the live delivery."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_decided_warehouse(inputs)
    log_collisions(warehouse)
    store_clean(Delivery(warehouse, 2, inputs.live))
    decide_stock(warehouse)
    return log_collisions(warehouse).select(
        *PAIR_WINDOW_KEYS,
        "merge_action",
        "collision_type",
        "events_count",
        *collisions.COMPARE_COLUMNS,
    )


def inventory_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the gold table of stock movements and current stock per pair."""
    inputs = Inputs(spark, data_dir)
    inventory = gold.inventory(decided(inputs, "event_time"), inputs.baseline)
    return write_inventory(Warehouse.scratch(spark), inventory).drop("refreshed_at")


def sales_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the gold table of units sold and rejected per store and channel."""
    events = decided(Inputs(spark, data_dir), "channel")
    return Warehouse.scratch(spark).channel_sales.replace(gold.channel_sales(events))


def stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the gold table of velocity, hours to stockout and alert level per pair."""
    alerts = write_alerts(Warehouse.scratch(spark), outlook(Inputs(spark, data_dir)))
    return alerts.drop("generated_at")


def sales_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's trailing 6-hour, 1-day and 7-day sales velocity as of the latest event."""
    return gold.compute_sales_velocity(
        checkpoint_reliably(decided(Inputs(spark, data_dir), "event_time"))
    )
