"""Queries that run the streaming monitors over the historical events."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.jobs.decide import decide_stock
from stocktide.queries.common import create_baseline_warehouse
from stocktide.sources.inputs import Inputs
from stocktide.sources.warehouse import Warehouse
from stocktide.streaming import monitors
from stocktide.streaming.backfill import backfill_by_week
from stocktide.streaming.ingest import Sink, ingest, store_clean


def stream_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history in weekly batches and return the stock level change log."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_baseline_warehouse(inputs)
    sinks = [
        store_clean,
        lambda _: decide_stock(warehouse),
        monitors.stock_levels.record,
    ]
    backfill_by_week(warehouse, inputs.history, sinks=sinks)
    return monitors.stock_levels.read(warehouse)


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-order live events with the number of historical events each one reopens."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_baseline_warehouse(inputs)
    warehouse.log.append(inputs.history)
    ingest(warehouse, sinks=[store_clean])
    warehouse.log.append(inputs.live)
    ingest(warehouse, sinks=[store_clean, monitors.late_events.record])
    return monitors.late_events.read(warehouse)


def stream_window_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collision windows in which multiple channels requested the same stock."""
    warehouse = _run_streams(spark, data_dir, store_clean, monitors.window_sales.record)
    return monitors.contested_windows(warehouse)


def stream_sliding_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's hourly demand over 24-hour windows that slide every six hours."""
    warehouse = _run_streams(spark, data_dir, store_clean, monitors.pane_sales.record)
    return monitors.sliding_demand(warehouse)


def stream_sale_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bursts of three or more sales per pair, regardless of window boundaries."""
    warehouse = _run_streams(spark, data_dir, store_clean, monitors.window_sales.record)
    return monitors.sale_bursts(warehouse)


def stream_channel_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales that are followed by a higher-priority sale within ten seconds."""
    warehouse = _run_streams(spark, data_dir, store_clean, monitors.rival_counts.record)
    return monitors.rivalled_sales(warehouse)


def stream_source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of total, invalid and late rows for each source system."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_baseline_warehouse(inputs)
    monitors.hourly_arrivals.catch_up(warehouse, source=inputs.history_stream())
    return monitors.source_health(warehouse)


def _run_streams(spark: SparkSession, data_dir: str, *sinks: Sink) -> Warehouse:
    inputs = Inputs(spark, data_dir)
    warehouse = create_baseline_warehouse(inputs)
    ingest(warehouse, sinks=sinks, source=inputs.history_stream())
    return warehouse
