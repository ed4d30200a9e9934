"""Queries that ingest events into the bronze log, clean table and quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.jobs.drills import ingest_halfway
from stocktide.operators.figures import union_tables
from stocktide.queries.common import (
    clean,
    create_baseline_warehouse,
    validated,
    create_warehouse_from_deliveries,
)
from stocktide.schemas import EVENTS
from stocktide.sources.inputs import Inputs
from stocktide.sources.warehouse import Warehouse
from stocktide.streaming.ingest import (
    Delivery,
    ingest,
    merge_clean,
    store_clean,
    store_quarantine,
)


def bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze log after appending both deliveries, including duplicate and invalid rows."""
    inputs = Inputs(spark, data_dir)
    bronze_log = Warehouse.scratch(spark).log
    bronze_log.append(inputs.history)
    bronze_log.append(inputs.live)
    return bronze_log.read()


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each historical row with its channel priority and first failed validation rule."""
    return validated(Inputs(spark, data_dir))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid historical events, deduplicated by ID, with their collision windows."""
    return clean(Inputs(spark, data_dir))


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both deliveries and return the clean table, keeping each ID from its first delivery."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse_from_deliveries(
        inputs, inputs.history, inputs.live, stop_after="ingest"
    )
    return warehouse.clean.read().select(
        *EVENTS.names,
        "channel_priority",
        "window_start",
        "resolution_status",
        "delivery"
    )


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both deliveries and return invalid rows, deduplicated by payload, with reject reasons."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_baseline_warehouse(inputs)
    for events_df in (inputs.history, inputs.live):
        warehouse.log.append(events_df)
        ingest(warehouse, sinks=[store_quarantine])
    return warehouse.quarantine.read().select(*EVENTS.names, "reject_reason")


def stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows and units by outcome and store after interrupting and restarting ingestion."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse_from_deliveries(
        inputs, inputs.history, stop_after="ingest"
    )
    warehouse.log.append(inputs.live)
    ingest_halfway(warehouse)
    # The first restart completes the interrupted delivery; the second is a no-op.
    ingest(warehouse)
    ingest(warehouse)
    stored_df = union_tables(warehouse.clean.read(), warehouse.quarantine.read())
    outcome = F.coalesce("reject_reason", F.lit("CLEAN")).alias("outcome")
    return stored_df.groupBy(outcome, "store_id").agg(
        F.count("*").alias("row_count"), F.zeroifnull(F.sum("quantity")).alias("units")
    )


def merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live event's merge action, flagging skipped events with a conflicting payload."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_baseline_warehouse(inputs)
    store_clean(Delivery(warehouse, 1, inputs.history))
    return merge_clean(Delivery(warehouse, 2, inputs.live)).select(
        "event_id",
        "merge_action",
        "differs",
        "kept.channel",
        "kept.quantity",
        "kept.event_time",
    )
