"""Queries that load and sync the inventory baseline and process the events that depend on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.jobs.decide import decide_stock
from stocktide.jobs.master_data import (
    RELEASED_BATCH_ID,
    correct_baseline,
    load_baseline,
    release_quarantined,
    sync_baseline,
)
from stocktide.plans import master_data
from stocktide.queries.common import create_baseline_warehouse
from stocktide.schemas import DECISION_COLUMNS, PAIR_KEYS
from stocktide.sources.inputs import Inputs
from stocktide.streaming.ingest import Delivery, store_clean, store_quarantine


def baseline_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new pairs from the extract and return the baseline with an ``inserted`` flag."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_baseline_warehouse(inputs)
    inserted_df = load_baseline(warehouse, inputs.baseline_feed)
    return (
        warehouse.baseline.read()
        .join(
            inserted_df.select(*PAIR_KEYS, F.lit(True).alias("inserted")),
            PAIR_KEYS,
            "left",
        )
        .select(*PAIR_KEYS, *master_data.COMPARE_COLUMNS, "inserted")
        .fillna(False, "inserted")
    )


def baseline_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline corrected from the extract, with ``updated`` set where the timestamp changed."""
    inputs = Inputs(spark, data_dir)
    corrected_df = correct_baseline(
        create_baseline_warehouse(inputs), inputs.baseline_feed
    )
    original_timestamps_df = inputs.baseline.selectExpr(
        *PAIR_KEYS, "updated_at AS loaded_at"
    )
    return corrected_df.join(original_timestamps_df, PAIR_KEYS).selectExpr(
        *PAIR_KEYS, *master_data.COMPARE_COLUMNS, "updated_at <> loaded_at AS updated"
    )


def baseline_full_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully sync the baseline with the extract and return the merge action for each pair."""
    inputs = Inputs(spark, data_dir)
    synced_df = sync_baseline(create_baseline_warehouse(inputs), inputs.baseline_feed)
    return synced_df.select(
        *PAIR_KEYS, "merge_action", *master_data.COMPARE_COLUMNS, "updated_at"
    )


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release quarantined events whose pair the extract adds and return them with their decisions."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_baseline_warehouse(inputs)
    history_delivery = Delivery(warehouse, 1, inputs.history)
    store_clean(history_delivery)
    store_quarantine(history_delivery)
    load_baseline(warehouse, inputs.baseline_feed)
    release_quarantined(warehouse)
    decide_stock(warehouse)
    released_df = warehouse.clean.read().filter(F.col("delivery") == RELEASED_BATCH_ID)
    return released_df.select(
        "event_id",
        *PAIR_KEYS,
        "channel",
        "event_type",
        "quantity",
        "event_time",
        *DECISION_COLUMNS
    )


def unknown_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store-product pairs in the historical events that are missing from the baseline."""
    inputs = Inputs(spark, data_dir)
    return master_data.find_unknown_pairs(inputs.history, inputs.baseline)
