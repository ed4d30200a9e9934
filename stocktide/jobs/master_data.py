"""Maintain the baseline and release events quarantined for an unknown store-product pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.operators.merge import (
    KEEP,
    absent_rows,
    full_sync,
    apply_sync_actions,
    update_changed,
)
from stocktide.plans.master_data import COMPARE_COLUMNS, get_latest_valid_rows
from stocktide.plans.validation import UNKNOWN_PAIR
from stocktide.policy import DEFAULT_POLICY, Policy
from stocktide.schemas import PAIR_KEYS
from stocktide.session import checkpoint_reliably
from stocktide.sources.warehouse import Warehouse
from stocktide.streaming.ingest import Delivery, store_clean

# Batch id for events released from quarantine rather than ingested directly from the log.
RELEASED_BATCH_ID = 0


def load_baseline(warehouse: Warehouse, extract: DataFrame) -> DataFrame:
    """Insert and return the extract's pairs missing from the baseline; never update existing ones."""
    new_pairs = checkpoint_reliably(
        absent_rows(
            warehouse.baseline.read(), get_latest_valid_rows(extract), PAIR_KEYS
        )
    )
    if new_pairs.isEmpty():
        return new_pairs
    return warehouse.baseline.append(new_pairs.withColumn("updated_at", F.now()))


def correct_baseline(warehouse: Warehouse, extract: DataFrame) -> DataFrame:
    """Update existing pairs from a partial extract, without inserting or deleting rows.

    Returns the baseline, with ``updated_at`` refreshed only for pairs whose values changed.
    """
    baseline = warehouse.baseline.read()
    matched = get_latest_valid_rows(extract).join(baseline, PAIR_KEYS, "left_semi")
    corrections = checkpoint_reliably(
        absent_rows(baseline, matched, [*PAIR_KEYS, *COMPARE_COLUMNS])
    )
    if corrections.isEmpty():
        return baseline
    corrected = update_changed(
        baseline, corrections, PAIR_KEYS, COMPARE_COLUMNS, stamp="updated_at"
    )
    return warehouse.baseline.replace(corrected)


def sync_baseline(
    warehouse: Warehouse,
    extract: DataFrame,
    keys: Sequence[str] = PAIR_KEYS,
    compare_columns: Sequence[str] = COMPARE_COLUMNS,
) -> DataFrame:
    """Sync the baseline to match a full extract; return every pair with its ``merge_action``."""
    baseline = warehouse.baseline.read()
    synced = checkpoint_reliably(
        full_sync(baseline, get_latest_valid_rows(extract), keys, compare_columns)
    )
    if not synced.filter(F.col("merge_action") != KEEP).isEmpty():
        warehouse.baseline.replace(apply_sync_actions(synced))
    return synced


def release_quarantined(
    warehouse: Warehouse, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Append quarantined events whose pair is now known to the clean table, and return them.

    The next run decides them and passes them to the monitors. The rows also stay in the quarantine
    table as an audit trail.
    """
    quarantined = warehouse.quarantine.read().filter(
        F.col("reject_reason") == UNKNOWN_PAIR
    )
    return store_clean(Delivery(warehouse, RELEASED_BATCH_ID, quarantined, policy))
