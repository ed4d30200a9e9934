"""Deduplicate master data extracts and find store-product pairs missing from the baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.events import has_store_and_product
from stocktide.operators.merge import best_per_key
from stocktide.schemas import PAIR_KEYS

# Columns used for change detection. A newer extract timestamp alone does not count as a change.
COMPARE_COLUMNS = ["store_name", "product_name", "initial_stock", "min_stock"]

# Keep the latest row per pair. The remaining columns are deterministic tie-breakers.
_DEDUP_ORDER = [
    "updated_at",
    "initial_stock",
    "min_stock",
    "store_name",
    "product_name",
]


def get_latest_valid_rows(extract: DataFrame) -> DataFrame:
    """Return the latest row per pair, ignoring rows without a store, product or opening stock."""
    valid_rows = extract.filter(has_store_and_product() & F.isnotnull("initial_stock"))
    return best_per_key(valid_rows, PAIR_KEYS, [F.desc(name) for name in _DEDUP_ORDER])


def find_unknown_pairs(events: DataFrame, baseline: DataFrame) -> DataFrame:
    """Find the pairs in raw events that are missing from the baseline.

    ``store_known`` and ``product_known`` flag whether each id appears anywhere in the baseline.
    """
    pair_stats = events.groupBy(*PAIR_KEYS).agg(
        F.count("*").alias("row_count"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    unknown_pairs = pair_stats.join(baseline, PAIR_KEYS, "left_anti")
    flags = {"store_known": "store_id", "product_known": "product_id"}
    for flag, key in flags.items():
        known_ids = baseline.select(key).distinct().withColumn(flag, F.lit(True))
        unknown_pairs = unknown_pairs.join(known_ids, key, "left")
    return unknown_pairs.fillna(False, list(flags)).select(*pair_stats.columns, *flags)
