"""Detect collisions: windows in which at least one sale was rejected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.channels import channel_mask, mask_to_channel_names
from stocktide.functions.events import is_refused, is_sold, sum_units_where
from stocktide.operators.lookups import narrowed_to
from stocktide.operators.merge import DELETE, KEEP
from stocktide.policy import DEFAULT_POLICY, OVERSELL_ATTEMPT, STOCK_COLLISION, Policy
from stocktide.schemas import PAIR_KEYS, PAIR_WINDOW_KEYS
from stocktide.session import checkpoint_reliably

# Columns compared to detect changes to a logged collision.
COMPARE_COLUMNS = [
    "units_requested",
    "units_rejected",
    "stock_available",
    "accepted_channels",
    "rejected_channels",
]


def collisions(decisions: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Summarize accepted and rejected units and channels for each pair and window with a rejection."""
    window_totals = (
        decisions.filter(is_sold() | is_refused())
        .groupBy(*PAIR_WINDOW_KEYS)
        .agg(
            F.count("*").alias("events_count"),
            F.max("stock_before").alias("stock_available"),
            sum_units_where(is_sold()).alias("units_accepted"),
            sum_units_where(is_refused()).alias("units_rejected"),
            channel_mask(policy, is_sold()).alias("winners"),
            channel_mask(policy, is_refused()).alias("losers"),
        )
    )
    accepted_mask = F.col("winners")
    rejected_mask = F.col("losers")
    involved_mask = accepted_mask.bitwiseOR(rejected_mask)
    return window_totals.filter(rejected_mask != 0).select(
        F.concat_ws("|", *PAIR_KEYS, F.unix_seconds("window_start")).alias(
            "collision_id"
        ),
        *PAIR_WINDOW_KEYS,
        _collision_type(involved_mask).alias("collision_type"),
        mask_to_channel_names(involved_mask, policy).alias("channels_involved"),
        "events_count",
        (F.col("units_accepted") + F.col("units_rejected")).alias("units_requested"),
        "stock_available",
        "units_accepted",
        "units_rejected",
        mask_to_channel_names(accepted_mask, policy).alias("accepted_channels"),
        mask_to_channel_names(rejected_mask, policy).alias("rejected_channels"),
    )


def prefilter_contested_sales(decisions: DataFrame) -> DataFrame:
    """Return all sales in windows with a rejection, possibly with a few false positives.

    ``decisions`` is read more than once.
    """
    contested_windows = checkpoint_reliably(
        decisions.filter(is_refused()).select(_window_hash()).distinct()
    )
    sales = decisions.filter(is_sold() | is_refused()).select("*", _window_hash())
    return narrowed_to(sales, contested_windows).select(decisions.columns)


def get_merge_actions_since(syncs: DataFrame, revision: int) -> DataFrame:
    """Return each collision's merge action after ``revision``; untouched collisions get ``KEEP``."""
    is_later = F.col("revision") > revision
    action = F.col("merge_action")
    relevant_syncs = syncs.filter(is_later | (action != DELETE))
    return relevant_syncs.withColumn(
        "merge_action", F.when(is_later, action).otherwise(KEEP)
    )


def _collision_type(channels: Column) -> Column:
    return F.when(F.bit_count(channels) > 1, STOCK_COLLISION).otherwise(
        OVERSELL_ATTEMPT
    )


def _window_hash() -> Column:
    return F.xxhash64(*PAIR_WINDOW_KEYS).alias("_window")
