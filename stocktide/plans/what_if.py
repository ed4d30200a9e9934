"""What-if analysis of decisions under a different allocation rule, window length or opening stock."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.channels import channel_mask
from stocktide.functions.events import (
    decision_order,
    is_refused,
    is_sale,
    is_sold,
    signed_quantity,
    stock_change,
    sum_units_where,
)
from stocktide.functions.time import floor_time
from stocktide.operators.lookups import narrowed_to
from stocktide.operators.running import running
from stocktide.plans.decisions import decide
from stocktide.policy import DEFAULT_POLICY, Policy
from stocktide.schemas import ORDER_COLUMNS, PAIR_KEYS, PAIR_WINDOW_KEYS
from stocktide.session import checkpoint_reliably

# Columns required to decide an event, in addition to the pair keys.
_REQUIRED_COLUMNS = [*ORDER_COLUMNS, "quantity"]


def compare_priority_to_fifo(clean_events: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compare sales per store and channel under channel-priority and FIFO allocation."""
    events = checkpoint_reliably(
        clean_events.select(*PAIR_KEYS, *_REQUIRED_COLUMNS, "channel")
    )
    passthrough_columns = ["channel", "event_type", "quantity"]
    priority_decisions = decide(
        events, baseline, [*passthrough_columns, "event_time", "event_id"]
    )
    fifo_decisions = decide(
        priority_decisions.withColumn("sold_by_priority", is_sold()),
        baseline,
        [*passthrough_columns, "sold_by_priority"],
        order=[F.col("event_time"), is_sale(), F.col("event_id")],
        census=events,
    )
    sold_by_priority = F.col("sold_by_priority")
    return (
        fifo_decisions.filter(is_sale())
        .groupBy("store_id", "channel")
        .agg(
            sum_units_where(sold_by_priority).alias("units_sold_priority"),
            sum_units_where(is_sold()).alias("units_sold_first_come"),
            F.count_if(sold_by_priority & is_refused()).alias("sales_gained"),
            F.count_if(~sold_by_priority & is_sold()).alias("sales_lost"),
        )
    )


def compare_window_lengths(
    clean_events: DataFrame,
    baseline: DataFrame,
    window_seconds: Sequence[int] = (1, 10, 60),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare units sold and rejected, collisions and oversell attempts per window length and store.

    The window length is part of the stock key, so all lengths are evaluated in one pass.
    """
    exploded_lengths = F.explode(F.lit(list(window_seconds)))
    events = (
        checkpoint_reliably(
            clean_events.select(*PAIR_KEYS, *_REQUIRED_COLUMNS, "channel")
        )
        .withColumn("window_seconds", exploded_lengths)
        .withColumn("window_start", floor_time("event_time", F.col("window_seconds")))
    )
    decided_events = decide(
        events,
        baseline.withColumn("window_seconds", exploded_lengths),
        ["window_start", "channel", "event_type", "quantity"],
        keys=["window_seconds", *PAIR_KEYS],
    )
    window_totals = decided_events.groupBy("window_seconds", *PAIR_WINDOW_KEYS).agg(
        sum_units_where(is_sold()).alias("units_sold"),
        sum_units_where(is_refused()).alias("units_rejected"),
        F.bit_count(channel_mask(policy, is_sale())).alias("channels"),
    )
    has_rejections = F.col("units_rejected") > 0
    return window_totals.groupBy("window_seconds", "store_id").agg(
        F.sum("units_sold").alias("units_sold"),
        F.sum("units_rejected").alias("units_rejected"),
        F.count_if(has_rejections & (F.col("channels") > 1)).alias("stock_collisions"),
        F.count_if(has_rejections & (F.col("channels") == 1)).alias(
            "oversell_attempts"
        ),
    )


def simulate_opening_corrections(
    clean_events: DataFrame, baseline: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return old and new stock per corrected pair, and count the sales whose decision changes."""
    old_opening = F.col("old_initial_stock")
    new_opening = F.col("new_initial_stock")
    changed_pairs = checkpoint_reliably(
        baseline.select(*PAIR_KEYS, F.col("initial_stock").alias("old_initial_stock"))
        .join(
            corrections.select(
                *PAIR_KEYS, F.col("initial_stock").alias("new_initial_stock")
            ),
            PAIR_KEYS,
        )
        .filter(old_opening != new_opening)
    )
    events = checkpoint_reliably(
        narrowed_to(clean_events, changed_pairs.select(PAIR_KEYS)).select(
            *PAIR_KEYS, *_REQUIRED_COLUMNS
        )
    )
    old_decisions = decide(
        events, changed_pairs.withColumn("initial_stock", old_opening)
    )
    new_decisions = decide(
        old_decisions.withColumn("old_change", stock_change()),
        changed_pairs.withColumn("initial_stock", new_opening),
        ["old_change"],
        census=events,
    )
    was_rejected = F.col("old_change") == 0
    effects = new_decisions.groupBy(*PAIR_KEYS).agg(
        F.sum("old_change").alias("old_change"),
        F.sum(stock_change()).alias("new_change"),
        F.count_if(was_rejected & ~is_refused()).alias("newly_accepted"),
        F.count_if(~was_rejected & is_refused()).alias("newly_rejected"),
    )
    return (
        changed_pairs.join(effects, PAIR_KEYS, "left")
        .fillna(0)
        .select(
            *changed_pairs.columns,
            (old_opening + F.col("old_change")).alias("old_current_stock"),
            (new_opening + F.col("new_change")).alias("new_current_stock"),
            "newly_accepted",
            "newly_rejected",
        )
    )


def compute_required_openings(
    clean_events: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Compute the minimum opening stock that each pair needs to accept every sale.

    ``binding_event_id`` is the first event at which the running balance reaches its largest deficit.
    """
    events = checkpoint_reliably(clean_events.select(*PAIR_KEYS, *_REQUIRED_COLUMNS))
    balances = running(
        events, PAIR_KEYS, decision_order(), balance=(F.sum, signed_quantity())
    )
    min_balances = (
        balances.filter(F.col("balance") < 0)
        .groupBy(*PAIR_KEYS)
        .agg(F.min(F.struct("balance", *decision_order())).alias("low"))
    )
    required_stock = F.zeroifnull(-F.col("low.balance"))
    return baseline.join(min_balances, PAIR_KEYS, "left").select(
        *PAIR_KEYS,
        "initial_stock",
        required_stock.alias("required_stock"),
        F.col("low.event_id").alias("binding_event_id"),
        F.greatest(required_stock - F.col("initial_stock"), F.lit(0)).alias(
            "shortfall"
        ),
    )
