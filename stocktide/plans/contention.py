"""Find sales that were, or could have been, preempted by a later, higher-priority sale."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.events import is_refused, is_sale, is_sold
from stocktide.functions.time import subtract_seconds
from stocktide.operators.lookups import narrowed_to
from stocktide.operators.running import with_interval_totals
from stocktide.policy import DEFAULT_POLICY, Policy
from stocktide.schemas import PAIR_KEYS, PAIR_WINDOW_KEYS


def find_displaced_sales(
    decisions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return rejected sales preempted by a later, higher-priority sale in the same window."""
    rejected = decisions.filter(is_refused())
    accepted_spans = narrowed_to(
        decisions.filter(is_sold()), rejected.select(*PAIR_WINDOW_KEYS)
    ).select(
        *PAIR_KEYS,
        "channel_priority",
        F.col("window_start").alias("span_start"),
        F.col("event_time").alias("span_end"),
        F.lit(1).alias("overtaking_sales"),
        F.col("quantity").alias("overtaking_units"),
    )
    weights = ["overtaking_sales", "overtaking_units"]
    with_totals = _sum_higher_priority_spans(rejected, accepted_spans, weights, policy)
    stock_without_preemption = F.col("stock_before") + F.col("overtaking_units")
    return with_totals.filter(F.col("overtaking_sales") > 0).select(
        "event_id",
        *PAIR_KEYS,
        "window_start",
        "channel",
        "quantity",
        *weights,
        (F.col("quantity") <= stock_without_preemption).alias("would_have_fit"),
    )


def find_channel_rivals(
    clean_events: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return sales followed by a higher-priority sale within one window length, ignoring stock.

    ``rivals_next_window`` counts competing sales that fall in the next window and so cannot preempt.
    """
    sales = clean_events.filter(is_sale())
    lookback_start = subtract_seconds("event_time", policy.window_seconds)
    # A sale competes with those up to one window length earlier; split that span at window_start.
    split_spans = F.stack(
        F.lit(2),
        lookback_start,
        "window_start",
        F.lit(1),
        "window_start",
        "event_time",
        F.lit(0),
    )
    competing_spans = sales.select(
        *PAIR_KEYS,
        "channel_priority",
        split_spans.alias("span_start", "span_end", "rivals_next_window"),
        F.lit(1).alias("rivals"),
        F.col("quantity").alias("rival_units"),
    )
    weights = ["rivals", "rival_units", "rivals_next_window"]
    candidates = sales.select(
        "event_id", *PAIR_KEYS, "channel", "channel_priority", "event_time"
    )
    with_totals = _sum_higher_priority_spans(
        candidates, competing_spans, weights, policy
    )
    return with_totals.filter(F.col("rivals") > 0).select(
        "event_id", *PAIR_KEYS, "channel", *weights
    )


def _sum_higher_priority_spans(
    sales: DataFrame, spans: DataFrame, weights: Sequence[str], policy: Policy
) -> DataFrame:
    """Sum the weights of the higher-priority spans that contain each sale's event time.

    Top-priority sales cannot be preempted and are excluded.
    """
    ranks = sorted(set(policy.channel_priority.values()))
    priority = F.col("channel_priority")
    # Pivot each weight into one column per priority rank, except the lowest priority.
    pivot_cols = {
        (weight, rank): f"_{weight}_{index}"
        for weight in weights
        for index, rank in enumerate(ranks[:-1])
    }
    pivoted_spans = spans.filter(priority < ranks[-1]).withColumns(
        {
            name: F.when(priority == rank, F.col(weight))
            for (weight, rank), name in pivot_cols.items()
        }
    )
    with_rank_totals = with_interval_totals(
        sales.filter(priority > ranks[0]),
        pivoted_spans,
        PAIR_KEYS,
        "event_time",
        list(pivot_cols.values()),
    )

    def sum_higher_priorities(weight: str) -> Column:
        terms = (
            F.when(priority > rank, F.col(pivot_cols[weight, rank])).otherwise(0)
            for rank in ranks[:-1]
        )
        return reduce(operator.add, terms, F.lit(0).cast("long"))

    totals = {weight: sum_higher_priorities(weight) for weight in weights}
    return with_rank_totals.withColumns(totals).drop(*pivot_cols.values())
