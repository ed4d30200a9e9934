"""Tune each store-product pair's minimum stock by backtesting its alerts.

An alert fires when closing stock is at or below the minimum. It is a false alert if no sale is
rejected in the next two days, and a rejection without an alert is a miss. Candidates are multiples
of the pair's busy-day sales (mean plus one standard deviation). One pair has too little history to
choose reliably, so its cost is blended with the average cost of pairs with similar sales velocity.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.models.features import has_rejection_within, with_days_ago
from stocktide.schemas import PAIR_KEYS
from stocktide.session import checkpoint_reliably

LEAD_DAYS = 2

# Cost of a missed rejection relative to a false alert.
MISS_COST = 5

# Candidate minimums, in days of cover at the busy-day sales rate.
_COVER_DAYS = (0.0, 0.25, 0.5, 0.75, 1.0, 1.25, 1.5, 2.0, 3.0)

# Weight of the average cost of pairs with similar sales velocity, relative to the pair's own cost.
_PEER_WEIGHT = 20


def tune_min_stock(
    snapshot: DataFrame, baseline: DataFrame, held_out_days: int = 7
) -> DataFrame:
    """Fit each pair's ``tuned_min_stock``, holding out the snapshot's last ``held_out_days``.

    Misses and false alerts for the current and tuned minimums are counted on the holdout period.
    A pair with no training data keeps its current minimum.
    """
    training_sales = F.when(F.col("days_ago") >= held_out_days, F.col("units_sold"))
    pair_window = Window.partitionBy(*PAIR_KEYS)
    busy_day_sales = F.avg(training_sales).over(pair_window) + F.stddev_pop(
        training_sales
    ).over(pair_window)
    daily_df = checkpoint_reliably(
        with_days_ago(snapshot)
        .select(
            *PAIR_KEYS,
            "days_ago",
            "closing_stock",
            has_rejection_within(LEAD_DAYS).alias("refused_soon"),
            busy_day_sales.alias("busy_day"),
        )
        .filter(F.col("days_ago") >= LEAD_DAYS)
    )
    tuned = _select_lowest_cost_minimums(
        daily_df.filter(F.col("days_ago") >= held_out_days + LEAD_DAYS)
    )
    is_held_out = F.col("days_ago") <= held_out_days
    error_counts = (
        F.count_if(is_held_out & is_error(F.col(minimum))).alias(f"{name}_{version}")
        for version, minimum in (("current", "min_stock"), ("tuned", "tuned_min_stock"))
        for name, is_error in (("missed", _is_missed), ("needless", _is_false_alert))
    )
    tuned_or_current = F.coalesce("tuned_min_stock", F.greatest("min_stock", F.lit(0)))
    return (
        daily_df.join(
            baseline.join(tuned, PAIR_KEYS, "left").withColumn(
                "tuned_min_stock", tuned_or_current
            ),
            PAIR_KEYS,
        )
        .groupBy(*PAIR_KEYS, "min_stock", "tuned_min_stock")
        .agg(*error_counts)
    )


def _select_lowest_cost_minimums(training_df: DataFrame) -> DataFrame:
    minimum = F.col("minimum")
    cost = MISS_COST * F.count_if(_is_missed(minimum)) + F.count_if(
        _is_false_alert(minimum)
    )
    costs = checkpoint_reliably(
        training_df.withColumn("cover", F.explode(F.lit(list(_COVER_DAYS))))
        .withColumn("minimum", F.expr("bigint(rint(cover * busy_day))"))
        .groupBy(
            *PAIR_KEYS,
            F.expr("floor(log2(1 + busy_day))").alias("speed"),
            "cover",
            minimum,
        )
        .agg(cost.alias("cost"))
    )
    # Safe to broadcast: at most 64 velocity buckets per candidate, regardless of chain size.
    peer_costs = F.broadcast(
        costs.groupBy("speed", "cover").agg(F.avg("cost").alias("peer_cost"))
    )
    blended_cost = F.col("cost") + _PEER_WEIGHT * F.col("peer_cost")
    return (
        costs.join(peer_costs, ["speed", "cover"])
        .groupBy(*PAIR_KEYS)
        .agg(
            F.min_by(minimum, F.struct(blended_cost, minimum)).alias("tuned_min_stock")
        )
    )


def _is_alerted(minimum: Column) -> Column:
    return F.col("closing_stock") <= F.greatest(minimum, F.lit(0))


def _is_missed(minimum: Column) -> Column:
    return F.col("refused_soon") & ~_is_alerted(minimum)


def _is_false_alert(minimum: Column) -> Column:
    return _is_alerted(minimum) & ~F.col("refused_soon")
