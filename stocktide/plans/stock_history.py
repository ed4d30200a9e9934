"""Stock history: daily balances, stock-out episodes and dead stock."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.events import (
    is_refused,
    is_restock,
    is_sale,
    is_sold,
    stock_change,
    sum_units_where,
)
from stocktide.functions.time import HOUR, local_day, subtract_seconds
from stocktide.operators.lookups import join_lookup
from stocktide.operators.running import running
from stocktide.operators.slicing import gathered
from stocktide.plans.gold import (
    MOVEMENT_COLUMNS,
    alert_level,
    latest_event_time,
    hourly_rate,
    movement_aggregates,
)
from stocktide.policy import DEFAULT_POLICY, Policy
from stocktide.schemas import PAIR_KEYS, PAIR_WINDOW_KEYS
from stocktide.session import checkpoint_reliably

WEEK_HOURS = 168


def build_daily_snapshot(
    decided_events: DataFrame,
    baseline: DataFrame,
    days: int = 28,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each pair's opening stock, movements and closing stock for the last ``days`` local days."""
    daily_movements = _aggregate_daily_movements(decided_events, policy)
    return _compute_daily_balances(daily_movements, baseline, _last_days(days))


def build_daily_history(
    decided_events: DataFrame, baseline: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build the daily snapshot for every day in the full history on which any store had an event.

    The last week and the day before it, from which forecasts start, are always included.
    """
    days = F.array_union(F.collect_set("day"), _last_days(8))
    return _compute_daily_balances(
        _aggregate_daily_movements(decided_events, policy), baseline, days
    )


def _aggregate_daily_movements(decided_events: DataFrame, policy: Policy) -> DataFrame:
    day = local_day("event_time", policy.utc_offset_hours).alias("day")
    return checkpoint_reliably(
        decided_events.groupBy(*PAIR_KEYS, day).agg(*movement_aggregates())
    )


def _last_days(days: int) -> Column:
    return F.sequence(F.max("day") - (days - 1), F.max("day"))


def _compute_daily_balances(
    daily_movements: DataFrame, baseline: DataFrame, days: Column
) -> DataFrame:
    """Compute each pair's balances on ``days``, an array aggregate over ``daily_movements``."""
    day = F.col("day")
    date_spine = baseline.withColumn("days", daily_movements.agg(days).scalar()).select(
        *PAIR_KEYS, "initial_stock", F.explode("days").alias("day")
    )
    movement_count, day_count = daily_movements.agg(
        F.count("*"), F.zeroifnull(F.array_size(days))
    ).first()
    entries = date_spine.unionByName(daily_movements, allowMissingColumns=True)
    # Days outside the date spine contribute to the running balance and are then dropped.
    ledger = (
        gathered(entries, PAIR_KEYS, movement_count + day_count * baseline.count())
        .groupBy(*PAIR_KEYS, day)
        .agg(
            F.max("initial_stock").alias("initial_stock"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in MOVEMENT_COLUMNS),
        )
    )
    net_change = F.col("units_restocked") - F.col("units_sold")
    closing_stock = F.col("initial_stock") + F.sum(net_change).over(
        Window.partitionBy(*PAIR_KEYS).orderBy(day)
    )
    return (
        ledger.withColumn("closing_stock", closing_stock)
        .dropna(subset="initial_stock")
        .select(
            *PAIR_KEYS,
            F.date_from_unix_date(day).alias("stock_date"),
            (F.col("closing_stock") - net_change).alias("opening_stock"),
            *MOVEMENT_COLUMNS,
            "closing_stock",
        )
    )


def backtest_alerts(
    snapshot: DataFrame, baseline: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Measure how often a rejected sale followed an end-of-day alert, per store and alert level."""
    pair_window = Window.partitionBy(*PAIR_KEYS).orderBy("stock_date")
    future_rejections = [
        F.lead("units_rejected", offset).over(pair_window) > 0 for offset in (1, 2, 3)
    ]
    rate = hourly_rate(F.col("units_sold"), 24)
    outcomes = snapshot.withColumns(
        {
            "next_day": future_rejections[0],
            "within_3_days": F.greatest(*future_rejections),
            "fully_observed": future_rejections[-1].isNotNull(),
        }
    )
    return (
        outcomes.filter("fully_observed")
        .join(baseline.select(*PAIR_KEYS, "min_stock"), PAIR_KEYS)
        .groupBy(
            "store_id",
            alert_level(F.col("closing_stock"), rate, policy).alias("alert_level"),
        )
        .agg(
            F.count("*").alias("pair_days"),
            F.count_if("next_day").alias("refused_next_day"),
            F.count_if("within_3_days").alias("refused_within_3_days"),
        )
        .withColumn("hit_rate", F.col("refused_within_3_days") / F.col("pair_days"))
    )


def find_stockout_episodes(decided_events: DataFrame, baseline: DataFrame) -> DataFrame:
    """Find each pair's stock-out periods and count the sales rejected during them.

    ``started_at`` is null if the pair had no opening stock. ``ended_at`` is null if it is still
    out of stock.
    """
    was_out_of_stock = F.col("stock_before") <= 0
    is_out_of_stock = F.col("stock_after") <= 0
    # A window's restocks can end one episode and its sales start another, so group them separately.
    transitions = (
        decided_events.filter(was_out_of_stock | is_out_of_stock)
        .groupBy(*PAIR_WINDOW_KEYS, is_sale().alias("selling"))
        .agg(
            F.count_if(~was_out_of_stock).alias("starts"),
            F.count_if(~is_out_of_stock).alias("ends"),
            F.count_if(is_refused()).alias("rejected_sales"),
            sum_units_where(is_refused()).alias("units_rejected"),
        )
    )
    initial_stockouts = baseline.filter(F.col("initial_stock") <= 0).select(
        *PAIR_KEYS, F.lit(1).alias("starts")
    )
    numbered_transitions = running(
        checkpoint_reliably(
            transitions.unionByName(initial_stockouts, allowMissingColumns=True)
        ),
        PAIR_KEYS,
        [F.asc_nulls_first("window_start"), "selling"],
        episode_no=(F.sum, F.col("starts")),
    )
    return numbered_transitions.groupBy(*PAIR_KEYS, "episode_no").agg(
        F.max(F.when(F.col("starts") > 0, F.col("window_start"))).alias("started_at"),
        F.max(F.when(F.col("ends") > 0, F.col("window_start"))).alias("ended_at"),
        F.zeroifnull(F.sum("rejected_sales")).alias("rejected_sales"),
        F.zeroifnull(F.sum("units_rejected")).alias("units_rejected"),
    )


def find_dead_stock(
    decided_events: DataFrame, baseline: DataFrame, idle_hours: int = WEEK_HOURS
) -> DataFrame:
    """Find in-stock pairs with no sale for ``idle_hours``, with units restocked since the last sale."""
    last_sale = F.col("last_sale_time")
    activity = decided_events.groupBy(*PAIR_KEYS).agg(
        F.sum(stock_change()).alias("change"),
        F.max(F.when(is_sold(), F.col("event_time"))).alias("last_sale_time"),
    )
    is_idle = last_sale.isNull() | (
        last_sale
        <= subtract_seconds(latest_event_time(decided_events), idle_hours * HOUR)
    )
    idle_pairs = checkpoint_reliably(
        baseline.join(activity, PAIR_KEYS, "left")
        .withColumn("current_stock", F.col("initial_stock") + F.zeroifnull("change"))
        .select(*PAIR_KEYS, "current_stock", last_sale)
        .filter((F.col("current_stock") > 0) & is_idle)
    )
    restocks_since_sale = (
        join_lookup(decided_events.filter(is_restock()), idle_pairs, PAIR_KEYS)
        .filter(last_sale.isNull() | (F.col("event_time") > last_sale))
        .groupBy(*PAIR_KEYS)
        .agg(F.sum("quantity").alias("units_restocked_since"))
    )
    return idle_pairs.join(restocks_since_sale, PAIR_KEYS, "left").fillna(
        0, "units_restocked_since"
    )
