"""Demand metrics: fill rates, restock waits, lost sales and demand spikes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.events import (
    decision_order,
    is_refused,
    is_restock,
    is_sale,
    is_sold,
    sum_units_where,
)
from stocktide.functions.time import local_date, local_day, seconds_between
from stocktide.operators.running import running
from stocktide.policy import DEFAULT_POLICY, Policy
from stocktide.schemas import PAIR_KEYS
from stocktide.session import checkpoint_reliably


def compute_fill_rates(decisions: DataFrame) -> DataFrame:
    """Compute event and unit fill rates by store and channel; a null key marks a total row."""
    base_totals = (
        decisions.filter(is_sale())
        .groupBy("store_id", "channel")
        .agg(
            F.count("*").alias("sale_events"),
            F.count_if(is_sold()).alias("accepted_events"),
            F.sum("quantity").alias("units_requested"),
            sum_units_where(is_sold()).alias("units_sold"),
        )
    )
    # The cube expands its input fourfold, so apply it to pre-aggregated totals rather than events.
    sum_exprs = (
        F.sum(name).alias(name)
        for name in base_totals.drop("store_id", "channel").columns
    )
    return (
        base_totals.cube("store_id", "channel")
        .agg(*sum_exprs)
        .withColumn("event_fill_rate", F.col("accepted_events") / F.col("sale_events"))
        .withColumn("unit_fill_rate", F.col("units_sold") / F.col("units_requested"))
    )


def get_top_rejected_products(
    decisions: DataFrame, baseline: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each store's ``top_n`` products by rejected sales, with their share of its rejections."""
    pair_totals = checkpoint_reliably(
        decisions.filter(is_refused())
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count("*").alias("rejected_sales"),
            F.sum("quantity").alias("units_rejected"),
        )
    )
    store_totals = pair_totals.groupBy("store_id").agg(
        F.sum("rejected_sales").alias("store_sales")
    )
    rank_window = Window.partitionBy("store_id").orderBy(
        F.desc("rejected_sales"), F.desc("units_rejected"), "product_id"
    )
    return (
        pair_totals.withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .join(store_totals, "store_id")
        .join(baseline, PAIR_KEYS, "left")
        .select(
            "store_id",
            "rank_no",
            "product_id",
            "product_name",
            "rejected_sales",
            "units_rejected",
            (F.col("rejected_sales") / F.col("store_sales")).alias("store_share"),
        )
    )


def compute_restock_waits(decisions: DataFrame) -> DataFrame:
    """Return each rejected sale's next restock, wait time, and whether stock would then cover it."""
    events = checkpoint_reliably(decisions.filter(is_refused() | is_restock()))
    restock = F.when(is_restock(), F.struct(*decision_order(), "stock_after"))
    reverse_order = [key.desc() for key in decision_order()]
    return (
        running(events, PAIR_KEYS, reverse_order, restock=(F.min, restock))
        .filter(is_refused())
        .select(
            "event_id",
            *PAIR_KEYS,
            "quantity",
            F.col("restock.event_id").alias("restock_event_id"),
            seconds_between("window_start", "restock.window_start").alias(
                "wait_seconds"
            ),
            (F.col("quantity") <= F.col("restock.stock_after")).alias("would_fit"),
        )
    )


def compute_lost_sales_value(
    decisions: DataFrame, prices: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Value each pair's rejected units at the latest daily minimum market price as of the sale date.

    Both inputs are aggregated to one row per pair and day before prices are forward-filled.
    """
    sale_date = local_date("event_time", policy.utc_offset_hours).alias("observed_on")
    rejected = decisions.filter(is_refused()).select(*PAIR_KEYS, sale_date, "quantity")
    valid_prices = prices.filter(F.col("market_price") > 0).select(
        *PAIR_KEYS, "observed_on", "market_price"
    )
    daily_metrics = (
        rejected.unionByName(valid_prices.dropna(), allowMissingColumns=True)
        .groupBy(*PAIR_KEYS, "observed_on")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.min("market_price").alias("market_price"),
        )
    )
    forward_fill_window = Window.partitionBy(*PAIR_KEYS).orderBy("observed_on")
    return (
        daily_metrics.withColumn(
            "price", F.last("market_price", ignorenulls=True).over(forward_fill_window)
        )
        .dropna(subset="quantity")
        .groupBy(*PAIR_KEYS)
        .agg(
            F.sum("quantity").alias("units_rejected"),
            sum_units_where(F.col("price").isNull()).alias("units_unpriced"),
            F.zeroifnull(F.sum(F.col("quantity") * F.col("price"))).alias("lost_value"),
        )
    )


def detect_demand_spikes(
    clean_events: DataFrame,
    min_sales: int = 10,
    min_lift: int = 3,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the days when a pair's sales exceed ``min_lift`` times its prior 7-day average.

    Each pair's first week is excluded because it has no complete lookback period.
    """
    day = F.col("day")
    daily_sales = F.col("sale_events")
    prior_week_sales = F.col("prior_events")
    pair_window = Window.partitionBy(*PAIR_KEYS).orderBy(day)
    return (
        clean_events.filter(is_sale())
        .groupBy(
            *PAIR_KEYS, local_day("event_time", policy.utc_offset_hours).alias("day")
        )
        .agg(F.count("*").alias("sale_events"))
        .withColumn(
            "prior_events",
            F.zeroifnull(F.sum(daily_sales).over(pair_window.rangeBetween(-7, -1))),
        )
        .withColumn("age", day - F.min(day).over(pair_window))
        .filter(
            (daily_sales >= min_sales)
            & (7 * daily_sales > min_lift * prior_week_sales)
            & (F.col("age") >= 7)
        )
        .select(
            *PAIR_KEYS,
            F.date_from_unix_date(day).alias("sale_date"),
            daily_sales,
            prior_week_sales,
            F.try_divide(7 * daily_sales, prior_week_sales).alias("lift"),
        )
    )
