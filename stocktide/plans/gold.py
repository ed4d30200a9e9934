"""The gold tables: current stock, sales per channel and stock-out alerts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.events import (
    is_pending,
    is_refused,
    is_restock,
    is_sale,
    is_sold,
    sum_units_where,
)
from stocktide.functions.labels import first_match, lookup
from stocktide.functions.time import HOUR, subtract_seconds
from stocktide.operators.figures import sum_columns
from stocktide.policy import (
    ACCEPTED,
    ALERT_LEVELS,
    CRITICAL,
    DEFAULT_POLICY,
    OK,
    OUT_OF_STOCK,
    REJECTED,
    WARNING,
    Policy,
)
from stocktide.schemas import PAIR_KEYS

MOVEMENT_COLUMNS = ["units_restocked", "units_sold", "units_rejected"]


def movement_aggregates() -> list[Column]:
    """Aggregates: the units that a group of decided events restocked, sold and had refused."""
    conditions = (is_restock(), is_sold(), is_refused())
    return [
        sum_units_where(holds).alias(name)
        for name, holds in zip(MOVEMENT_COLUMNS, conditions)
    ]


def inventory(decided: DataFrame, baseline: DataFrame) -> DataFrame:
    """Every baseline pair with its movements, its current stock and the time of its last event."""
    moved = decided.groupBy(*PAIR_KEYS).agg(
        *movement_aggregates(), F.max("event_time").alias("last_event_time")
    )
    return _with_stock(baseline, moved)


def channel_sales(decided: DataFrame) -> DataFrame:
    """Units sold and refused per store and channel; a channel that only restocks shows zeros."""
    return decided.groupBy("store_id", "channel").agg(
        sum_units_where(is_sold()).alias("units_sold"),
        sum_units_where(is_refused()).alias("units_rejected"),
        F.count_if(is_sale()).alias("sale_events"),
    )


def update_totals(totals: DataFrame, staged: DataFrame) -> DataFrame:
    """The totals per pair and channel once the staged events have exchanged their decisions."""

    def gained(*statuses: str) -> Column:
        new, old = (
            F.col(name).isin(*statuses) for name in ("resolution_status", "old_status")
        )
        return new.cast("long") - old.cast("long")

    changes = staged.select(
        *PAIR_KEYS,
        "channel",
        F.when(is_restock(), gained(ACCEPTED) * F.col("quantity")).alias(
            "units_restocked"
        ),
        F.when(is_sale(), gained(ACCEPTED) * F.col("quantity")).alias("units_sold"),
        (gained(REJECTED) * F.col("quantity")).alias("units_rejected"),
        F.when(is_sale(), gained(ACCEPTED, REJECTED)).alias("sale_events"),
        F.col("window_start").alias("first_window"),
        F.when(~is_pending(), F.col("event_time")).alias("last_event_time"),
    )
    return (
        totals.unionByName(changes)
        .groupBy(*PAIR_KEYS, "channel")
        .agg(
            *sum_columns(*MOVEMENT_COLUMNS, "sale_events"),
            F.min("first_window").alias("first_window"),
            F.max("last_event_time").alias("last_event_time"),
        )
    )


def inventory_from_totals(totals: DataFrame, baseline: DataFrame) -> DataFrame:
    """:func:`inventory` without reading any event."""
    last_event_time = F.max("last_event_time").alias("last_event_time")
    return _with_stock(
        baseline,
        totals.groupBy(*PAIR_KEYS).agg(
            *sum_columns(*MOVEMENT_COLUMNS), last_event_time
        ),
    )


def with_current_opening(baseline: DataFrame, totals: DataFrame) -> DataFrame:
    """The baseline whose opening stock is what each pair has after all that the totals hold."""
    stock = inventory_from_totals(totals, baseline)
    return stock.withColumn("initial_stock", F.col("current_stock"))


def channel_sales_from_totals(totals: DataFrame) -> DataFrame:
    """:func:`channel_sales` without reading any event."""
    channels = totals.dropna(subset="last_event_time").groupBy("store_id", "channel")
    return channels.agg(*sum_columns("units_sold", "units_rejected", "sale_events"))


def latest_event_time(events: DataFrame) -> Column:
    """The time of the latest event, as a scalar subquery. It stands in for "now"."""
    return events.agg(F.max("event_time")).scalar()


def within_hours(now: Column, hours: Column | int) -> Column:
    """Whether the row's event happened less than ``hours`` before ``now``."""
    return F.col("event_time") > subtract_seconds(now, hours * HOUR)


def hourly_rate(units: Column, hours: Column | int) -> Column:
    """Units per hour to six decimals, in decimal arithmetic so that alert limits are sharp."""
    rate = units.cast("decimal(19,0)") / F.lit(hours).cast("decimal(10,0)")
    return rate.cast("decimal(27,6)")


def compute_sales_velocity(
    decided: DataFrame, window_hours: Sequence[int] = (6, 24, 168)
) -> DataFrame:
    """Units sold, and their hourly rate, per pair over each trailing period in which it sold."""
    now = latest_event_time(decided)
    return (
        decided.filter(is_sold() & within_hours(now, max(window_hours)))
        .withColumn("window_hours", F.explode(F.lit(list(window_hours))))
        .filter(within_hours(now, F.col("window_hours")))
        .groupBy(*PAIR_KEYS, "window_hours")
        .agg(F.sum("quantity").alias("units_sold"))
        .withColumn(
            "units_per_hour", hourly_rate(F.col("units_sold"), F.col("window_hours"))
        )
    )


def alert_level(stock: Column, rate: Column, policy: Policy) -> Column:
    """The level for a stock that sells at ``rate`` units an hour, given the row's ``min_stock``."""
    return first_match(
        {
            OUT_OF_STOCK: stock <= 0,
            CRITICAL: stock
            <= F.greatest(F.col("min_stock"), rate * policy.critical_hours),
            WARNING: stock <= rate * policy.warning_hours,
        },
        OK,
    )


def urgency_rank(level: str) -> Column:
    """An alert level column as a number, 0 being the most urgent."""
    return lookup(level, {name: place for place, name in enumerate(ALERT_LEVELS)})


def compute_stock_outlook(
    stock: DataFrame,
    decided: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    now: Column | None = None,
) -> DataFrame:
    """The rows of :func:`inventory` with their six-decimal selling ``rate`` and ``alert_level``.

    If the time of the latest event is known, pass it as ``now``: a constant bounds the scan.
    """
    now = latest_event_time(decided) if now is None else now
    recent = (
        decided.filter(is_sold() & within_hours(now, policy.velocity_hours))
        .groupBy(*PAIR_KEYS)
        .agg(F.sum("quantity").alias("recent_units"))
    )
    return (
        stock.join(recent, PAIR_KEYS, "left")
        .withColumn(
            "rate", hourly_rate(F.zeroifnull("recent_units"), policy.velocity_hours)
        )
        .withColumn(
            "alert_level", alert_level(F.col("current_stock"), F.col("rate"), policy)
        )
        .drop("recent_units")
    )


def alerts(outlook: DataFrame) -> DataFrame:
    """The alert table: the :func:`stock_outlook` with its rate and remaining hours for display."""
    return outlook.select(
        "store_id",
        "store_name",
        "product_id",
        "product_name",
        "current_stock",
        "min_stock",
        F.col("rate").cast("decimal(25,3)").alias("units_per_hour"),
        F.try_divide("current_stock", "rate")
        .cast("decimal(25,1)")
        .alias("hours_to_stockout"),
        "alert_level",
    )


def _with_stock(baseline: DataFrame, moved: DataFrame) -> DataFrame:
    current = F.col("initial_stock") + F.col("units_restocked") - F.col("units_sold")
    return (
        baseline.join(moved, PAIR_KEYS, "left")
        .fillna(0, MOVEMENT_COLUMNS)
        .select(
            *baseline.drop("updated_at").columns,
            *MOVEMENT_COLUMNS,
            current.alias("current_stock"),
            "last_event_time",
        )
    )
