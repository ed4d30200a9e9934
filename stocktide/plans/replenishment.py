"""Alert follow-up: level change notifications, reorders and stock transfers between stores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.operators.running import running
from stocktide.plans.gold import urgency_rank
from stocktide.policy import DEFAULT_POLICY, OK, Policy
from stocktide.schemas import PAIR_KEYS
from stocktide.session import checkpoint_reliably


def find_alert_level_changes(old_alerts: DataFrame, new_alerts: DataFrame) -> DataFrame:
    """Find the pairs whose level changed between two alert tables, labelled WORSE or BETTER."""

    def select_with_prefix(alerts: DataFrame, prefix: str) -> DataFrame:
        return alerts.select(
            *PAIR_KEYS,
            F.col("alert_level").alias(f"{prefix}_level"),
            F.col("current_stock").alias(f"{prefix}_stock"),
        )

    direction = F.when(
        urgency_rank("new_level") < urgency_rank("old_level"), "WORSE"
    ).otherwise("BETTER")
    return (
        select_with_prefix(old_alerts, "old")
        .join(select_with_prefix(new_alerts, "new"), PAIR_KEYS)
        .filter(F.col("old_level") != F.col("new_level"))
        .select(*PAIR_KEYS, "old_level", "new_level", "old_stock", "new_stock")
        .withColumn("direction", direction)
    )


def suggest_reorders(outlook: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute the reorder quantity that brings each alerted pair in a stock outlook back to OK."""
    target_stock = _target_stock(policy)
    return outlook.filter(F.col("alert_level") != OK).select(
        *PAIR_KEYS,
        "alert_level",
        "current_stock",
        target_stock.alias("target_stock"),
        (target_stock - F.col("current_stock")).alias("order_units"),
    )


def suggest_transfers(outlook: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Suggest transfers to alerted stores, matching the largest surplus to the most urgent need.

    For each product, running totals turn donor surpluses and receiver shortfalls into two sets of
    consecutive intervals. Each overlap between a donor and a receiver interval is a transfer.
    Every overlap ends at an interval's end, so there are no more transfers than stores and no
    cross join is needed.
    """
    surplus = F.col("current_stock") - _target_stock(policy)
    is_donor = F.col("gives")
    size = F.col("size")
    end = F.col("end")
    imbalances = outlook.filter(surplus != 0).select(
        *PAIR_KEYS,
        (surplus > 0).alias("gives"),
        F.abs(surplus).alias("size"),
        urgency_rank("alert_level").alias("urgency"),
    )
    intervals = running(
        checkpoint_reliably(imbalances),
        ["product_id", "gives"],
        ["urgency", size.desc(), "store_id"],
        end=(F.sum, size),
    )
    interval = F.struct(end, (end - size).alias("start"), "store_id")
    overlaps = running(
        checkpoint_reliably(intervals),
        ["product_id"],
        [end.desc(), is_donor],
        donor=(F.min, F.when(is_donor, interval)),
        receiver=(F.min, F.when(~is_donor, interval)),
    )
    return (
        overlaps.dropna(subset=["donor", "receiver"])
        .select(
            "product_id",
            F.col("donor.store_id").alias("from_store_id"),
            F.col("receiver.store_id").alias("to_store_id"),
            (end - F.greatest("donor.start", "receiver.start")).alias("units"),
        )
        .filter(F.col("units") > 0)
    )


def _target_stock(policy: Policy) -> Column:
    """Return the minimum stock at which the pair's alert level is OK."""
    warning_stock = F.floor(F.col("rate") * policy.warning_hours).cast("long")
    return F.greatest(warning_stock, F.col("min_stock"), F.lit(0)) + 1
