"""Predicates, measures and sort keys for event rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocktide.functions.time import local_week_start
from stocktide.policy import ACCEPTED, PENDING, REJECTED, RESTOCK, SALE


def is_sale() -> Column:
    """Match sale events, whether accepted or not."""
    return F.expr(f"event_type = '{SALE}'")


def is_restock() -> Column:
    """Match restock events."""
    return F.expr(f"event_type = '{RESTOCK}'")


def is_sold() -> Column:
    """Match accepted sales."""
    return F.expr(f"event_type = '{SALE}' AND resolution_status = '{ACCEPTED}'")


def is_refused() -> Column:
    """Match sales rejected for insufficient stock."""
    return F.expr(f"resolution_status = '{REJECTED}'")


def is_pending() -> Column:
    """Match events that have not been accepted or rejected yet."""
    return F.expr(f"resolution_status = '{PENDING}'")


def has_store_and_product() -> Column:
    """Match rows where both ``store_id`` and ``product_id`` are non-null."""
    return F.expr("store_id IS NOT NULL AND product_id IS NOT NULL")


def signed_quantity() -> Column:
    """Return the stock delta if the event is accepted: its quantity, negated for sales."""
    return F.expr(f"bigint(if(event_type = '{SALE}', -quantity, quantity))")


def stock_change() -> Column:
    """Return the actual stock delta of a decided event."""
    return F.expr("stock_after - stock_before")


def arrival_lag() -> Column:
    """Return the ingestion lag in microseconds; negative when the producer's clock runs ahead."""
    return F.expr("unix_micros(_ingested_at) - unix_micros(event_time)")


def window_week() -> Column:
    """Return the UTC week of the row's window, which is the partition key for stored events."""
    return local_week_start("window_start", 0)


def decision_order() -> list[Column]:
    """Return the sort keys for deciding a pair's events: window, restocks first, then priority."""
    keys = (
        "window_start",
        f"event_type = '{SALE}'",
        "channel_priority",
        "event_time",
        "event_id",
    )
    return [F.expr(key) for key in keys]


def sum_units_where(condition: Column) -> Column:
    """Sum ``quantity`` over a group's rows that match ``condition``; 0 if none match."""
    return F.sum(F.when(condition, F.expr("quantity")).otherwise(0))
