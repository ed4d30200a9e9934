"""The main job: refresh every silver and gold table from the event log.

Each stage derives its remaining work from the stored tables alone, so rerunning an interrupted
job completes it.
"""

import logging
import time
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.time import HOUR, MICROS_PER_SECOND
from stocktide.jobs.decide import decide_stock, log_collisions
from stocktide.plans import gold
from stocktide.plans.replenishment import find_alert_level_changes
from stocktide.policy import DEFAULT_POLICY, Policy
from stocktide.sources.warehouse import Warehouse
from stocktide.streaming.ingest import ingest
from stocktide.streaming.monitors import Monitor

STAGES = ("ingest", "decisions", "collisions", "gold", "monitors")

_log = logging.getLogger(__name__)


def write_inventory(warehouse: Warehouse, inventory: DataFrame) -> DataFrame:
    """Replace the gold inventory table and return it."""
    return warehouse.inventory.replace(inventory.withColumn("refreshed_at", F.now()))


def write_alerts(warehouse: Warehouse, outlook: DataFrame) -> DataFrame:
    """Replace the gold alert table and return it."""
    return warehouse.alerts.replace(
        gold.alerts(outlook).withColumn("generated_at", F.now())
    )


def read_stock_outlook(
    warehouse: Warehouse, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each pair's stock, sales velocity and alert level, reading only recent events."""
    latest_micros = (
        warehouse.totals.read().agg(F.unix_micros(F.max("last_event_time"))).first()[0]
        or 0
    )
    since = (
        latest_micros // MICROS_PER_SECOND
        - policy.velocity_hours * HOUR
        - policy.window_seconds
    )
    recent_events = warehouse.clean.decided(since)
    as_of = F.timestamp_micros(F.lit(latest_micros))
    return gold.compute_stock_outlook(
        warehouse.inventory.read(), recent_events, policy, as_of
    )


def publish_gold(warehouse: Warehouse, policy: Policy = DEFAULT_POLICY) -> None:
    """Rebuild the three gold tables from the running totals, and publish them.

    Changes from the previously published alerts stay in ``alert_changes`` until a later run has
    new input or further alert changes.
    """
    totals = warehouse.totals.read()
    write_inventory(
        warehouse, gold.inventory_from_totals(totals, warehouse.baseline.read())
    )
    warehouse.channel_sales.replace(gold.channel_sales_from_totals(totals))
    alerts = write_alerts(warehouse, read_stock_outlook(warehouse, policy))

    if (published_alerts := warehouse.published(warehouse.alerts)) is not None:
        alert_changes = find_alert_level_changes(published_alerts, alerts)
        input_version = warehouse.revision() + warehouse.baseline.version()
        if (
            warehouse.alert_changes.mark() != input_version
            or not alert_changes.isEmpty()
        ):
            warehouse.alert_changes.replace(alert_changes, mark=input_version)
    for table in (warehouse.inventory, warehouse.channel_sales, warehouse.alerts):
        warehouse.publish(table)


def refresh(
    warehouse: Warehouse,
    policy: Policy = DEFAULT_POLICY,
    monitors: Sequence[Monitor] = (),
    stop_after: str = STAGES[-1],
) -> None:
    """Run the stages in order, up to and including ``stop_after`` (all stages by default)."""

    def update_monitors() -> None:
        for monitor in monitors:
            monitor.catch_up(warehouse, policy)

    steps = (
        partial(ingest, warehouse, policy),
        partial(decide_stock, warehouse),
        partial(log_collisions, warehouse, policy),
        partial(publish_gold, warehouse, policy),
        update_monitors,
    )
    for stage, step in zip(STAGES[: STAGES.index(stop_after) + 1], steps):
        start_time = time.monotonic()
        step()
        _log.info(
            "stage %s of %s took %.1f s",
            stage,
            warehouse.path,
            time.monotonic() - start_time,
        )
