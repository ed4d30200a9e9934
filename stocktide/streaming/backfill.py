"""Replay historical events through the stream in their original arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.time import DAY, HOUR, local_week_start
from stocktide.policy import DEFAULT_POLICY, Policy
from stocktide.sources.warehouse import Warehouse
from stocktide.streaming.ingest import SILVER_SINKS, Sink, ingest


def backfill_by_week(
    warehouse: Warehouse,
    events: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    sinks: Sequence[Sink] = SILVER_SINKS,
) -> None:
    """Append and ingest ``events`` as one micro-batch per local calendar week of arrival."""
    ingested_at = F.col("_ingested_at")
    week_start_day = F.unix_date(local_week_start(ingested_at, policy.utc_offset_hours))
    for epoch_day in sorted(events.agg(F.collect_set(week_start_day)).first()[0]):
        start_epoch = epoch_day * DAY - policy.utc_offset_hours * HOUR
        start, end = (
            F.timestamp_seconds(F.lit(ts))
            for ts in (start_epoch, start_epoch + 7 * DAY)
        )
        # A simple range predicate is pushed down to the Parquet reader, which skips other weeks.
        warehouse.log.append(
            events.filter((ingested_at >= start) & (ingested_at < end))
        )
        ingest(warehouse, policy, sinks)
