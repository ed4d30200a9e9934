"""Stream the event log into the clean and quarantine tables.

Spark delivers each micro-batch at least once, and every sink is idempotent: it inserts only missing
rows. Retrying a failed batch or receiving the same data twice therefore has no effect. There is no
watermark, so late events are never dropped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.events import window_week
from stocktide.operators.lookups import narrowed_to
from stocktide.operators.merge import INSERT, SKIP, absent_rows
from stocktide.plans.validation import (
    clean_events,
    deduplicate_rejected_rows,
    row_hash,
    validate,
)
from stocktide.policy import DEFAULT_POLICY, Policy
from stocktide.schemas import PAYLOAD_COLUMNS
from stocktide.session import checkpoint_reliably
from stocktide.sources.warehouse import Warehouse

# Prefilter stored IDs when the ratio of stored rows to incoming rows exceeds this value.
_PREFILTER_MIN_RATIO = 4


@dataclass(frozen=True)
class Delivery:
    """A micro-batch of all rows appended to the log between two runs, numbered from 1."""

    warehouse: Warehouse
    number: int
    events: DataFrame
    policy: Policy = DEFAULT_POLICY

    @cached_property
    def validated(self) -> DataFrame:
        """The events validated against the baseline, cached so all sinks share any shuffle."""
        return validate(self.events, self.warehouse.baseline.read(), self.policy)


Sink = Callable[[Delivery], object]


def store_clean(delivery: Delivery) -> DataFrame:
    """Insert valid events with new IDs into the clean table as pending, and return them."""
    clean = delivery.warehouse.clean
    prescan_df = delivery.events
    stored = clean.copies() if clean.pending.version() else None
    ids = prescan_df.select("event_id")
    if stored is not None and _should_prefilter(stored, ids):
        # Shuffling a batch this small is cheaper than scanning the stored IDs a second time.
        stored = narrowed_to(stored, ids)
        prescan_df = None
    new_df = clean_events(
        delivery.validated, delivery.policy, census=prescan_df, stored=stored
    )
    return _append_pending_events(delivery, new_df)


def merge_clean(delivery: Delivery) -> DataFrame:
    """Like :func:`store_clean`, but return every incoming clean event with its ``merge_action``.

    ``kept`` is the payload stored after the merge, and ``differs`` indicates whether a skipped
    event's payload differs from the stored one.
    """
    payload = F.struct(*PAYLOAD_COLUMNS)
    stored = (
        _read_candidate_duplicates(delivery)
        .select("event_id", payload.alias("kept"))
        .distinct()
    )
    is_new = F.isnull("kept")
    merge_columns = {
        "merge_action": F.when(is_new, INSERT).otherwise(SKIP),
        "differs": F.col("kept") != payload,
        "kept": F.coalesce("kept", payload),
    }
    incoming_df = clean_events(delivery.validated, delivery.policy)
    merged_df = checkpoint_reliably(
        incoming_df.join(stored, "event_id", "left").withColumns(merge_columns)
    )
    _append_pending_events(delivery, merged_df.filter(F.col("merge_action") == INSERT))
    return merged_df


def store_quarantine(delivery: Delivery) -> DataFrame:
    """Insert invalid rows whose payloads are not already quarantined, and return them."""
    table = delivery.warehouse.quarantine
    rejected_df = deduplicate_rejected_rows(delivery.validated)
    if table.version():
        hashes_df = delivery.validated.dropna(subset="reject_reason").select(row_hash())
        rejected_df = absent_rows(
            narrowed_to(table.read(), hashes_df), rejected_df, PAYLOAD_COLUMNS
        )
    return table.append(
        rejected_df.withColumns(
            {"quarantined_at": F.now(), "delivery": F.lit(delivery.number)}
        )
    )


SILVER_SINKS = (store_clean, store_quarantine)


def ingest(
    warehouse: Warehouse,
    policy: Policy = DEFAULT_POLICY,
    sinks: Sequence[Sink] = SILVER_SINKS,
    source: DataFrame | None = None,
    name: str = "ingest",
) -> None:
    """Pass all rows that arrived since the last call to the sinks as one micro-batch, then stop.

    ``source`` overrides the warehouse's event log with another event stream. The checkpoint is
    stored in the warehouse under ``name``, so every call with that name must use the same source.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not batch_df.isEmpty():
            delivery = Delivery(warehouse, batch_id + 1, batch_df, policy)
            for sink in sinks:
                sink(delivery)

    warehouse.pin_rules(policy)
    events = warehouse.log.stream() if source is None else source
    writer = events.writeStream.trigger(availableNow=True).foreachBatch(process_batch)
    writer.start(checkpointLocation=warehouse.progress_path(name)).awaitTermination()


def _read_candidate_duplicates(delivery: Delivery) -> DataFrame:
    """Read the stored events, including archived ones, that may share an ID with the batch."""
    stored = delivery.warehouse.clean.copies()
    ids = delivery.events.select("event_id")
    return narrowed_to(stored, ids) if _should_prefilter(stored, ids) else stored


def _should_prefilter(stored: DataFrame, ids: DataFrame) -> bool:
    """Return whether there are enough stored events to justify prefiltering them by ID."""
    return stored.count() > _PREFILTER_MIN_RATIO * ids.count()


def _append_pending_events(delivery: Delivery, events: DataFrame) -> DataFrame:
    table = delivery.warehouse.clean.pending
    pending_columns = {
        "stock_before": F.lit(None),
        "stock_after": F.lit(None),
        "processed_at": F.now(),
        "delivery": F.lit(delivery.number),
        "intake": F.lit(table.next_version()),
        "window_week": window_week(),
    }
    return table.append(
        events.withColumns(pending_columns), mark=delivery.warehouse.revision() + 1
    )
