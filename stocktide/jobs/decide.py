"""Incrementally decide new events and recompute affected decisions; cost scales with the change.

A revision is recorded before anything else is written. It is then applied to each table in turn,
and each table tracks its own progress, so rerunning an interrupted job completes it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.time import timestamp_literal
from stocktide.operators.merge import absent_rows, full_sync
from stocktide.plans import collisions, decisions, gold
from stocktide.plans.decisions import Tails
from stocktide.policy import DEFAULT_POLICY, Policy
from stocktide.schemas import OPENINGS, PAIR_KEYS, PAIR_WINDOW_KEYS
from stocktide.session import materialize_to_parquet
from stocktide.sources.warehouse import Warehouse


def decide_stock(warehouse: Warehouse) -> DataFrame:
    """Replay each store-product pair from its earliest new window; return the changed decisions.

    A pair whose opening stock was corrected is replayed from its first event.
    """
    decision_log = warehouse.clean.decisions
    previous_revision = decision_log.revision()
    _finish_revision(warehouse)
    _open_revision(warehouse)
    _finish_revision(warehouse)
    return decision_log.table.read(after=previous_revision).filter("changed")


def log_collisions(warehouse: Warehouse, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Sync the collision log for the windows decided since the last sync.

    Returns every collision present before or after the sync, with its ``merge_action``.
    """
    collision_log = warehouse.collisions
    decision_log = warehouse.clean.decisions
    synced_revision = collision_log.syncs.revision()
    revision = decision_log.revision()
    if synced_revision < revision:
        stale = collision_log.read()
        if synced_revision:
            stale = collision_log.read(
                Tails(warehouse.reopenings.read(synced_revision, revision)).narrow
            )
        contested = collisions.prefilter_contested_sales(
            decision_log.read(after=synced_revision)
        )
        current = collisions.collisions(contested, policy).withColumn(
            "resolved_at", F.now()
        )
        collision_log.syncs.append(
            full_sync(stale, current, PAIR_WINDOW_KEYS, collisions.COMPARE_COLUMNS),
            revision,
        )
    return collisions.get_merge_actions_since(
        collision_log.syncs.read(), synced_revision
    )


def carry_forward_stock(warehouse: Warehouse, closed_before: int | None) -> DataFrame:
    """Write and return a baseline with opening stock as of ``closed_before`` (epoch seconds)."""
    current_baseline = gold.with_current_opening(
        warehouse.baseline.read(), warehouse.totals.read()
    )
    later_events = warehouse.clean.stored(since=closed_before)
    timestamp_columns = {
        "closed_before": timestamp_literal(closed_before),
        "updated_at": F.now(),
    }
    carried_baseline = decisions.rewound_baseline(
        later_events, current_baseline
    ).withColumns(timestamp_columns)
    return warehouse.clean.carried.replace(carried_baseline, mark=closed_before)


def _open_revision(warehouse: Warehouse) -> None:
    """Record the replay start window for each pair that needs reprocessing, if any."""
    revision = warehouse.revision() + 1
    baseline_version = warehouse.baseline.version()
    affected_windows = warehouse.clean.pending.read(after=revision - 1).select(
        PAIR_WINDOW_KEYS
    )
    baseline_changed = warehouse.openings.mark() != baseline_version
    if baseline_changed and revision > 1:
        snapshots = (warehouse.openings.read(), warehouse.baseline.read())
        corrected_pairs = absent_rows(*snapshots, OPENINGS.names, null_keys=False)
        affected_totals = warehouse.totals.read().join(
            corrected_pairs, PAIR_KEYS, "left_semi"
        )
        affected_windows = affected_windows.union(
            affected_totals.select(*PAIR_KEYS, "first_window")
        )
        if (closed_before := warehouse.clean.carried.mark()) is not None:
            carry_forward_stock(warehouse, closed_before)
    if not affected_windows.isEmpty():
        replay_starts = affected_windows.groupBy(*PAIR_KEYS).agg(
            F.min("window_start").alias("reopened_at")
        )
        warehouse.reopenings.append(
            replay_starts.withColumn("revision", F.lit(revision)), mark=revision
        )
    if baseline_changed:
        warehouse.openings.replace(warehouse.baseline.read(), mark=baseline_version)


def _finish_revision(warehouse: Warehouse) -> None:
    clean = warehouse.clean
    totals = warehouse.totals
    revision = warehouse.revision()
    if clean.decisions.revision() < revision:
        clean.decisions.append(_recompute_decisions(warehouse, revision), revision)
    if (totals.mark() or 0) < revision:
        totals.replace(
            gold.update_totals(totals.read(), warehouse.staged()), mark=revision
        )
    if (
        closed_before := clean.carried.mark()
    ) is not None and clean.archive.revision() < revision:
        carry_forward_stock(warehouse, closed_before)
        clean.archive.append(warehouse.staged().filter(clean.is_closed()), revision)


def _recompute_decisions(warehouse: Warehouse, revision: int) -> DataFrame:
    """Return a revision's new and replayed events, each with its previous and new decision."""
    clean = warehouse.clean
    baseline = warehouse.baseline.read()
    new_events = clean.pending.read(revision - 1, revision)
    if revision == 1:
        return decisions.decide_pending(new_events, baseline)
    if clean.carried.mark() is None:
        current_baseline = gold.with_current_opening(baseline, warehouse.totals.read())
    else:
        current_baseline = decisions.carry_forward_baseline(
            clean.open_events(), clean.carried.read()
        )
    replay_ranges = Tails(warehouse.reopenings.read(revision - 1, revision))
    replayed = materialize_to_parquet(
        clean.stored(replay_ranges.narrow, replay_ranges.earliest)
    )
    return decisions.recompute_decisions(
        replayed.unionByName(new_events),
        decisions.rewound_baseline(replayed, current_baseline),
    )
