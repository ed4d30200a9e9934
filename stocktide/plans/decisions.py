"""Accept or reject sales against available stock, and recompute decisions when late events arrive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.events import (
    decision_order,
    is_pending,
    signed_quantity,
    stock_change,
    window_week,
)
from stocktide.functions.labels import first_match
from stocktide.functions.time import DAY, timestamp_literal, seconds_between
from stocktide.operators.allocation import allocate
from stocktide.operators.bloom import build_key_filter
from stocktide.operators.joins import fits_broadcast
from stocktide.operators.lookups import join_lookup, narrowed_to
from stocktide.policy import ACCEPTED, PENDING, REJECTED
from stocktide.schemas import DECISION_COLUMNS, ORDER_COLUMNS, PAIR_KEYS

_OLD_DECISION_COLUMNS = {
    "resolution_status": "old_status",
    "stock_before": "old_stock_before",
    "stock_after": "old_stock_after",
}


def decide(
    events: DataFrame,
    baseline: DataFrame,
    columns: Sequence[str] | None = None,
    *,
    keys: Sequence[str] = PAIR_KEYS,
    order: Sequence[Column] | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add ``resolution_status``, ``stock_before`` and ``stock_after`` to each clean event.

    Each pair starts at the baseline's ``initial_stock``. Restocks are always accepted. A sale is
    accepted in full if there is enough stock; otherwise it is rejected and stock is unchanged.

    Args:
        events: clean events.
        baseline: one row per pair. Events with no matching pair stay pending.
        columns: the event columns to return in addition to the keys; defaults to all.
        keys: the grouping columns by which stock is tracked.
        order: an alternative allocation order, using the same columns as the decision order.
        census: the raw source rows, if ``events`` is an unmaterialized plan. Used to detect hot
            pairs without evaluating the plan twice.
    """
    if columns is None:
        columns = [
            name for name in events.columns if name not in (*keys, *DECISION_COLUMNS)
        ]
    unused_cols = set(events.columns) - {*keys, *columns, *ORDER_COLUMNS, "quantity"}
    allocated = allocate(
        events.drop(*unused_cols),
        baseline,
        keys=keys,
        order=order or decision_order(),
        move=signed_quantity(),
        opening=F.col("initial_stock"),
        columns=columns,
        census=census,
    )
    status_conditions = {
        PENDING: F.isnull("stock_after"),
        REJECTED: stock_change() == 0,
    }
    return allocated.withColumn(
        "resolution_status", first_match(status_conditions, ACCEPTED)
    )


class Tails:
    """The time range to replay for each reopened pair, from its earliest ``reopened_at`` onward.

    A decision depends only on the pair's earlier events, so decisions before a range remain valid.
    ``earliest`` and ``latest`` are the minimum and maximum range start times, in epoch seconds.
    """

    def __init__(self, reopenings: DataFrame) -> None:
        self._cuts = reopenings.groupBy(*PAIR_KEYS).agg(
            F.min("reopened_at").alias("reopened_at")
        )
        epoch_seconds = F.unix_seconds("reopened_at")
        self.earliest, self.latest = reopenings.agg(
            F.min(epoch_seconds), F.max(epoch_seconds)
        ).first()

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose window falls within their pair's replay range."""
        candidates = rows.filter(
            F.col("window_start") >= timestamp_literal(self.earliest)
        )
        if not fits_broadcast(self._cuts):
            bucketed = candidates.withColumn("_age", self._age_class("window_start"))
            candidates = narrowed_to(bucketed, self._classes())
        replay_rows = join_lookup(candidates, self._cuts, PAIR_KEYS).filter(
            "window_start >= reopened_at"
        )
        return replay_rows.select(rows.columns)

    def part(self, rows: DataFrame, is_eligible: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into replay candidates and the remaining rows, without shuffling them.

        Candidates include every eligible row in a replay range, plus possible false positives.
        """
        key_filter = build_key_filter(self._classes())
        bucketed = rows.withColumn(
            "_age", F.when(is_eligible, self._age_class("window_start"))
        )
        return key_filter.passed(bucketed).drop("_age"), key_filter.stopped(
            bucketed
        ).drop("_age")

    def _classes(self) -> DataFrame:
        # Age buckets double in width, so a join shuffles at most twice the days in a replay range.
        age_buckets = F.explode(F.sequence(F.lit(0), self._age_class("reopened_at")))
        return self._cuts.select(*PAIR_KEYS, age_buckets.alias("_age"))

    def _age_class(self, time_col: str) -> Column:
        age_days = F.greatest(
            seconds_between(time_col, timestamp_literal(self.latest)) / DAY, F.lit(0)
        )
        return F.floor(F.log2(1 + age_days))


def filter_current_rows(rows: DataFrame, reopenings: DataFrame) -> DataFrame:
    """Return the rows not superseded by a reopening with a later ``revision``."""
    cutoff = F.struct("revision", "reopened_at")
    cutoffs = reopenings.groupBy(*PAIR_KEYS).agg(F.collect_list(cutoff).alias("_cuts"))

    def supersedes(cutoff: Column) -> Column:
        return (cutoff["revision"] > F.col("revision")) & (
            cutoff["reopened_at"] <= F.col("window_start")
        )

    is_current = F.isnull("_cuts") | ~F.exists("_cuts", supersedes)
    return (
        join_lookup(rows, cutoffs, PAIR_KEYS, "left")
        .filter(is_current)
        .select(rows.columns)
    )


def filter_current_rows_for_revision(
    rows: DataFrame, reopenings: DataFrame, revision: int
) -> DataFrame:
    """Filter like :func:`filter_current_rows` for one revision, with at most one reopening per pair.

    If ``reopenings`` is too large to broadcast, only older rows in or near a replay range are
    shuffled for the join.
    """
    cutoffs = reopenings.select(*PAIR_KEYS, "reopened_at")
    is_older = F.col("revision") < revision
    is_current = ~(
        is_older & (F.col("reopened_at") <= F.col("window_start"))
    ).eqNullSafe(True)
    if fits_broadcast(cutoffs):
        return (
            rows.join(F.broadcast(cutoffs), PAIR_KEYS, "left")
            .filter(is_current)
            .select(rows.columns)
        )
    candidates, unaffected = Tails(reopenings).part(rows, is_older)
    return (
        join_lookup(candidates, cutoffs, PAIR_KEYS, "left")
        .filter(is_current)
        .select(rows.columns)
        .unionByName(unaffected)
    )


def carry_forward_baseline(prior_events: DataFrame, baseline: DataFrame) -> DataFrame:
    """Roll each pair's opening stock forward to its balance after ``prior_events``."""
    return _with_adjusted_opening(baseline, prior_events, stock_change())


def rewound_baseline(recent_events: DataFrame, baseline: DataFrame) -> DataFrame:
    """Roll each pair's stock back from its balance after ``recent_events`` to the one before them."""
    return _with_adjusted_opening(baseline, recent_events, -stock_change())


def recompute_decisions(events: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return events with their new decision, their previous one (``old_*``) and a ``changed`` flag.

    Full rows pass through the allocation, so the result needs no join back to the table and is
    clustered by pair. ``processed_at`` is updated only where the decision changed. Events whose
    pair is no longer in the baseline are left unchanged.
    """
    return _stage_decisions(
        decide(
            events.drop("window_week").withColumnsRenamed(_OLD_DECISION_COLUMNS),
            baseline,
        )
    )


def decide_pending(events: DataFrame, baseline: DataFrame) -> DataFrame:
    """Like :func:`recompute_decisions`, but for pending events with no previous decision to retain."""
    null_stock = F.lit(None).cast("long")
    pending_defaults = dict(
        zip(_OLD_DECISION_COLUMNS.values(), (F.lit(PENDING), null_stock, null_stock))
    )
    return _stage_decisions(
        decide(events.drop("window_week"), baseline).withColumns(pending_defaults)
    )


def _stage_decisions(decisions: DataFrame) -> DataFrame:
    decision_differs = ~F.equal_null(
        F.struct(*DECISION_COLUMNS), F.struct(*_OLD_DECISION_COLUMNS.values())
    )
    resolved_cols = {
        new: F.expr(f"if(changed, {new}, {old})")
        for new, old in _OLD_DECISION_COLUMNS.items()
    }
    processed_at = F.expr("if(changed, now(), processed_at)")
    return decisions.withColumn(
        "changed", decision_differs & ~is_pending()
    ).withColumns(
        resolved_cols | {"processed_at": processed_at, "window_week": window_week()}
    )


def _with_adjusted_opening(
    baseline: DataFrame, events: DataFrame, stock_delta: Column
) -> DataFrame:
    net_changes = events.groupBy(*PAIR_KEYS).agg(F.sum(stock_delta).alias("change"))
    return (
        baseline.join(net_changes, PAIR_KEYS, "left")
        .withColumn("initial_stock", F.expr("initial_stock + zeroifnull(change)"))
        .drop("change")
    )
