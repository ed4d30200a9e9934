"""Close a period by archiving old events and carrying the stock forward as new opening stock.

Later runs use the carried-forward stock and the open period. Archived event ids are never ingested
again. A late event from before the cutoff keeps its event time and triggers a replay of its pair
in the archive.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.time import HOUR, timestamp_literal
from stocktide.jobs.decide import carry_forward_stock, decide_stock, log_collisions
from stocktide.operators.figures import union_tables, sum_columns
from stocktide.operators.lookups import join_lookup, narrowed_to
from stocktide.operators.merge import absent_rows
from stocktide.plans.stock_history import WEEK_HOURS
from stocktide.policy import DEFAULT_POLICY, PENDING, Policy
from stocktide.schemas import PAIR_KEYS
from stocktide.session import checkpoint_reliably
from stocktide.sources.warehouse import Warehouse

LATE_EFFECT_COLUMNS = ["archived_resends", "backdated_events", "revised_events"]


class ClosedPeriod(NamedTuple):
    """Result of a close. Replaying ``open_events`` from ``baseline`` reproduces their decisions."""

    baseline: DataFrame
    closed_events: DataFrame
    open_events: DataFrame
    revision: int

    def summary(self) -> DataFrame:
        """Return the carried-forward stock and the closed and open event counts for each pair."""

        def count_by_pair(events: DataFrame, alias: str) -> DataFrame:
            return events.groupBy(*PAIR_KEYS).agg(F.count("*").alias(alias))

        return (
            self.baseline.selectExpr(
                *PAIR_KEYS, "closed_before", "initial_stock AS carried_stock"
            )
            .join(count_by_pair(self.closed_events, "closed_events"), PAIR_KEYS, "left")
            .join(count_by_pair(self.open_events, "open_events"), PAIR_KEYS, "left")
            .fillna(0)
        )


def close_period(
    warehouse: Warehouse, open_hours: int = WEEK_HOURS, policy: Policy = DEFAULT_POLICY
) -> ClosedPeriod:
    """Archive events older than the last ``open_hours`` and carry the stock forward.

    Pending events are decided first, and the cutoff never moves backward. Writing the carried stock
    commits the close; a close interrupted before then has no effect and can be retried.
    """
    decide_stock(warehouse)
    log_collisions(warehouse, policy)
    clean = warehouse.clean
    revision = warehouse.revision()

    def filter_open(events: DataFrame) -> DataFrame:
        return events.filter(~clean.is_closed())

    open_events = clean.open_events()
    closed_before = clean.carried.mark()
    latest_window = open_events.agg(F.unix_seconds(F.max("window_start"))).first()[0]
    if latest_window is not None and (
        closed_before is None or closed_before < latest_window - open_hours * HOUR
    ):
        closed_before = latest_window - open_hours * HOUR
        to_archive = open_events.filter(
            F.col("window_start") < timestamp_literal(closed_before)
        )
        already_archived = clean.archive.read(filter_open, as_of=revision)
        clean.archive.append(
            absent_rows(already_archived, to_archive, ["event_id"], null_keys=False),
            revision,
        )
    carried_baseline = carry_forward_stock(warehouse, closed_before)
    clean.decisions.replace(clean.decisions.read(filter_open))
    return ClosedPeriod(
        carried_baseline, clean.closed_events(), clean.open_events(), revision
    )


def summarize_late_effects(
    warehouse: Warehouse, period: ClosedPeriod, valid_events: DataFrame
) -> DataFrame:
    """Summarize late data per pair, given the ``valid_events`` of the runs since the latest close.

    ``archived_resends`` counts rows with an already archived id, ``backdated_events`` counts new
    events dated before the cutoff, and ``revised_events`` counts archived decisions they changed.
    """
    archived_ids = narrowed_to(
        period.closed_events.select("event_id"), valid_events.select("event_id")
    )
    resent = join_lookup(
        valid_events, checkpoint_reliably(archived_ids), ["event_id"], "left_semi"
    )
    staged = warehouse.clean.decisions.table.read(after=period.revision)
    is_new = F.col("old_status") == PENDING
    effects = union_tables(
        resent.select(*PAIR_KEYS, F.lit(1).alias("archived_resends")),
        staged.filter(warehouse.clean.is_closed() & F.col("changed")).select(
            *PAIR_KEYS,
            is_new.cast("int").alias("backdated_events"),
            (~is_new).cast("int").alias("revised_events"),
        ),
    )
    return effects.groupBy(*PAIR_KEYS).agg(*sum_columns(*LATE_EFFECT_COLUMNS))
