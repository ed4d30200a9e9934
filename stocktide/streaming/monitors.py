"""Incremental monitors that run downstream of ingestion, one batch at a time.

Events can be arbitrarily late, so no watermark could evict a window from Spark's state store.
Instead, each monitor appends exactly one summary per batch to a table and merges the summaries on
read. No state accumulates in executor memory. A monitor that needs earlier events reads them from
the clean table, and only for the store-product pairs or windows that the batch affects.

Each monitor tracks its own progress. One that starts late or misses a run catches up on all
unprocessed batches, including events released from quarantine.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocktide.functions.channels import channel_mask, mask_to_channel_names
from stocktide.functions.events import arrival_lag, decision_order, is_pending, is_sale
from stocktide.functions.time import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    floor_time,
    local_week_start,
    seconds_between,
    subtract_seconds,
)
from stocktide.operators.figures import union_tables, sum_columns
from stocktide.operators.lookups import narrowed_to
from stocktide.operators.running import running
from stocktide.operators.slicing import gathered
from stocktide.plans import gold, sketches
from stocktide.plans.contention import find_channel_rivals
from stocktide.plans.decisions import Tails, decide
from stocktide.plans.validation import UNKNOWN_PAIR
from stocktide.policy import DEFAULT_POLICY, Policy
from stocktide.schemas import (
    DATE,
    LONG,
    ORDER_COLUMNS,
    PAIR_KEYS,
    PAIR_WINDOW_KEYS,
    TEXT,
    TIME,
    build_schema,
)
from stocktide.session import checkpoint_reliably
from stocktide.sources.revised import RowFilter
from stocktide.sources.tables import Table
from stocktide.sources.warehouse import Warehouse
from stocktide.streaming.ingest import Delivery, ingest

_PAIR_SCHEMA = build_schema(store_id=TEXT, product_id=TEXT)
_SALES_SCHEMA = build_schema(
    _PAIR_SCHEMA, window_start=TIME, sale_events=LONG, units_requested=LONG
)
_HEALTH_COUNT_COLUMNS = ["row_count", "invalid_rows", "unknown_pair_rows", "late_rows"]
_RIVAL_COUNT_COLUMNS = ["rivals", "rival_units", "rivals_next_window"]

# The slide interval. Each sliding window spans a whole number of panes of this length.
PANE_HOURS = 6


@dataclass(frozen=True)
class Intake:
    """A batch appended to the clean events, either by ingestion or by a quarantine release."""

    warehouse: Warehouse
    number: int
    policy: Policy

    def is_new(self) -> Column:
        """Return a predicate for rows added by this batch."""
        return F.col("intake") == self.number

    def events(self) -> DataFrame:
        """Return this batch's events as ingested, without decisions."""
        return self.warehouse.clean.pending.read().filter(self.is_new())

    def known(self, row_filter: RowFilter, since: int | None = None) -> DataFrame:
        """Return the matching events from this batch and all earlier ones."""
        return self.warehouse.clean.read(row_filter, since).filter(
            F.col("intake") <= self.number
        )


@dataclass(frozen=True)
class Monitor:
    """A table that stores one summary per :class:`Intake`."""

    name: str
    schema: StructType
    summarize: Callable[..., DataFrame]

    def catch_up(self, warehouse: Warehouse, policy: Policy = DEFAULT_POLICY) -> None:
        """Summarize all unprocessed batches in order."""
        table = self.table(warehouse)
        for batch_id in range(
            (table.mark() or 0) + 1, warehouse.clean.pending.version() + 1
        ):
            table.append(
                self.summarize(Intake(warehouse, batch_id, policy)), mark=batch_id
            )

    def record(self, delivery: Delivery) -> None:
        """Catch up as a :func:`stocktide.streaming.ingest.ingest` sink, after ``store_clean``."""
        self.catch_up(delivery.warehouse, delivery.policy)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read all summaries recorded so far."""
        return self.table(warehouse).read()

    def table(self, warehouse: Warehouse) -> Table:
        """Return the table that stores the summaries."""
        return warehouse.table(f"monitors/{self.name}", self.schema)


class LogMonitor(Monitor):
    """A monitor of all raw rows, valid or not, that reads the log with its own streaming query.

    Rows are validated against the baseline as of the time they are read.
    """

    def catch_up(
        self,
        warehouse: Warehouse,
        policy: Policy = DEFAULT_POLICY,
        source: DataFrame | None = None,
    ) -> None:
        """Summarize unprocessed rows from the log, or from ``source`` if given."""
        ingest(warehouse, policy, [self.record], source, name=f"monitor-{self.name}")

    def record(self, delivery: Delivery) -> None:
        """Append a micro-batch's summary unless an earlier attempt already committed it."""
        table = self.table(delivery.warehouse)
        if table.mark() != delivery.number:
            table.append(self.summarize(delivery), mark=delivery.number)


MONITORS: dict[str, Monitor] = {}


def monitor(
    schema: StructType, kind: type[Monitor] = Monitor
) -> Callable[[Callable], Monitor]:
    """Return a decorator that registers a summary function as a monitor of the same name."""

    def register(summarize: Callable[..., DataFrame]) -> Monitor:
        MONITORS[summarize.__name__] = kind(summarize.__name__, schema, summarize)
        return MONITORS[summarize.__name__]

    return register


@monitor(
    build_schema(
        _SALES_SCHEMA, channels=LONG, first_sale_time=TIME, last_sale_time=TIME
    )
)
def window_sales(intake: Intake) -> DataFrame:
    """Aggregate new sales by pair and collision window."""
    return (
        _get_new_sales(intake)
        .groupBy(*PAIR_WINDOW_KEYS)
        .agg(
            F.count("*").alias("sale_events"),
            F.sum("quantity").alias("units_requested"),
            channel_mask(intake.policy).alias("channels"),
            F.min("event_time").alias("first_sale_time"),
            F.max("event_time").alias("last_sale_time"),
        )
    )


def contested_windows(
    warehouse: Warehouse, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the windows in ``window_sales`` where multiple channels requested the same stock."""
    return (
        window_sales.read(warehouse)
        .groupBy(*PAIR_WINDOW_KEYS)
        .agg(
            *sum_columns("sale_events", "units_requested"),
            F.bit_or("channels").alias("channels"),
        )
        .filter(F.bit_count("channels") > 1)
        .withColumn("channels", mask_to_channel_names(F.col("channels"), policy))
    )


def sale_bursts(
    warehouse: Warehouse, min_sales: int = 3, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Sessionize ``window_sales`` into bursts with gaps of at most one window length.

    Sales in the same window always belong to the same burst, so this merges summaries rather than
    individual sales. The first pass runs per pair and day, which bounds the number of windows even
    for a hot key. Bursts with fewer than ``min_sales`` sales reach the second pass only if they may
    continue across midnight.
    """
    first = F.col("first_sale_time")
    last = F.col("last_sale_time")
    max_gap = policy.window_seconds
    pair_day_keys = [*PAIR_KEYS, "day"]
    is_near_previous = F.col("previous") >= subtract_seconds(first, max_gap)
    burst_start = F.when(is_near_previous, None).otherwise(first)

    def aggregate_bursts(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys, F.col("burst").alias("first_sale_time")).agg(
            F.max(last).alias("last_sale_time"),
            *sum_columns("sale_events", "units_requested"),
            F.bit_or("channels").alias("channels"),
        )

    def is_outside_day(timestamp: Column) -> Column:
        return floor_time(timestamp, DAY) != F.col("day")

    has_min_sales = F.col("sale_events") >= min_sales
    # Look back two gaps: a window can span midnight, and its burst can extend one gap further.
    lookback = subtract_seconds(first, 2 * max_gap)
    lookahead = subtract_seconds(last, -max_gap)
    is_near_midnight = is_outside_day(lookback) | is_outside_day(lookahead)
    is_near_next = last >= subtract_seconds("next", max_gap)
    day_window = Window.partitionBy("day_hash", *pair_day_keys).orderBy(first)
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    summaries_df = window_sales.read(warehouse).withColumn(
        "day", floor_time(first, DAY)
    )
    sessionized_df = (
        gathered(summaries_df, pair_day_keys, summaries_df.count())
        .withColumn("day_hash", F.xxhash64(*pair_day_keys))
        .withColumns(
            {
                "previous": F.max(last).over(preceding_window),
                "next": F.lead(first).over(day_window),
            }
        )
        .filter(is_near_previous | is_near_next | has_min_sales | is_near_midnight)
        .withColumn("burst", F.max(burst_start).over(day_window))
    )
    bursts_df = checkpoint_reliably(
        aggregate_bursts(sessionized_df, pair_day_keys)
        .filter(has_min_sales | is_near_midnight)
        .drop("day")
    )
    with_previous_df = running(
        bursts_df, PAIR_KEYS, [first], exclusive=True, previous=(F.max, last)
    )
    return (
        aggregate_bursts(
            running(
                with_previous_df,
                PAIR_KEYS,
                [first],
                census=bursts_df,
                burst=(F.max, burst_start),
            ),
            PAIR_KEYS,
        )
        .filter(has_min_sales)
        .withColumn("channel_count", F.bit_count("channels"))
        .drop("channels")
    )


@monitor(_SALES_SCHEMA)
def pane_sales(intake: Intake) -> DataFrame:
    """Aggregate new sales by pair and pane."""
    return (
        _get_new_sales(intake)
        .groupBy(
            *PAIR_KEYS,
            floor_time("event_time", PANE_HOURS * HOUR).alias("window_start"),
        )
        .agg(
            F.count("*").alias("sale_events"),
            F.sum("quantity").alias("units_requested"),
        )
    )


def sliding_demand(warehouse: Warehouse, num_panes: int = 4) -> DataFrame:
    """Sum ``pane_sales`` per pair over sliding windows of ``num_panes`` panes (default: a day)."""
    summaries_df = pane_sales.read(warehouse)
    window_starts = (
        subtract_seconds("window_start", i * PANE_HOURS * HOUR)
        for i in range(num_panes)
    )
    # Shuffle before exploding into windows, while each pair has only one row per pane and batch.
    return (
        gathered(summaries_df, PAIR_KEYS, num_panes * summaries_df.count())
        .withColumn("window_start", F.explode(F.array(*window_starts)))
        .groupBy(*PAIR_WINDOW_KEYS)
        .agg(*sum_columns("sale_events", "units_requested"))
        .withColumn(
            "units_per_hour", F.col("units_requested") / (num_panes * PANE_HOURS)
        )
    )


@monitor(
    build_schema(
        _PAIR_SCHEMA,
        event_id=TEXT,
        channel=TEXT,
        **dict.fromkeys(_RIVAL_COUNT_COLUMNS, LONG),
    )
)
def rival_counts(intake: Intake) -> DataFrame:
    """Count competing sales for each sale in or adjacent to a window that has a new sale.

    A sale at the boundary of that range may be undercounted here. In that case it has no new
    competing sales, and an earlier summary holds its full count.
    """
    if intake.number == 1:
        return find_channel_rivals(intake.events(), intake.policy)
    window_seconds = intake.policy.window_seconds
    window_starts = F.array(
        *(
            subtract_seconds("window_start", offset)
            for offset in (window_seconds, 0, -window_seconds)
        )
    )
    windows_df = _get_new_sales(intake).select(
        *PAIR_KEYS, F.explode(window_starts).alias("window_start")
    )
    affected_windows_df = checkpoint_reliably(windows_df.distinct())
    events = intake.known(lambda df: narrowed_to(df, affected_windows_df))
    return find_channel_rivals(checkpoint_reliably(events), intake.policy)


def rivalled_sales(warehouse: Warehouse) -> DataFrame:
    """Return contested sales from ``rival_counts``. Counts only grow, so the maximum is current."""
    return (
        rival_counts.read(warehouse)
        .groupBy("event_id", *PAIR_KEYS, "channel")
        .agg(*(F.max(name).alias(name) for name in _RIVAL_COUNT_COLUMNS))
    )


@monitor(
    build_schema(
        build_schema(event_id=TEXT),
        _PAIR_SCHEMA,
        event_type=TEXT,
        reopened_events=LONG,
        behind_seconds=LONG,
    )
)
def late_events(intake: Intake) -> DataFrame:
    """Find new out-of-order events and count the existing ones each precedes in decision order."""
    is_new = intake.is_new()
    # Events in the first batch can't be late, because there is no earlier batch.
    replay_ranges = _build_tails(intake.events().filter(F.lit(intake.number > 1)))
    affected_df = intake.known(replay_ranges.narrow, replay_ranges.earliest).select(
        *PAIR_KEYS, *ORDER_COLUMNS, "intake"
    )
    counts_df = running(
        checkpoint_reliably(affected_df),
        PAIR_KEYS,
        [key.desc() for key in decision_order()],
        reopened_events=(F.sum, (~is_new).cast("long")),
        newest_window=(F.max, F.when(~is_new, F.col("window_start"))),
    )
    return counts_df.filter(is_new & (F.col("reopened_events") > 0)).withColumn(
        "behind_seconds", seconds_between("window_start", "newest_window")
    )


@monitor(
    build_schema(
        _PAIR_SCHEMA,
        week_start=DATE,
        new_events=LONG,
        current_stock=LONG,
        units_sold=LONG,
        units_rejected=LONG,
    )
)
def stock_levels(intake: Intake) -> DataFrame:
    """Return the updated stock and latest arrival week for each pair that has new events."""
    warehouse = intake.warehouse
    week_start = F.max(
        local_week_start("_ingested_at", intake.policy.utc_offset_hours)
    ).alias("week_start")
    affected_df = (
        intake.events()
        .groupBy(*PAIR_KEYS)
        .agg(week_start, F.count("*").alias("new_events"))
    )
    inventory_df = gold.inventory_from_totals(
        _get_totals_as_of(intake), warehouse.baseline.read()
    )
    return affected_df.join(inventory_df, PAIR_KEYS)


@monitor(
    build_schema(
        arrival_hour=TIME, _source=TEXT, **dict.fromkeys(_HEALTH_COUNT_COLUMNS, LONG)
    ),
    LogMonitor,
)
def hourly_arrivals(delivery: Delivery) -> DataFrame:
    """Count total, invalid, unknown-pair and late rows by source system and arrival hour."""
    reject_reason = F.col("reject_reason")
    is_late = arrival_lag() > delivery.policy.window_seconds * MICROS_PER_SECOND
    arrival_hour = floor_time("_ingested_at", HOUR).alias("arrival_hour")
    return delivery.validated.groupBy(arrival_hour, "_source").agg(
        F.count("*").alias("row_count"),
        F.count(reject_reason).alias("invalid_rows"),
        F.count_if(reject_reason == UNKNOWN_PAIR).alias("unknown_pair_rows"),
        F.count_if(reject_reason.isNull() & is_late).alias("late_rows"),
    )


def source_health(warehouse: Warehouse) -> DataFrame:
    """Sum the ``hourly_arrivals`` counts by source system and arrival hour."""
    arrivals_df = hourly_arrivals.read(warehouse)
    return arrivals_df.groupBy("arrival_hour", "_source").agg(
        *sum_columns(*_HEALTH_COUNT_COLUMNS)
    )


@monitor(sketches.DAILY_SKETCHES, LogMonitor)
def id_sketches(delivery: Delivery) -> DataFrame:
    """Build sketches of the event and product IDs for each store and day."""
    return sketches.build_daily_sketches(delivery.events, delivery.policy)


def _get_new_sales(intake: Intake) -> DataFrame:
    return intake.events().filter(is_sale())


def _build_tails(events: DataFrame) -> Tails:
    return Tails(events.select(*PAIR_KEYS, F.col("window_start").alias("reopened_at")))


def _get_totals_as_of(intake: Intake) -> DataFrame:
    """Return partial aggregates that sum to each pair's stock movements as of the given batch.

    If it is the latest batch and has been decided, these are the stored totals. Otherwise, stored
    decisions are reused up to each pair's first event that is pending or from a later batch, and
    the remaining events are replayed.
    """
    warehouse = intake.warehouse
    clean = intake.warehouse.clean
    totals_df = warehouse.totals.read()
    if (intake.number, warehouse.totals.mark()) == (
        clean.pending.version(),
        clean.pending.mark(),
    ):
        return totals_df
    is_later_batch = F.col("intake") > intake.number
    replay_ranges = _build_tails(
        clean.read(lambda df: df.filter(is_later_batch | is_pending()))
    )
    events = checkpoint_reliably(
        clean.read(replay_ranges.narrow, replay_ranges.earliest)
    )
    reversals_df = events.withColumn("quantity", -F.col("quantity"))
    base_totals_df = checkpoint_reliably(
        union_tables(
            totals_df, reversals_df.groupBy(*PAIR_KEYS).agg(*gold.movement_aggregates())
        )
    )
    opening_stock_df = gold.with_current_opening(
        warehouse.baseline.read(), base_totals_df
    )
    replayed_df = decide(
        events.filter(~is_later_batch), opening_stock_df, ["event_type", "quantity"]
    )
    return union_tables(
        base_totals_df, replayed_df.groupBy(*PAIR_KEYS).agg(*gold.movement_aggregates())
    )
