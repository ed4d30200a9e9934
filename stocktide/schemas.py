"""Schema definitions for the input tables and the bronze, silver and gold tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampType()
DATE = DateType()
BINARY = BinaryType()

# Stock is tracked per (store, product), referred to as a "pair" throughout the codebase.
PAIR_KEYS = ["store_id", "product_id"]
PAIR_WINDOW_KEYS = [*PAIR_KEYS, "window_start"]
# An event's business columns, excluding ingestion metadata.
PAYLOAD_COLUMNS = [
    "event_id",
    "product_id",
    "store_id",
    "channel",
    "event_type",
    "quantity",
    "event_time",
]
# Sort keys that determine the decision order of events within a pair.
ORDER_COLUMNS = [
    "window_start",
    "event_type",
    "channel_priority",
    "event_time",
    "event_id",
]
DECISION_COLUMNS = ["resolution_status", "stock_before", "stock_after"]


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    fields = [field for base in bases for field in base]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder, prune and cast columns to ``schema``; raise if any is missing or incompatible."""
    missing = sorted(set(schema.names) - set(df.columns))
    if missing:
        raise ValueError(f"rows lack the declared columns {missing}")
    return df.to(schema)


EVENTS = build_schema(
    event_id=TEXT,
    product_id=TEXT,
    store_id=TEXT,
    channel=TEXT,
    event_type=TEXT,
    quantity=INT,
    event_time=TIME,
    _ingested_at=TIME,
    _source=TEXT,
)

_NAMED_PAIR = build_schema(
    store_id=TEXT, store_name=TEXT, product_id=TEXT, product_name=TEXT
)

BASELINE = build_schema(_NAMED_PAIR, initial_stock=INT, min_stock=INT, updated_at=TIME)

# Stock carried over from a closed period may overflow a 32-bit integer.
CARRIED_BASELINE = build_schema(
    _NAMED_PAIR, initial_stock=LONG, min_stock=INT, updated_at=TIME, closed_before=TIME
)

DECIDED = build_schema(
    EVENTS,
    channel_priority=INT,
    window_start=TIME,
    resolution_status=TEXT,
    stock_before=LONG,
    stock_after=LONG,
)

# An intake is one batch appended to the clean table: a delivery or a quarantine release.
CLEAN = build_schema(
    DECIDED, processed_at=TIME, delivery=INT, intake=INT, window_week=DATE
)

ARCHIVED = build_schema(CLEAN, revision=INT)

STAGED_DECISIONS = build_schema(
    ARCHIVED,
    old_status=TEXT,
    old_stock_before=LONG,
    old_stock_after=LONG,
    changed=BooleanType(),
)

_PAIR = build_schema(store_id=TEXT, product_id=TEXT)

REOPENINGS = build_schema(_PAIR, reopened_at=TIME, revision=INT)

# The opening stock used to compute each pair's stored decisions.
OPENINGS = build_schema(_PAIR, initial_stock=INT)

TOTALS = build_schema(
    _PAIR,
    channel=TEXT,
    units_restocked=LONG,
    units_sold=LONG,
    units_rejected=LONG,
    sale_events=LONG,
    first_window=TIME,
    last_event_time=TIME,
)

QUARANTINE = build_schema(
    build_schema(row_hash=LONG),
    EVENTS,
    reject_reason=TEXT,
    quarantined_at=TIME,
    delivery=INT,
)

COLLISIONS = build_schema(
    collision_id=TEXT,
    store_id=TEXT,
    product_id=TEXT,
    window_start=TIME,
    collision_type=TEXT,
    channels_involved=TEXT,
    events_count=LONG,
    units_requested=LONG,
    stock_available=LONG,
    units_accepted=LONG,
    units_rejected=LONG,
    accepted_channels=TEXT,
    rejected_channels=TEXT,
    resolved_at=TIME,
)

COLLISION_SYNCS = build_schema(COLLISIONS, merge_action=TEXT, revision=INT)

INVENTORY = build_schema(
    _NAMED_PAIR,
    initial_stock=INT,
    min_stock=INT,
    units_restocked=LONG,
    units_sold=LONG,
    units_rejected=LONG,
    current_stock=LONG,
    last_event_time=TIME,
    refreshed_at=TIME,
)

CHANNEL_SALES = build_schema(
    store_id=TEXT, channel=TEXT, units_sold=LONG, units_rejected=LONG, sale_events=LONG
)

ALERTS = build_schema(
    _NAMED_PAIR,
    current_stock=LONG,
    min_stock=INT,
    units_per_hour=DecimalType(25, 3),
    hours_to_stockout=DecimalType(25, 1),
    alert_level=TEXT,
    generated_at=TIME,
)

ALERT_CHANGES = build_schema(
    _PAIR,
    old_level=TEXT,
    new_level=TEXT,
    old_stock=LONG,
    new_stock=LONG,
    direction=TEXT,
)

TEXT_LINES = build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT)

MALFORMED_LINES = build_schema(TEXT_LINES, problem=TEXT)

# The fields of a market price file, in positional order.
MARKET_FIELDS = build_schema(
    store_id=TEXT,
    product_id=TEXT,
    observed_on=DATE,
    market_price=DOUBLE,
    demand_index=DOUBLE,
    outlets=LONG,
    note=TEXT,
)

MARKET = build_schema(
    build_schema(file_name=TEXT, line_no=LONG),
    MARKET_FIELDS,
    _source=TEXT,
    _doi=TEXT,
    _ingested_at=TIME,
)
