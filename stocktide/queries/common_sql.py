"""Shared DuckDB SQL fragments and CTEs used to build the reference queries.

They implement the business rules under the default policy, favoring simplicity over scalability,
so that tests can compare the Spark jobs against an independent implementation.
"""

PAYLOAD_COLUMNS = (
    "event_id, product_id, store_id, channel, event_type, quantity, event_time"
)
EVENT_COLUMNS = f"{PAYLOAD_COLUMNS}, _ingested_at, _source"
DECISION_ORDER = (
    "window_start, event_type = 'SALE', channel_priority, event_time, event_id"
)

IS_SOLD = "event_type = 'SALE' AND resolution_status = 'ACCEPTED'"
IS_REJECTED = "resolution_status = 'REJECTED_NO_STOCK'"


def sum_units(condition: str) -> str:
    """Return SQL that sums ``quantity`` over rows matching ``condition``, defaulting to 0."""
    return f"coalesce(sum(quantity) FILTER ({condition}), 0)::BIGINT"


def floor_time(timestamp: str, seconds: str | int) -> str:
    """Return SQL that floors ``timestamp`` to the start of its epoch-aligned window."""
    window_us = f"({seconds}::BIGINT * 1000000)"
    return f"make_timestamptz(epoch_us({timestamp}) - (epoch_us({timestamp}) % {window_us} + {window_us}) % {window_us})"


def local_date(timestamp: str) -> str:
    """Return SQL for the date of ``timestamp`` in the retail chain's time zone (UTC-6)."""
    return f"(make_timestamp(epoch_us({timestamp})) - INTERVAL 6 HOUR)::DATE"


def channel_list(condition: str = "true") -> str:
    """Return SQL that concatenates the distinct channels of matching rows in priority order."""
    channels = ("POS", "APP", "WEB")
    channel_exprs = (
        f"max(channel) FILTER (channel = '{name}' AND {condition})" for name in channels
    )
    return f"concat_ws(',', {', '.join(channel_exprs)})"


def millionths_per_hour(units_sold: str, hours: str | int) -> str:
    """Return SQL for the hourly sales rate in integer millionths of a unit, rounded half up."""
    return f"(({units_sold})::HUGEINT * 2000000 + {hours}) // (2 * {hours})"


def alert_level(stock: str, rate_millionths: str) -> str:
    """Return SQL that derives the alert level from the stock and hourly sales rate."""
    return f"""CASE
        WHEN {stock} <= 0 THEN 'OUT_OF_STOCK'
        WHEN {stock} <= min_stock THEN 'CRITICAL'
        WHEN {stock}::HUGEINT * 1000000 <= 24 * ({rate_millionths}) THEN 'CRITICAL'
        WHEN {stock}::HUGEINT * 1000000 <= 72 * ({rate_millionths}) THEN 'WARNING'
        ELSE 'OK' END"""


def decisions(events: str, opening_stock: str, order_by: str = DECISION_ORDER) -> str:
    """Return SQL that accepts or rejects ``events`` in order, starting from ``opening_stock``."""
    return f"""
    WITH RECURSIVE
    numbered AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY {order_by}) AS step
        FROM {events}
    ),
    walk AS (
        SELECT store_id, product_id, 0::BIGINT AS step,
               NULL::BIGINT AS stock_before, initial_stock::BIGINT AS stock_after
        FROM {opening_stock}
        UNION ALL
        SELECT w.store_id, w.product_id, n.step, w.stock_after,
               CASE WHEN n.event_type = 'RESTOCK' THEN w.stock_after + n.quantity
                    WHEN n.quantity <= w.stock_after THEN w.stock_after - n.quantity
                    ELSE w.stock_after END
        FROM walk w JOIN numbered n
          ON n.store_id = w.store_id AND n.product_id = w.product_id AND n.step = w.step + 1
    )
    SELECT *, if(event_type = 'SALE' AND quantity > stock_before, 'REJECTED_NO_STOCK', 'ACCEPTED')
              AS resolution_status
    FROM numbered JOIN walk USING (store_id, product_id, step)"""


def build_layer_ctes(
    log_sql: str, baseline: str = "FROM inventory_baseline", listed: str = "true"
) -> str:
    """Build a WITH clause defining all silver and gold tables from a log with a ``delivery`` column.

    ``listed`` is a join predicate that is true if baseline row ``b`` existed when log row ``e`` arrived.
    """
    return f"""
    WITH
    log AS ({log_sql}),
    baseline AS ({baseline}),
    validated AS (
        SELECT e.*,
            CASE channel WHEN 'POS' THEN 1 WHEN 'APP' THEN 2 WHEN 'WEB' THEN 3 ELSE 99 END
                AS channel_priority,
            CASE WHEN event_id IS NULL THEN 'NULL_EVENT_ID'
                 WHEN channel_priority = 99 THEN 'INVALID_CHANNEL'
                 WHEN coalesce(event_type, '') NOT IN ('SALE', 'RESTOCK') THEN 'INVALID_EVENT_TYPE'
                 WHEN coalesce(quantity, 0) <= 0 THEN 'INVALID_QUANTITY'
                 WHEN event_time IS NULL THEN 'NULL_EVENT_TIME'
                 WHEN b.store_id IS NULL THEN 'UNKNOWN_PRODUCT_STORE' END AS reject_reason,
            b.store_id IS NOT NULL AS known_pair
        FROM log e LEFT JOIN baseline b ON b.store_id = e.store_id AND b.product_id = e.product_id
            AND {listed}
    ),
    valid AS (FROM validated WHERE reject_reason IS NULL),
    quarantine AS (
        SELECT * FROM validated WHERE reject_reason IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {PAYLOAD_COLUMNS} ORDER BY delivery, _ingested_at, _source NULLS FIRST) = 1
    ),
    clean AS (
        SELECT {EVENT_COLUMNS}, channel_priority, delivery,
               {floor_time("event_time", 10)} AS window_start
        FROM valid
        QUALIFY row_number() OVER (
            PARTITION BY event_id
            ORDER BY delivery, channel_priority, _ingested_at, event_time, store_id, product_id,
                     event_type, quantity, _source NULLS FIRST) = 1
    ),
    sales AS (FROM clean WHERE event_type = 'SALE'),
    decided AS ({decisions("clean", "baseline")}),
    collisions AS (
        SELECT store_id || '|' || product_id || '|' || epoch_us(window_start) // 1000000
                   AS collision_id,
               store_id, product_id, window_start,
               if(min(channel) = max(channel), 'OVERSELL_ATTEMPT', 'STOCK_COLLISION')
                   AS collision_type,
               {channel_list()} AS channels_involved,
               count(*) AS events_count,
               {sum_units("true")} AS units_requested,
               max(stock_before) AS stock_available,
               {sum_units(IS_SOLD)} AS units_accepted,
               {sum_units(IS_REJECTED)} AS units_rejected,
               {channel_list(IS_SOLD)} AS accepted_channels,
               {channel_list(IS_REJECTED)} AS rejected_channels
        FROM decided WHERE event_type = 'SALE'
        GROUP BY ALL HAVING bool_or({IS_REJECTED})
    ),
    inventory AS (
        SELECT store_id, store_name, product_id, product_name, initial_stock, min_stock,
               {sum_units("event_type = 'RESTOCK'")} AS units_restocked,
               {sum_units(IS_SOLD)} AS units_sold,
               {sum_units(IS_REJECTED)} AS units_rejected,
               coalesce(arg_max(stock_after, step), min(initial_stock)) AS current_stock,
               max(event_time) AS last_event_time
        FROM baseline LEFT JOIN decided USING (store_id, product_id)
        GROUP BY ALL
    ),
    channel_sales AS (
        SELECT store_id, channel, {sum_units(IS_SOLD)} AS units_sold, {sum_units(IS_REJECTED)} AS units_rejected,
               count(*) FILTER (event_type = 'SALE') AS sale_events
        FROM decided GROUP BY ALL
    ),
    aged AS (
        SELECT *, (epoch_us(max(event_time) OVER ()) - epoch_us(event_time)) // 3600000000
                  AS whole_hours_ago
        FROM decided
    ),
    rates AS (
        SELECT store_id, product_id,
               {millionths_per_hour(sum_units(f"{IS_SOLD} AND whole_hours_ago < 24"), 24)} AS millionths
        FROM baseline LEFT JOIN aged USING (store_id, product_id)
        GROUP BY ALL
    ),
    alerts AS (
        SELECT store_id, store_name, product_id, product_name, current_stock, min_stock,
               ((millionths + 500) // 1000 * 0.001)::DECIMAL(25, 3) AS units_per_hour,
               (sign(current_stock) * 0.1 * (
                   (abs(current_stock)::HUGEINT * 20000000 + millionths)
                   // nullif(2 * millionths, 0)
               ))::DECIMAL(25, 1) AS hours_to_stockout,
               {alert_level("current_stock", "millionths")} AS alert_level
        FROM inventory JOIN rates USING (store_id, product_id)
    )"""


HISTORY_CTES = build_layer_ctes("SELECT *, 1 AS delivery FROM inventory_events_raw")

TWO_DELIVERY_CTES = build_layer_ctes(
    "SELECT *, 1 AS delivery FROM inventory_events_raw "
    "UNION ALL SELECT *, 2 FROM inventory_events_live"
)

LATEST_VALID_EXTRACT = """
    SELECT * FROM baseline_feed
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND initial_stock IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id, product_id
        ORDER BY updated_at DESC NULLS LAST, initial_stock DESC, min_stock DESC NULLS LAST,
                 store_name DESC NULLS LAST, product_name DESC NULLS LAST) = 1"""

URGENCY_RANK = (
    "list_position(['OUT_OF_STOCK', 'CRITICAL', 'WARNING', 'OK'], alert_level)"
)
