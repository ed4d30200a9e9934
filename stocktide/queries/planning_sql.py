"""DuckDB reference SQL for the queries in :mod:`stocktide.queries.planning`."""

from stocktide.queries.common_sql import (
    DECISION_ORDER,
    HISTORY_CTES,
    IS_REJECTED,
    IS_SOLD,
    TWO_DELIVERY_CTES,
    URGENCY_RANK,
    LATEST_VALID_EXTRACT,
    decisions,
    floor_time,
    sum_units,
)

DISPLACED_SALES = f"""{HISTORY_CTES}
SELECT r.event_id, store_id, product_id, window_start, r.channel, r.quantity,
       count(*) AS overtaking_sales, sum(a.quantity)::BIGINT AS overtaking_units,
       min(r.quantity - r.stock_before) <= sum(a.quantity) AS would_have_fit
FROM (FROM decided WHERE {IS_REJECTED}) r
JOIN (FROM decided WHERE {IS_SOLD}) a USING (store_id, product_id, window_start)
WHERE a.channel_priority < r.channel_priority AND a.event_time > r.event_time
GROUP BY ALL"""

PRIORITY_POLICY_COMPARISON = f"""{HISTORY_CTES},
first_come AS ({decisions("clean", "baseline", "event_time, event_type = 'SALE', event_id")}),
compared AS (
    SELECT p.store_id, p.channel, p.quantity,
           p.resolution_status = 'ACCEPTED' AS by_rank, f.resolution_status = 'ACCEPTED' AS by_time
    FROM decided p JOIN first_come f USING (event_id) WHERE p.event_type = 'SALE'
)
SELECT store_id, channel,
       {sum_units("by_rank")} AS units_sold_priority, {sum_units("by_time")} AS units_sold_first_come,
       count(*) FILTER (by_rank AND NOT by_time) AS sales_gained,
       count(*) FILTER (by_time AND NOT by_rank) AS sales_lost
FROM compared GROUP BY ALL"""


def _decisions_for_window_length(seconds: int) -> str:
    events = f"(SELECT * REPLACE ({floor_time('event_time', seconds)} AS window_start) FROM clean)"
    return (
        f"SELECT {seconds} AS window_seconds, * FROM ({decisions(events, 'baseline')})"
    )


WINDOW_LENGTH_COMPARISON = f"""{HISTORY_CTES},
windows AS (
    SELECT window_seconds, store_id, product_id, window_start,
           {sum_units(IS_SOLD)} AS sold, {sum_units(IS_REJECTED)} AS refused,
           count(DISTINCT channel) FILTER (event_type = 'SALE') AS channels
    FROM ({" UNION ALL ".join(map(_decisions_for_window_length, (1, 10, 60)))})
    GROUP BY ALL
)
SELECT window_seconds, store_id,
       sum(sold)::BIGINT AS units_sold, sum(refused)::BIGINT AS units_rejected,
       count(*) FILTER (refused > 0 AND channels > 1) AS stock_collisions,
       count(*) FILTER (refused > 0 AND channels = 1) AS oversell_attempts
FROM windows GROUP BY ALL"""

OPENING_STOCK_CORRECTION = f"""{HISTORY_CTES},
corrected AS (
    SELECT store_id, product_id, b.initial_stock AS old_initial_stock, f.initial_stock
    FROM baseline b JOIN ({LATEST_VALID_EXTRACT}) f USING (store_id, product_id)
    WHERE b.initial_stock <> f.initial_stock
),
redecided AS ({decisions("clean", "corrected")})
SELECT c.store_id, c.product_id, old_initial_stock, initial_stock AS new_initial_stock,
       coalesce(arg_max(o.stock_after, o.step), min(old_initial_stock)) AS old_current_stock,
       coalesce(arg_max(n.stock_after, n.step), min(initial_stock)) AS new_current_stock,
       count(*) FILTER (o.{IS_REJECTED} AND NOT n.{IS_REJECTED}) AS newly_accepted,
       count(*) FILTER (n.{IS_REJECTED} AND NOT o.{IS_REJECTED}) AS newly_rejected
FROM corrected c
LEFT JOIN redecided n ON n.store_id = c.store_id AND n.product_id = c.product_id
LEFT JOIN decided o ON o.event_id = n.event_id
GROUP BY ALL"""

REQUIRED_OPENING_STOCK = f"""{HISTORY_CTES},
excesses AS (
    SELECT store_id, product_id, event_id, row_number() OVER so_far AS step,
           sum(if(event_type = 'SALE', quantity, -quantity)) OVER so_far AS excess
    FROM clean WINDOW so_far AS (PARTITION BY store_id, product_id ORDER BY {DECISION_ORDER})
),
peaks AS (
    SELECT * FROM excesses WHERE excess > 0
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY excess DESC, step) = 1
)
SELECT store_id, product_id, initial_stock, coalesce(excess, 0)::BIGINT AS required_stock,
       event_id AS binding_event_id, greatest(required_stock - initial_stock, 0) AS shortfall
FROM baseline LEFT JOIN peaks USING (store_id, product_id)"""

ALERT_CHANGES = f"""
SELECT store_id, product_id, o.alert_level AS old_level, n.alert_level AS new_level,
       o.current_stock AS old_stock, n.current_stock AS new_stock,
       if(n.urgency < o.urgency, 'WORSE', 'BETTER') AS direction
FROM ({HISTORY_CTES} SELECT *, {URGENCY_RANK} AS urgency FROM alerts) o
JOIN ({TWO_DELIVERY_CTES} SELECT *, {URGENCY_RANK} AS urgency FROM alerts) n USING (store_id, product_id)
WHERE o.alert_level <> n.alert_level"""

_TARGETS = f"""{HISTORY_CTES},
targets AS (
    SELECT store_id, product_id, alert_level, current_stock,
           (1 + greatest(0, min_stock, 72 * millionths // 1000000))::BIGINT AS target_stock,
           target_stock - current_stock AS order_units
    FROM alerts JOIN rates USING (store_id, product_id)
)"""

REORDER_SUGGESTIONS = f"{_TARGETS} FROM targets WHERE alert_level <> 'OK'"

STORE_TRANSFERS = f"""{_TARGETS},
donors AS (
    SELECT product_id, store_id, -order_units AS size,
           sum(-order_units) OVER (PARTITION BY product_id ORDER BY order_units, store_id) AS reach
    FROM targets WHERE order_units < 0
),
receivers AS (
    SELECT product_id, store_id, order_units AS size,
           sum(order_units) OVER (
               PARTITION BY product_id ORDER BY {URGENCY_RANK}, order_units DESC, store_id) AS reach
    FROM targets WHERE order_units > 0
)
SELECT product_id, d.store_id AS from_store_id, r.store_id AS to_store_id,
       (least(d.reach, r.reach) - greatest(d.reach - d.size, r.reach - r.size))::BIGINT AS units
FROM donors d JOIN receivers r USING (product_id)
WHERE units > 0"""
