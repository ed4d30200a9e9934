"""DuckDB reference SQL for the queries in :mod:`stocktide.queries.stock`."""

from stocktide.queries.common_sql import (
    HISTORY_CTES,
    IS_SOLD,
    TWO_DELIVERY_CTES,
    millionths_per_hour,
)

RESOLVE_STOCK = f"""{HISTORY_CTES}
SELECT event_id, store_id, product_id, channel, channel_priority, event_type, quantity, event_time,
       window_start, resolution_status, stock_before, stock_after
FROM decided"""

MERGE_CHANGED_DECISIONS = f"""
SELECT event_id, n.store_id, n.product_id,
       coalesce(o.resolution_status, 'PENDING') AS old_status, n.resolution_status AS new_status,
       o.stock_before AS old_stock_before, n.stock_before AS new_stock_before,
       o.stock_after AS old_stock_after, n.stock_after AS new_stock_after
FROM ({TWO_DELIVERY_CTES} FROM decided) n LEFT JOIN ({RESOLVE_STOCK}) o USING (event_id)
WHERE (o.resolution_status, o.stock_before, o.stock_after)
      IS DISTINCT FROM (n.resolution_status, n.stock_before, n.stock_after)"""

COLLISION_LOG = f"{HISTORY_CTES} FROM collisions"

_COMPARE_COLUMNS = "units_requested, units_rejected, stock_available, accepted_channels, rejected_channels"

MERGE_COLLISION_SYNC = f"""
WITH sides AS (
    SELECT *, 'stored' AS side FROM ({COLLISION_LOG})
    UNION ALL SELECT *, 'offered' FROM ({TWO_DELIVERY_CTES} FROM collisions)
)
SELECT store_id, product_id, window_start,
       CASE WHEN count(*) OVER same_key = 1 THEN if(side = 'stored', 'DELETE', 'INSERT')
            WHEN count(DISTINCT ({_COMPARE_COLUMNS})) OVER same_key = 2 THEN 'UPDATE'
            ELSE 'KEEP' END AS merge_action,
       collision_type, events_count, {_COMPARE_COLUMNS}
FROM sides
WINDOW same_key AS (PARTITION BY store_id, product_id, window_start)
QUALIFY (side = 'offered') = (merge_action IN ('INSERT', 'UPDATE'))"""

INVENTORY_BY_STORE = f"{HISTORY_CTES} FROM inventory"

SALES_BY_CHANNEL = f"{HISTORY_CTES} FROM channel_sales"

STOCK_ALERTS = f"{HISTORY_CTES} FROM alerts"

SALES_VELOCITY = f"""{HISTORY_CTES}
SELECT store_id, product_id, window_hours, sum(quantity)::BIGINT AS units_sold,
       ({millionths_per_hour("sum(quantity)", "window_hours")} * 0.000001)::DECIMAL(27, 6)
           AS units_per_hour
FROM (SELECT *, unnest([6, 24, 168]) AS window_hours FROM aged)
WHERE {IS_SOLD} AND whole_hours_ago < window_hours
GROUP BY store_id, product_id, window_hours"""
