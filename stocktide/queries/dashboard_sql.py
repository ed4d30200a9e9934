"""DuckDB reference SQL for the queries in :mod:`stocktide.queries.dashboard`."""

from stocktide.queries.common_sql import HISTORY_CTES, IS_REJECTED, URGENCY_RANK

DASHBOARD_KPIS = f"""{HISTORY_CTES}
SELECT sum(i.current_stock)::BIGINT AS total_inventory,
       count(*) FILTER (alert_level = 'OUT_OF_STOCK') AS out_of_stock,
       count(*) FILTER (alert_level = 'CRITICAL') AS critical,
       count(*) FILTER (alert_level = 'WARNING') AS at_risk,
       coalesce(sum(units_rejected), 0)::BIGINT AS oversell_avoided
FROM inventory i JOIN alerts USING (store_id, product_id)"""

CHANNEL_SALES_REPORT = f"""{HISTORY_CTES}
SELECT channel, sum(units_sold)::BIGINT AS units_sold,
       sum(units_rejected)::BIGINT AS units_rejected,
       rank() OVER (ORDER BY sum(units_sold) DESC) AS report_rank
FROM channel_sales GROUP BY channel"""

STORE_STOCK_REPORT = f"""{HISTORY_CTES}
SELECT store_name, sum(current_stock)::BIGINT AS total_stock,
       rank() OVER (ORDER BY sum(current_stock) DESC) AS report_rank
FROM inventory GROUP BY store_name"""

ALERTS_REPORT = f"""{HISTORY_CTES}
SELECT store_id, product_id, store_name, product_name, current_stock, units_per_hour,
       hours_to_stockout, alert_level,
       rank() OVER (ORDER BY {URGENCY_RANK}, hours_to_stockout NULLS FIRST) AS report_rank
FROM alerts WHERE alert_level <> 'OK'"""

COLLISION_REPORT = f"""{HISTORY_CTES}
SELECT window_start, store_id, product_id, collision_type, channels_involved, units_requested,
       stock_available, accepted_channels, rejected_channels,
       rank() OVER (ORDER BY window_start DESC) AS report_rank
FROM collisions"""

PRODUCT_DECISION_TRAIL = f"""{HISTORY_CTES}
SELECT event_id, store_id, product_id, channel, channel_priority, event_type, event_time, quantity,
       resolution_status, stock_before, stock_after,
       row_number() OVER (PARTITION BY store_id ORDER BY event_time, event_id) AS time_no,
       step AS decision_no
FROM decided
WHERE product_id = (
    SELECT product_id FROM decided WHERE {IS_REJECTED}
    GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1
)"""
