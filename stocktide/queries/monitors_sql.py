"""DuckDB reference SQL for the queries in :mod:`stocktide.queries.monitors`."""

from stocktide.queries.common_sql import (
    DECISION_ORDER,
    HISTORY_CTES,
    IS_REJECTED,
    IS_SOLD,
    TWO_DELIVERY_CTES,
    channel_list,
    decisions,
    floor_time,
    build_layer_ctes,
    local_date,
    sum_units,
)

_WEEKLY_DELIVERY_CTES = build_layer_ctes(
    f"SELECT *, date_trunc('week', {local_date('_ingested_at')})::DATE AS delivery "
    "FROM inventory_events_raw"
)

# Use a composite (product, week) key so that stock is resolved independently for each emitted row.
STREAM_STOCK_LEVELS = f"""{_WEEKLY_DELIVERY_CTES},
emitted AS (
    SELECT DISTINCT store_id, {{'product': product_id, 'week': delivery}} AS product_id,
                    initial_stock
    FROM clean JOIN baseline USING (store_id, product_id)
),
known_by_then AS (
    SELECT c.* REPLACE (e.product_id AS product_id)
    FROM emitted e JOIN clean c
      ON c.store_id = e.store_id AND c.product_id = e.product_id.product
     AND c.delivery <= e.product_id.week
)
SELECT store_id, d.product_id.product AS product_id, d.product_id.week AS week_start,
       count(*) FILTER (delivery = d.product_id.week) AS new_events,
       arg_max(stock_after, step) AS current_stock,
       {sum_units(IS_SOLD)} AS units_sold, {sum_units(IS_REJECTED)} AS units_rejected
FROM ({decisions("known_by_then", "emitted")}) d
GROUP BY ALL"""

STREAM_LATE_EVENTS = f"""{TWO_DELIVERY_CTES}
SELECT event_id, store_id, product_id, event_type,
       count(*) FILTER (delivery = 1) OVER (
           PARTITION BY store_id, product_id ORDER BY {DECISION_ORDER}
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS reopened_events,
       (max(epoch_us(window_start)) FILTER (delivery = 1) OVER (PARTITION BY store_id, product_id)
        - epoch_us(window_start)) // 1000000 AS behind_seconds
FROM clean
QUALIFY delivery = 2 AND reopened_events > 0"""

STREAM_WINDOW_DEMAND = f"""{HISTORY_CTES}
SELECT store_id, product_id, window_start, count(*) AS sale_events,
       {sum_units("true")} AS units_requested, {channel_list()} AS channels
FROM sales GROUP BY ALL HAVING count(DISTINCT channel) > 1"""

STREAM_SLIDING_VELOCITY = f"""{HISTORY_CTES}
SELECT store_id, product_id, opened AS window_start, count(*) AS sale_events,
       {sum_units("true")} AS units_requested, sum(quantity) / 24 AS units_per_hour
FROM (
    SELECT *, {floor_time("event_time", 21600)} - to_hours(unnest([0, 6, 12, 18])) AS opened
    FROM sales
)
GROUP BY ALL"""

STREAM_SALE_BURSTS = f"""{HISTORY_CTES},
paused AS (
    SELECT *, epoch_us(event_time) - epoch_us(lag(event_time) OVER (
                  PARTITION BY store_id, product_id ORDER BY event_time)) AS pause
    FROM sales
),
bursts AS (
    SELECT *, count(*) FILTER (pause > 10e6) OVER (
                  PARTITION BY store_id, product_id ORDER BY event_time) AS burst
    FROM paused
)
SELECT store_id, product_id, min(event_time) AS first_sale_time, max(event_time) AS last_sale_time,
       count(*) AS sale_events, {sum_units("true")} AS units_requested,
       count(DISTINCT channel)::INT AS channel_count
FROM bursts GROUP BY store_id, product_id, burst HAVING sale_events >= 3"""

STREAM_CHANNEL_RIVALS = f"""{HISTORY_CTES}
SELECT s.event_id, store_id, product_id, s.channel, count(*) AS rivals,
       sum(r.quantity)::BIGINT AS rival_units,
       count(*) FILTER (r.window_start <> s.window_start) AS rivals_next_window
FROM sales s JOIN sales r USING (store_id, product_id)
WHERE r.channel_priority < s.channel_priority
  AND epoch_us(r.event_time) - epoch_us(s.event_time) BETWEEN 1 AND 10000000
GROUP BY ALL"""

STREAM_SOURCE_HEALTH = f"""{HISTORY_CTES}
SELECT {floor_time("_ingested_at", 3600)} AS arrival_hour, _source, count(*) AS row_count,
       count(reject_reason) AS invalid_rows,
       count(*) FILTER (reject_reason = 'UNKNOWN_PRODUCT_STORE') AS unknown_pair_rows,
       count(*) FILTER (
           reject_reason IS NULL AND epoch_us(_ingested_at) - epoch_us(event_time) > 10e6
       ) AS late_rows
FROM validated GROUP BY ALL"""
