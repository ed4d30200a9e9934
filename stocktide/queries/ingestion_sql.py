"""DuckDB reference SQL for the queries in :mod:`stocktide.queries.ingestion`."""

from stocktide.queries.common_sql import (
    EVENT_COLUMNS,
    HISTORY_CTES,
    TWO_DELIVERY_CTES,
    build_layer_ctes,
    sum_units,
)

BRONZE_APPEND = "FROM inventory_events_raw UNION ALL FROM inventory_events_live"

VALIDATE_EVENTS = f"""{HISTORY_CTES}
SELECT {EVENT_COLUMNS}, channel_priority, reject_reason FROM validated"""

CLEAN_EVENTS = f"""{HISTORY_CTES}
SELECT {EVENT_COLUMNS}, channel_priority, window_start, 'PENDING' AS resolution_status FROM clean"""

STREAM_INGEST = f"""{TWO_DELIVERY_CTES}
SELECT {EVENT_COLUMNS}, channel_priority, window_start, 'PENDING' AS resolution_status, delivery
FROM clean"""

STREAM_QUARANTINE = (
    f"{TWO_DELIVERY_CTES} SELECT {EVENT_COLUMNS}, reject_reason FROM quarantine"
)

STREAM_RESTART = f"""{TWO_DELIVERY_CTES}
SELECT outcome, store_id, count(*) AS row_count, {sum_units("true")} AS units
FROM (
    SELECT 'CLEAN' AS outcome, store_id, quantity FROM clean
    UNION ALL SELECT reject_reason, store_id, quantity FROM quarantine
)
GROUP BY ALL"""

MERGE_NEW_EVENTS = f"""{TWO_DELIVERY_CTES},
offered AS ({build_layer_ctes("SELECT *, 2 AS delivery FROM inventory_events_live")} FROM clean)
SELECT event_id,
       if(t.delivery = 1, 'SKIP', 'INSERT') AS merge_action,
       CASE WHEN t.delivery = 1 THEN
           (t.store_id, t.product_id, t.channel, t.event_type, t.quantity, t.event_time)
           <> (s.store_id, s.product_id, s.channel, s.event_type, s.quantity, s.event_time)
       END AS differs,
       t.channel, t.quantity, t.event_time
FROM offered s JOIN clean t USING (event_id)"""
