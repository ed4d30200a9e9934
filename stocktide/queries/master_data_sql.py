"""DuckDB reference SQL for the queries in :mod:`stocktide.queries.master_data`."""

from stocktide.queries.common_sql import (
    EVENT_COLUMNS,
    HISTORY_CTES,
    LATEST_VALID_EXTRACT,
    build_layer_ctes,
)

_VALUE_COLUMNS = "store_name, product_name, initial_stock, min_stock"

_NEW_PAIRS = f"FROM ({LATEST_VALID_EXTRACT}) ANTI JOIN inventory_baseline USING (store_id, product_id)"

BASELINE_LOAD = f"""
SELECT store_id, product_id, {_VALUE_COLUMNS}, false AS inserted FROM inventory_baseline
UNION ALL
SELECT store_id, product_id, {_VALUE_COLUMNS}, true {_NEW_PAIRS}"""

BASELINE_CORRECTION = f"""
WITH corrections AS (
    SELECT store_id, product_id, {_VALUE_COLUMNS}
    FROM ({LATEST_VALID_EXTRACT}) SEMI JOIN inventory_baseline USING (store_id, product_id)
    EXCEPT SELECT store_id, product_id, {_VALUE_COLUMNS} FROM inventory_baseline
)
SELECT *, true AS updated FROM corrections
UNION ALL
SELECT store_id, product_id, {_VALUE_COLUMNS}, false
FROM inventory_baseline ANTI JOIN corrections USING (store_id, product_id)"""

BASELINE_FULL_SYNC = f"""
WITH
offered AS (SELECT *, ({_VALUE_COLUMNS}) AS compared FROM ({LATEST_VALID_EXTRACT})),
stored AS (SELECT *, ({_VALUE_COLUMNS}) AS compared FROM inventory_baseline),
actions AS (
    SELECT store_id, product_id,
           CASE WHEN t.initial_stock IS NULL THEN 'INSERT'
                WHEN s.initial_stock IS NULL THEN 'DELETE'
                WHEN t.compared IS DISTINCT FROM s.compared THEN 'UPDATE'
                ELSE 'KEEP' END AS merge_action
    FROM stored t FULL JOIN offered s USING (store_id, product_id)
)
SELECT store_id, product_id, merge_action, {_VALUE_COLUMNS}, updated_at
FROM actions JOIN offered USING (store_id, product_id) WHERE merge_action IN ('INSERT', 'UPDATE')
UNION ALL
SELECT store_id, product_id, merge_action, {_VALUE_COLUMNS}, updated_at
FROM actions JOIN stored USING (store_id, product_id) WHERE merge_action IN ('KEEP', 'DELETE')"""

_UNKNOWN_PAIR_EVENTS = f"""{HISTORY_CTES}
SELECT {EVENT_COLUMNS}, 1 AS delivery FROM validated
WHERE reject_reason = 'UNKNOWN_PRODUCT_STORE' AND event_id NOT IN (SELECT event_id FROM clean)"""

QUARANTINE_RELEASE = f"""{build_layer_ctes(_UNKNOWN_PAIR_EVENTS, baseline=_NEW_PAIRS)}
SELECT event_id, store_id, product_id, channel, event_type, quantity, event_time,
       resolution_status, stock_before, stock_after
FROM decided"""

UNKNOWN_PAIRS = """
SELECT store_id, product_id, count(*) AS row_count,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       EXISTS (FROM inventory_baseline b WHERE b.store_id = e.store_id) AS store_known,
       EXISTS (FROM inventory_baseline b WHERE b.product_id = e.product_id) AS product_known
FROM inventory_events_raw e ANTI JOIN inventory_baseline USING (store_id, product_id)
GROUP BY store_id, product_id"""
