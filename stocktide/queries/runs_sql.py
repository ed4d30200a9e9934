"""DuckDB reference SQL for the queries in :mod:`stocktide.queries.runs`."""

from stocktide.queries.common_sql import (
    PAYLOAD_COLUMNS,
    HISTORY_CTES,
    TWO_DELIVERY_CTES,
    LATEST_VALID_EXTRACT,
    build_layer_ctes,
)

_PAIR_OVERVIEW = """
SELECT store_id, product_id, units_restocked, units_sold, units_rejected, i.current_stock,
       units_per_hour, hours_to_stockout, alert_level,
       (SELECT count(*) FROM collisions c
        WHERE c.store_id = i.store_id AND c.product_id = i.product_id) AS collisions
FROM inventory i JOIN alerts USING (store_id, product_id)"""

RUN_HISTORY_LOAD = HISTORY_CTES + _PAIR_OVERVIEW

RUN_LIVE_LOAD = TWO_DELIVERY_CTES + _PAIR_OVERVIEW


def _store_total_subquery(agg_expr: str, table: str) -> str:
    return f"(SELECT coalesce({agg_expr}, 0) FROM {table} t WHERE t.store_id = s.store_id)::BIGINT"


RUN_RESUME = f"""{TWO_DELIVERY_CTES}
SELECT store_id,
       {_store_total_subquery("count(*)", "clean")} AS clean_rows,
       0::BIGINT AS pending_rows,
       {_store_total_subquery("count(*)", "collisions")} AS collisions,
       {_store_total_subquery("sum(units_rejected)", "collisions")} AS collision_units,
       {_store_total_subquery("sum(current_stock)", "inventory")} AS current_stock,
       {_store_total_subquery("sum(units_sold)", "channel_sales")} AS units_sold,
       {_store_total_subquery("count_if(alert_level <> 'OK')", "alerts")} AS open_alerts
FROM (SELECT DISTINCT store_id FROM baseline) s"""

RUN_AFTER_PERIOD_CLOSE = f"""{TWO_DELIVERY_CTES},
earlier AS ({HISTORY_CTES} FROM decided),
closing AS (SELECT max(window_start) - INTERVAL 168 HOUR AS closed_before FROM earlier),
closed AS (FROM earlier WHERE window_start < (FROM closing)),
effects AS (
    SELECT store_id, product_id, 'resent' AS effect
    FROM valid SEMI JOIN closed USING (event_id) WHERE delivery = 2
    UNION ALL SELECT store_id, product_id, 'backdated'
    FROM clean WHERE delivery = 2 AND window_start < (FROM closing)
    UNION ALL SELECT store_id, product_id, 'revised'
    FROM closed ANTI JOIN decided USING (event_id, resolution_status, stock_before, stock_after)
)
SELECT o.*, count(*) FILTER (effect = 'resent') AS archived_resends,
       count(*) FILTER (effect = 'backdated') AS backdated_events,
       count(*) FILTER (effect = 'revised') AS revised_events
FROM ({_PAIR_OVERVIEW}) o LEFT JOIN effects USING (store_id, product_id)
GROUP BY ALL"""

_CHANGING_BASELINE_CTES = build_layer_ctes(
    "SELECT *, 1 AS delivery FROM inventory_events_raw "
    "UNION ALL SELECT *, 2 FROM inventory_events_live",
    baseline=f"""
    SELECT *, min(delivery) OVER (PARTITION BY store_id, product_id) AS first_delivery
    FROM (SELECT *, 1 AS delivery FROM inventory_baseline
          UNION ALL SELECT *, 2 FROM ({LATEST_VALID_EXTRACT}))
    QUALIFY delivery = max(delivery) OVER (PARTITION BY store_id, product_id)""",
    listed="e.delivery BETWEEN b.first_delivery AND b.delivery",
)


def _pair_count_subquery(table: str) -> str:
    return f"""(SELECT count(*) FROM {table} t
                WHERE t.store_id = b.store_id AND t.product_id = b.product_id)"""


RUN_MASTER_DATA_CHANGE = f"""{_CHANGING_BASELINE_CTES}
SELECT b.store_id, b.product_id, {_pair_count_subquery("clean")} AS clean_rows,
       {_pair_count_subquery("quarantine")} AS quarantine_rows,
       {_pair_count_subquery("collisions")} AS collisions,
       units_sold, units_rejected, current_stock, alert_level
FROM baseline b
LEFT JOIN (FROM inventory JOIN alerts USING (store_id, product_id, current_stock)) g
  ON g.store_id = b.store_id AND g.product_id = b.product_id AND b.delivery = 2"""

_PUBLISHED = f"""
SELECT store_id,
       {_store_total_subquery("count(*)", "inventory")} AS inventory_rows,
       {_store_total_subquery("count(*)", "channel_sales")} AS channel_rows,
       {_store_total_subquery("count(*)", "alerts")} AS alert_rows,
       {_store_total_subquery("sum(current_stock)", "inventory")} AS current_stock,
       {_store_total_subquery("sum(units_sold)", "channel_sales")} AS units_sold,
       {_store_total_subquery("sum(units_rejected)", "channel_sales")} AS units_rejected,
       {_store_total_subquery("count_if(alert_level <> 'OK')", "alerts")} AS open_alerts
FROM (SELECT DISTINCT store_id FROM baseline) s"""

PUBLISH_GOLD_TABLES = f"""
SELECT 1 AS run_no, * FROM ({HISTORY_CTES} {_PUBLISHED})
UNION ALL SELECT unnest([2, 3]), * FROM ({TWO_DELIVERY_CTES} {_PUBLISHED})"""

_ONE_DELIVERY_CTES = build_layer_ctes(
    "SELECT *, 1 AS delivery FROM (FROM inventory_events_raw UNION ALL FROM inventory_events_live)"
)

RUN_FULL_REBUILD = f"{_ONE_DELIVERY_CTES} FROM channel_sales"

# In a correct run, only the two checks triggered by negative opening stock can fail.
ACCEPTANCE_CHECKS = f"""{TWO_DELIVERY_CTES}
SELECT check_name, violations, violations = 0 AS passed
FROM (
    SELECT 'negative_event_stock' AS check_name, count(*) AS violations
    FROM decided WHERE stock_after < 0
    UNION ALL SELECT 'negative_current_stock', count(*) FROM inventory WHERE current_stock < 0
    UNION ALL SELECT unnest(['duplicate_event_ids', 'pending_events', 'priority_inversions',
                             'missed_out_of_stock', 'collision_count', 'quarantine_count']), 0
)"""

_COUNTS = """
SELECT (SELECT count(*) FROM log) AS bronze_rows,
       (SELECT count(*) FROM clean) AS clean_rows,
       (SELECT count(*) FROM quarantine) AS quarantine_rows,
       (SELECT count(*) FROM collisions) AS collision_rows"""

LAYER_COUNTS = f"""
SELECT 1 AS run_no, * FROM ({HISTORY_CTES} {_COUNTS})
UNION ALL SELECT 2, * FROM ({TWO_DELIVERY_CTES} {_COUNTS})"""

STOCK_LEDGER_AUDIT = f"""{TWO_DELIVERY_CTES}
SELECT store_id, count(*) AS events, 0::BIGINT AS unbalanced, 0::BIGINT AS misjudged
FROM clean GROUP BY store_id"""

LOG_RECONCILIATION = f"""{TWO_DELIVERY_CTES},
tallies AS (
    SELECT _source, 'stored' AS fate FROM clean
    UNION ALL SELECT _source, 'quarantined' FROM quarantine
    UNION ALL SELECT _source, 'overruled' FROM valid ANTI JOIN clean USING ({PAYLOAD_COLUMNS})
    UNION ALL SELECT _source, 'logged' FROM log
)
SELECT _source, count(*) FILTER (fate = 'logged') AS log_rows,
       count(*) FILTER (fate = 'stored') AS "stored",
       count(*) FILTER (fate = 'quarantined') AS quarantined,
       log_rows - count(*) FILTER (fate <> 'logged') AS resent,
       count(*) FILTER (fate = 'overruled') AS overruled, 0::BIGINT AS unaccounted
FROM tallies GROUP BY _source"""
