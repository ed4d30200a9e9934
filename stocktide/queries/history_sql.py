"""DuckDB reference SQL for the queries in :mod:`stocktide.queries.history`."""

from stocktide.queries.common_sql import (
    HISTORY_CTES,
    IS_REJECTED,
    IS_SOLD,
    alert_level,
    local_date,
    millionths_per_hour,
    sum_units,
)
from stocktide.queries.market_sql import MARKET_REFERENCE_INGEST

_SNAPSHOT = f"""{HISTORY_CTES},
dated AS (SELECT *, {local_date("event_time")} AS day FROM decided),
calendar AS (
    SELECT *, (SELECT max(day) FROM dated) - unnest(range(28))::INT AS stock_date FROM baseline
),
snapshot AS (
    SELECT store_id, product_id, stock_date,
           (min(initial_stock)
            + coalesce(sum(stock_after - stock_before) FILTER (day < stock_date), 0))::BIGINT
               AS opening_stock,
           {sum_units("day = stock_date AND event_type = 'RESTOCK'")} AS units_restocked,
           {sum_units(f"day = stock_date AND {IS_SOLD}")} AS units_sold,
           {sum_units(f"day = stock_date AND {IS_REJECTED}")} AS units_rejected,
           opening_stock + units_restocked - units_sold AS closing_stock
    FROM calendar LEFT JOIN dated USING (store_id, product_id)
    WHERE stock_date IS NOT NULL
    GROUP BY store_id, product_id, stock_date
)"""

DAILY_STOCK_SNAPSHOT = f"{_SNAPSHOT} FROM snapshot"

ALERT_BACKTEST = f"""{_SNAPSHOT},
outcomes AS (
    SELECT store_id, product_id, s.stock_date,
           {alert_level("s.closing_stock", millionths_per_hour("s.units_sold", 24))} AS alert_level,
           bool_or(l.units_rejected > 0 AND l.stock_date = s.stock_date + 1) AS next_day,
           bool_or(l.units_rejected > 0) AS soon
    FROM snapshot s
    JOIN baseline USING (store_id, product_id)
    JOIN snapshot l USING (store_id, product_id)
    WHERE l.stock_date - s.stock_date BETWEEN 1 AND 3
    GROUP BY ALL HAVING count(*) = 3
)
SELECT store_id, alert_level, count(*) AS pair_days,
       count(*) FILTER (next_day) AS refused_next_day,
       count(*) FILTER (soon) AS refused_within_3_days, avg(soon::INT) AS hit_rate
FROM outcomes GROUP BY ALL"""

STOCKOUT_EPISODES = f"""{HISTORY_CTES},
starts AS (
    SELECT store_id, product_id, step AS first_step, window_start AS started_at
    FROM decided WHERE stock_before > 0 AND stock_after = 0
    UNION ALL SELECT store_id, product_id, 0, NULL FROM baseline WHERE initial_stock <= 0
),
episodes AS (
    SELECT s.*, e.step AS last_step, e.window_start AS ended_at,
           row_number() OVER (PARTITION BY s.store_id, s.product_id ORDER BY first_step)
               AS episode_no
    FROM starts s ASOF LEFT JOIN (FROM decided WHERE stock_after > 0) e
      ON e.store_id = s.store_id AND e.product_id = s.product_id AND s.first_step < e.step
)
SELECT e.store_id, e.product_id, episode_no, started_at, ended_at,
       count(r.step) AS rejected_sales, {sum_units("true")} AS units_rejected
FROM episodes e LEFT JOIN (FROM decided WHERE {IS_REJECTED}) r
  ON r.store_id = e.store_id AND r.product_id = e.product_id
 AND r.step > first_step AND (last_step IS NULL OR r.step < last_step)
GROUP BY ALL"""

DEAD_STOCK = f"""{HISTORY_CTES},
last_sales AS (
    SELECT store_id, product_id, max(event_time) AS last_sale_time, min(whole_hours_ago) AS idle
    FROM aged WHERE {IS_SOLD} GROUP BY ALL
)
SELECT store_id, product_id, current_stock, last_sale_time,
       {sum_units("event_type = 'RESTOCK' AND coalesce(event_time > last_sale_time, true)")}
           AS units_restocked_since
FROM inventory
LEFT JOIN last_sales USING (store_id, product_id)
LEFT JOIN clean USING (store_id, product_id)
WHERE current_stock > 0 AND coalesce(idle >= 168, true)
GROUP BY ALL"""

PERIOD_CLOSE = f"""{HISTORY_CTES}
SELECT store_id, product_id, closed_before,
       coalesce(arg_max(stock_after, step) FILTER (window_start < closed_before),
                min(initial_stock)) AS carried_stock,
       count(*) FILTER (window_start < closed_before) AS closed_events,
       count(*) FILTER (window_start >= closed_before) AS open_events
FROM (SELECT *, (SELECT max(window_start) - INTERVAL 168 HOUR FROM clean) AS closed_before
      FROM baseline)
LEFT JOIN decided USING (store_id, product_id)
GROUP BY ALL"""

FILL_RATE_ROLLUP = f"""{HISTORY_CTES}
SELECT store_id, channel, count(*) AS sale_events, count(*) FILTER ({IS_SOLD}) AS accepted_events,
       {sum_units("true")} AS units_requested, {sum_units(IS_SOLD)} AS units_sold,
       accepted_events / sale_events AS event_fill_rate,
       units_sold / units_requested AS unit_fill_rate
FROM decided WHERE event_type = 'SALE'
GROUP BY CUBE (store_id, channel) HAVING sale_events > 0"""

TOP_REJECTED_PRODUCTS = f"""{HISTORY_CTES}
SELECT store_id,
       row_number() OVER (
           PARTITION BY store_id ORDER BY count(*) DESC, sum(quantity) DESC, product_id
       )::INT AS rank_no,
       product_id, product_name, count(*) AS rejected_sales, {sum_units("true")} AS units_rejected,
       count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS store_share
FROM decided JOIN baseline USING (store_id, product_id)
WHERE {IS_REJECTED}
GROUP BY store_id, product_id, product_name
QUALIFY rank_no <= 5"""

RESTOCK_WAIT = f"""{HISTORY_CTES}
SELECT s.event_id, s.store_id, s.product_id, s.quantity, r.event_id AS restock_event_id,
       (epoch_us(r.window_start) - epoch_us(s.window_start)) // 1000000 AS wait_seconds,
       s.quantity <= r.stock_after AS would_fit
FROM (FROM decided WHERE {IS_REJECTED}) s
ASOF LEFT JOIN (FROM decided WHERE event_type = 'RESTOCK') r
  ON r.store_id = s.store_id AND r.product_id = s.product_id AND s.step < r.step"""

LOST_SALES_VALUE = f"""{HISTORY_CTES},
quotes AS (
    SELECT store_id, product_id, observed_on, min(market_price) AS price
    FROM ({MARKET_REFERENCE_INGEST}) WHERE market_price > 0 AND observed_on IS NOT NULL
    GROUP BY ALL
)
SELECT s.store_id, s.product_id, {sum_units("true")} AS units_rejected,
       {sum_units("price IS NULL")} AS units_unpriced, coalesce(sum(quantity * price), 0) AS lost_value
FROM (SELECT *, {local_date("event_time")} AS day FROM decided WHERE {IS_REJECTED}) s
ASOF LEFT JOIN quotes q
  ON q.store_id = s.store_id AND q.product_id = s.product_id AND s.day >= q.observed_on
GROUP BY ALL"""

DEMAND_SPIKES = f"""{HISTORY_CTES},
days AS (
    SELECT store_id, product_id, {local_date("event_time")} AS sale_date, count(*) AS sale_events
    FROM sales GROUP BY ALL
),
compared AS (
    SELECT store_id, product_id, d.sale_date, d.sale_events,
           sum(if(d.sale_date - e.sale_date BETWEEN 1 AND 7, e.sale_events, 0))::BIGINT
               AS prior_events
    FROM days d JOIN days e USING (store_id, product_id)
    GROUP BY ALL HAVING max(d.sale_date - e.sale_date) >= 7
)
SELECT *, 7 * sale_events / nullif(prior_events, 0) AS lift
FROM compared WHERE sale_events >= 10 AND 7 * sale_events > 3 * prior_events"""

STOCK_AGEING = f"""{HISTORY_CTES},
lots AS (
    SELECT *, sum(size) OVER pair AS upto, row_number() OVER pair - 1 AS lot_no
    FROM (
        SELECT store_id, product_id, step, window_start AS received_at, quantity::BIGINT AS size
        FROM decided WHERE event_type = 'RESTOCK'
        UNION ALL SELECT store_id, product_id, 0, NULL, initial_stock FROM baseline
    )
    WINDOW pair AS (PARTITION BY store_id, product_id ORDER BY step)
    QUALIFY size > 0
),
takings AS (
    SELECT *, sum(quantity) OVER (PARTITION BY store_id, product_id ORDER BY step) AS sold
    FROM decided WHERE {IS_SOLD}
),
shares AS (
    SELECT l.*, epoch(window_start) - epoch(received_at) AS waited,
           if(sold IS NULL, 0, least(upto, sold) - greatest(upto - size, sold - quantity)) AS units
    FROM lots l LEFT JOIN takings t ON t.store_id = l.store_id AND t.product_id = l.product_id
         AND sold > upto - size AND sold - quantity < upto
)
SELECT store_id, product_id, lot_no, received_at, size AS units_received,
       sum(units)::BIGINT AS units_sold,
       (least(size, greatest(upto, 0)) - sum(units))::BIGINT AS units_left,
       sum(units * waited) / nullif(sum(units), 0) / 3600 AS mean_shelf_hours,
       CASE WHEN units_left > 0 THEN (epoch(latest) - epoch(received_at)) / 3600 END AS age_hours
FROM shares, (SELECT max(window_start) AS latest FROM decided)
GROUP BY store_id, product_id, lot_no, received_at, size, upto, latest"""
