"""DuckDB reference SQL for the exact queries in :mod:`stocktide.queries.feed`."""

from stocktide.queries.common_sql import (
    PAYLOAD_COLUMNS,
    EVENT_COLUMNS,
    HISTORY_CTES,
    channel_list,
)

_REJECT_CONDITIONS = {
    "NULL_EVENT_ID": "event_id IS NULL",
    "INVALID_CHANNEL": "channel_priority = 99",
    "INVALID_EVENT_TYPE": "coalesce(event_type, '') NOT IN ('SALE', 'RESTOCK')",
    "INVALID_QUANTITY": "coalesce(quantity, 0) <= 0",
    "NULL_EVENT_TIME": "event_time IS NULL",
    "UNKNOWN_PRODUCT_STORE": "NOT known_pair",
    "VALID": "false",
}

REJECT_REASON_COUNTS = HISTORY_CTES + " UNION ALL ".join(
    f"""
    SELECT '{reason}' AS reject_reason,
           count(*) FILTER (outcome = '{reason}') AS row_count,
           count(DISTINCT ({PAYLOAD_COLUMNS})) FILTER (outcome = '{reason}') AS distinct_count,
           count(*) FILTER ({condition}) AS breaking_count
    FROM (SELECT *, coalesce(reject_reason, 'VALID') AS outcome FROM validated)"""
    for reason, condition in _REJECT_CONDITIONS.items()
)

DUPLICATE_AUDIT = f"""{HISTORY_CTES}
SELECT event_id, count(*) AS copies, count(DISTINCT ({PAYLOAD_COLUMNS})) AS versions,
       if(versions = 1, 'RESEND', 'CONFLICT') AS kind, {channel_list()} AS channels,
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM valid GROUP BY event_id HAVING copies > 1"""

ARRIVAL_LAG_PROFILE = """
WITH banded AS (
    SELECT _source, epoch_us(_ingested_at) - epoch_us(event_time) AS lag,
           CASE WHEN lag < 0 THEN 1 WHEN lag <= 10e6 THEN 2 WHEN lag <= 3600e6 THEN 3
                WHEN lag <= 86400e6 THEN 4 ELSE 5 END AS band
    FROM inventory_events_raw WHERE event_time IS NOT NULL
)
SELECT _source, ['EARLY', 'WINDOW', 'HOUR', 'DAY', 'LATER'][band] AS lag_band,
       count(*) AS row_count,
       sum(count(*)) OVER (PARTITION BY _source ORDER BY band)
           / sum(count(*)) OVER (PARTITION BY _source) AS cumulative_share
FROM banded GROUP BY _source, band"""

SILENT_FEEDS = f"""{HISTORY_CTES},
gaps AS (
    SELECT store_id, channel, _ingested_at AS gap_start,
           lead(_ingested_at) OVER (PARTITION BY store_id, channel ORDER BY _ingested_at) AS gap_end
    FROM valid
    QUALIFY epoch_us(gap_end) - epoch_us(gap_start) > 7200e6
)
SELECT g.*, count(v.event_id) AS held_rows
FROM gaps g LEFT JOIN valid v
  ON v.store_id = g.store_id AND v.channel = g.channel
 AND v.event_time > gap_start AND v.event_time < gap_end
GROUP BY ALL"""

FEED_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
           coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
           count(value) AS distinct_count,
           coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
    FROM (SELECT {name} AS value, count(*) AS n FROM inventory_events_raw GROUP BY ALL)"""
    for name in EVENT_COLUMNS.split(", ")
)
