"""Helpers for building small test tables and comparing results."""

from collections import Counter
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stocktide import schemas

# Monday 00:00 in the retail chain's time zone, aligned to a window boundary.
START = datetime(2025, 3, 3, 6, tzinfo=UTC)
HOUR = 3_600
DAY = 24 * HOUR

INPUT_TABLES = {
    "history": ("inventory_events_raw", schemas.EVENTS),
    "live": ("inventory_events_live", schemas.EVENTS),
    "baseline": ("inventory_baseline", schemas.BASELINE),
    "extract": ("baseline_feed", schemas.BASELINE),
    "lines": ("market_reference_lines", schemas.TEXT_LINES),
}


def timestamp_at(offset_seconds):
    return None if offset_seconds is None else START + timedelta(seconds=offset_seconds)


def make_sale(
    event_id, offset_seconds, quantity=1, channel="POS", *, arrived=None, **overrides
):
    """Build a sale event ``offset_seconds`` after START, ingested two seconds later by default."""
    return {
        "event_id": event_id,
        "product_id": "tea",
        "store_id": "north",
        "channel": channel,
        "event_type": "SALE",
        "quantity": quantity,
        "event_time": timestamp_at(offset_seconds),
        "_ingested_at": timestamp_at(
            (offset_seconds or 0) + 2 if arrived is None else arrived
        ),
        "_source": "till",
    } | overrides


def make_restock(event_id, offset_seconds, quantity, channel="POS", **overrides):
    return make_sale(
        event_id, offset_seconds, quantity, channel, event_type="RESTOCK", **overrides
    )


def make_baseline_row(
    initial_stock, product_id="tea", store_id="north", min_stock=1, **overrides
):
    return {
        "store_id": store_id,
        "store_name": f"Store {store_id}",
        "product_id": product_id,
        "product_name": f"Product {product_id}",
        "initial_stock": initial_stock,
        "min_stock": min_stock,
        "updated_at": START,
    } | overrides


def make_line_rows(file_name, *lines, first=1):
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, first)
    ]


def create_df(spark, schema, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    )


def events(spark, *rows):
    return create_df(spark, schemas.EVENTS, rows)


def baseline(spark, *rows):
    return create_df(spark, schemas.BASELINE, rows)


def write_inputs(data_dir, **tables):
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    for key, (name, schema) in INPUT_TABLES.items():
        table = pa.Table.from_pylist(tables.get(key, []), to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name, _ in INPUT_TABLES.values():
            conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(statement).to_arrow_table()


def to_row_multiset(table):
    """Return an Arrow table or DataFrame as a row multiset; floats keep ten significant digits."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return Counter(
        tuple(
            float(f"{value:.9e}") if isinstance(value, float) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    )


def index_by_key(df, key, *columns):
    """Map each row's unique ``key`` to its column value, or to a tuple for multiple columns."""
    rows = [
        tuple(row.values()) for row in df.select(key, *columns).toArrow().to_pylist()
    ]
    by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(by_key) == len(rows), f"{key} is not unique"
    return by_key
