"""Check queries against hand-computed results on small datasets, including edge cases."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from stocktide.policy import (
    CRITICAL,
    OK,
    OUT_OF_STOCK,
    OVERSELL_ATTEMPT,
    STOCK_COLLISION,
    WARNING,
)
from stocktide.queries import (
    dashboard,
    feed,
    history,
    ingestion,
    master_data,
    models,
    monitors,
    planning,
    stock,
)
from tests.awkward import HEADER
from tests.rows import (
    DAY,
    HOUR,
    timestamp_at,
    make_line_rows,
    make_baseline_row,
    make_restock,
    make_sale,
    write_inputs,
)

TABLES = {
    # In the north store, b has priority over a, c sells the last unit of tea, and d and e are rejected.
    "contest": {
        "baseline": [
            make_baseline_row(3),
            make_baseline_row(0, "jam"),
            make_baseline_row(10, "tea", "south"),
            make_baseline_row(1, "oil", "south"),
            make_baseline_row(6, "tea", "west"),
            make_baseline_row(1, "oil", "west"),
        ],
        "history": [
            make_sale("a", 1, 2, "WEB"),
            make_sale("b", 9, 2),
            make_sale("c", 10, 1, "APP"),
            make_sale("d", 5, product_id="jam"),
            make_sale("e", 25, 5),
            make_restock("f", 40, 2, product_id="jam"),
            make_sale("g", 50, 4, "APP", store_id="south"),
        ],
        "extract": [make_baseline_row(4), make_baseline_row(0, "jam")],
        "lines": make_line_rows(
            "prices",
            HEADER,
            "north;tea;2025-03-01;1",
            "north;tea;2025-03-03;2,5",
            "north;tea;2025-03-03;4",
            "north;jam;2025-03-04;9",
        ),
    },
    # The latest event is exactly 168 hours after b and 6 hours after d.
    "week": {
        "baseline": [
            make_baseline_row(10),
            make_baseline_row(10, "jam"),
            make_baseline_row(10, "oil"),
        ],
        "history": [
            make_sale("a", -10, 2),
            make_sale("b", 0),
            make_sale("c", 1, 3, product_id="jam"),
            make_sale("d", 7 * DAY - 6 * HOUR, 6, product_id="jam"),
            make_restock("e", DAY, 4),
            make_restock("f", 7 * DAY, 5, product_id="oil"),
        ],
    },
    "month": {
        "baseline": [make_baseline_row(2)],
        "history": [
            make_sale("a", 23 * DAY, 2),
            make_sale("b", 26 * DAY),
            make_restock("c", 27 * DAY, 1),
        ],
    },
    # Jam has only six days of sales history, and oil is one sale below the spike threshold.
    "rush": {
        "baseline": [
            make_baseline_row(0),
            make_baseline_row(0, "jam"),
            make_baseline_row(0, "oil"),
        ],
        "history": [
            make_sale(
                f"{product} {sale_index}",
                7 * DAY if sale_index else first_day * DAY,
                product_id=product,
            )
            for product, first_day, sale_count in [
                ("tea", 0, 10),
                ("jam", 1, 10),
                ("oil", 0, 9),
            ]
            for sale_index in range(1 + sale_count)
        ],
    },
    "lots": {
        "baseline": [make_baseline_row(2), make_baseline_row(-3, "jam")],
        "history": [
            make_restock("a", HOUR, 4),
            make_sale("b", 2 * HOUR, 3),
            make_sale("c", 5 * HOUR, 2),
            make_restock("d", 0, 2, product_id="jam"),
            make_restock("e", HOUR, 5, product_id="jam"),
            make_sale("f", 3 * HOUR, product_id="jam"),
            make_sale("g", 4 * HOUR, 9, product_id="jam"),
        ],
    },
    # c is exactly ten seconds after a and b; d is ten seconds and one microsecond after c.
    "seconds": {
        "baseline": [make_baseline_row(9)],
        "history": [
            make_sale("a", 4, 2, "WEB"),
            make_sale("b", 4),
            make_sale("c", 14, 3, "APP"),
            make_sale("d", 24.000001),
        ],
        "live": [
            make_sale("a", 4, 9, "WEB"),
            make_sale("b", 4),
            make_restock("e", 19, 5),
            make_sale("f", 30),
        ],
    },
    "late": {
        "baseline": [make_baseline_row(5)],
        "history": [
            make_sale("a", 100, 4, arrived=7 * DAY - 1),
            make_sale("b", 0, 2, arrived=7 * DAY),
        ],
    },
    # POS ingestion gaps are exactly two hours, then two hours and one second. The last two rows are invalid.
    "feed": {
        "baseline": [make_baseline_row(9)],
        "history": [
            make_sale("a", 0, arrived=10),
            make_sale("a", 0, arrived=2 * HOUR + 10),
            make_sale("b", 3 * HOUR, arrived=4 * HOUR + 11),
            make_sale("b", 3 * HOUR, 1, "WEB", arrived=4 * HOUR),
            make_sale(None, 5, 0, arrived=4, _source=None),
            make_sale("c", 1, product_id="fig"),
        ],
    },
    # Data ends on day 20, so the 7-day label window starts on day 14 and the 3-day window on day 18.
    "labels": {
        "baseline": [
            make_baseline_row(100),
            make_baseline_row(0, "jam"),
            make_baseline_row(0, "oil"),
        ],
        "history": [
            make_sale("a", 13 * DAY - 1),
            make_sale("b", 14 * DAY - 1, 2),
            make_sale("c", 14 * DAY, 3),
            make_sale("d", 20 * DAY, 4),
            make_sale("e", 18 * DAY, product_id="jam"),
            make_sale("f", 18 * DAY - 1, product_id="oil"),
        ],
    },
}

EXAMPLES = {}


def register_example(dataset_name, query, columns, *expected_rows, where="true"):
    EXAMPLES[query.__name__] = (
        dataset_name,
        query,
        columns.split(),
        where,
        list(expected_rows),
    )


def march_date(day):
    return date(2025, 3, day)


register_example("contest", dashboard.dashboard_kpis, "*", (16, 1, 2, 1, 8))
register_example(
    "contest",
    dashboard.channel_sales_report,
    "*",
    ("APP", 5, 0, 1),
    ("POS", 2, 6, 2),
    ("WEB", 0, 2, 3),
)
register_example(
    "contest",
    dashboard.store_stock_report,
    "*",
    ("Store south", 7, 1),
    ("Store west", 7, 1),
    ("Store north", 2, 3),
)
register_example(
    "contest",
    dashboard.alerts_report,
    "store_id product_id current_stock hours_to_stockout alert_level report_rank",
    ("north", "tea", 0, Decimal("0.0"), OUT_OF_STOCK, 1),
    ("south", "oil", 1, None, CRITICAL, 2),
    ("west", "oil", 1, None, CRITICAL, 2),
    ("south", "tea", 6, Decimal("36.0"), WARNING, 4),
)
register_example(
    "contest",
    dashboard.collision_report,
    "*",
    (timestamp_at(20), "north", "tea", OVERSELL_ATTEMPT, "POS", 5, 0, "", "POS", 1),
    (timestamp_at(0), "north", "jam", OVERSELL_ATTEMPT, "POS", 1, 0, "", "POS", 2),
    (
        timestamp_at(0),
        "north",
        "tea",
        STOCK_COLLISION,
        "POS,WEB",
        4,
        3,
        "POS",
        "WEB",
        2,
    ),
)
register_example(
    "contest",
    dashboard.product_decision_trail,
    "event_id stock_after time_no decision_no",
    ("a", 1, 1, 2),
    ("b", 1, 2, 1),
    ("c", 0, 3, 3),
    ("e", 0, 4, 4),
    ("g", 6, 1, 1),
)
register_example(
    "contest",
    history.fill_rate_rollup,
    "*",
    ("north", "POS", 3, 1, 8, 2, 1 / 3, 0.25),
    ("north", "APP", 1, 1, 1, 1, 1.0, 1.0),
    ("north", "WEB", 1, 0, 2, 0, 0.0, 0.0),
    ("south", "APP", 1, 1, 4, 4, 1.0, 1.0),
    ("north", None, 5, 2, 11, 3, 0.4, 3 / 11),
    ("south", None, 1, 1, 4, 4, 1.0, 1.0),
    (None, "POS", 3, 1, 8, 2, 1 / 3, 0.25),
    (None, "APP", 2, 2, 5, 5, 1.0, 1.0),
    (None, "WEB", 1, 0, 2, 0, 0.0, 0.0),
    (None, None, 6, 3, 15, 7, 0.5, 7 / 15),
)
register_example(
    "contest",
    history.top_rejected_products,
    "*",
    ("north", 1, "tea", "Product tea", 2, 7, 2 / 3),
    ("north", 2, "jam", "Product jam", 1, 1, 1 / 3),
)
register_example(
    "contest",
    history.restock_wait,
    "event_id restock_event_id wait_seconds would_fit",
    ("a", None, None, None),
    ("d", "f", 40, True),
    ("e", None, None, None),
)
register_example(
    "contest",
    history.stockout_episodes,
    "*",
    ("north", "tea", 1, timestamp_at(10), None, 1, 5),
    ("north", "jam", 1, None, timestamp_at(40), 1, 1),
)
register_example(
    "contest",
    history.lost_sales_value,
    "*",
    ("north", "tea", 7, 0, 17.5),
    ("north", "jam", 1, 1, 0.0),
)
register_example(
    "contest",
    planning.priority_policy_comparison,
    "*",
    ("north", "POS", 2, 0, 1, 0),
    ("north", "APP", 1, 1, 0, 0),
    ("north", "WEB", 0, 2, 0, 1),
    ("south", "APP", 4, 4, 0, 0),
)
register_example(
    "contest",
    planning.window_length_comparison,
    "*",
    (1, "north", 3, 8, 0, 3),
    (10, "north", 3, 8, 1, 2),
    (60, "north", 4, 7, 1, 0),
    *((seconds, "south", 4, 0, 0, 0) for seconds in (1, 10, 60)),
)
register_example(
    "contest",
    planning.opening_stock_correction,
    "*",
    ("north", "tea", 3, 4, 0, 0, 1, 1),
)
register_example(
    "contest",
    planning.required_opening_stock,
    "*",
    ("north", "tea", 3, 10, "e", 7),
    ("north", "jam", 0, 1, "d", 1),
    ("south", "tea", 10, 4, "g", 0),
    ("south", "oil", 1, 0, None, 0),
    where="store_id <> 'west'",
)
register_example(
    "week",
    stock.sales_velocity,
    "*",
    ("north", "jam", 24, 6, Decimal("0.250000")),
    ("north", "jam", 168, 9, Decimal("0.053571")),
)
register_example(
    "week",
    history.dead_stock,
    "*",
    ("north", "tea", 11, timestamp_at(0), 4),
    ("north", "oil", 15, None, 5),
)
register_example(
    "week",
    history.period_close,
    "*",
    ("north", "tea", timestamp_at(0), 8, 1, 2),
    ("north", "jam", timestamp_at(0), 10, 0, 2),
    ("north", "oil", timestamp_at(0), 10, 0, 1),
)
register_example(
    "week",
    history.daily_stock_snapshot,
    "product_id stock_date opening_stock units_restocked units_sold closing_stock",
    ("tea", march_date(2), 10, 0, 2, 8),
    ("tea", march_date(3), 8, 0, 1, 7),
    ("tea", march_date(4), 7, 4, 0, 11),
    ("jam", march_date(3), 10, 0, 3, 7),
    ("jam", march_date(9), 7, 0, 6, 1),
    ("oil", march_date(10), 10, 5, 0, 15),
    where="opening_stock <> closing_stock",
)
register_example(
    "month",
    history.alert_backtest,
    "*",
    ("north", OK, 23, 0, 0, 0.0),
    ("north", OUT_OF_STOCK, 2, 0, 2, 1.0),
)
register_example(
    "rush", history.demand_spikes, "*", ("north", "tea", march_date(10), 10, 1, 70.0)
)
register_example(
    "lots",
    history.stock_ageing,
    "*",
    ("north", "tea", 0, None, 2, 2, 0, None, None),
    ("north", "tea", 1, timestamp_at(HOUR), 4, 3, 1, 3.0, 4.0),
    ("north", "jam", 1, timestamp_at(0), 2, 0, 0, None, None),
    ("north", "jam", 2, timestamp_at(HOUR), 5, 1, 3, 2.0, 4.0),
)
register_example(
    "seconds",
    monitors.stream_window_demand,
    "*",
    ("north", "tea", timestamp_at(0), 2, 3, "POS,WEB"),
)
register_example(
    "seconds",
    monitors.stream_sale_bursts,
    "*",
    ("north", "tea", timestamp_at(4), timestamp_at(14), 3, 6, 3),
)
register_example(
    "seconds",
    monitors.stream_channel_rivals,
    "*",
    ("a", "north", "tea", "WEB", 1, 3, 1),
)
register_example(
    "seconds", monitors.stream_late_events, "*", ("e", "north", "tea", "RESTOCK", 2, 10)
)
register_example(
    "seconds",
    monitors.stream_sliding_velocity,
    "*",
    *(
        ("north", "tea", timestamp_at(-hours * HOUR), 4, 7, 7 / 24)
        for hours in (0, 6, 12, 18)
    ),
)
register_example(
    "seconds",
    ingestion.merge_new_events,
    "event_id merge_action differs quantity",
    ("a", "SKIP", True, 2),
    ("b", "SKIP", False, 1),
    ("e", "INSERT", None, 5),
    ("f", "INSERT", None, 1),
)
register_example(
    "late",
    monitors.stream_stock_levels,
    "*",
    ("north", "tea", march_date(3), 1, 1, 4, 0),
    ("north", "tea", march_date(10), 1, 3, 2, 4),
)
register_example(
    "feed",
    feed.reject_reason_counts,
    "*",
    ("VALID", 4, 3, 0),
    ("NULL_EVENT_ID", 1, 1, 1),
    ("INVALID_QUANTITY", 0, 0, 1),
    ("UNKNOWN_PRODUCT_STORE", 1, 1, 1),
    *(
        (rule, 0, 0, 0)
        for rule in ("INVALID_CHANNEL", "INVALID_EVENT_TYPE", "NULL_EVENT_TIME")
    ),
)
register_example(
    "feed",
    feed.duplicate_audit,
    "*",
    ("a", 2, 1, "RESEND", "POS", timestamp_at(10), timestamp_at(2 * HOUR + 10)),
    (
        "b",
        2,
        2,
        "CONFLICT",
        "POS,WEB",
        timestamp_at(4 * HOUR),
        timestamp_at(4 * HOUR + 11),
    ),
)
register_example(
    "feed",
    feed.arrival_lag_profile,
    "*",
    ("till", "WINDOW", 2, 0.4),
    ("till", "HOUR", 1, 0.6),
    ("till", "DAY", 2, 1.0),
    (None, "EARLY", 1, 1.0),
)
register_example(
    "feed",
    feed.silent_feeds,
    "*",
    ("north", "POS", timestamp_at(2 * HOUR + 10), timestamp_at(4 * HOUR + 11), 1),
)
register_example(
    "feed",
    feed.feed_column_profile,
    "*",
    ("event_id", 6, 1, 3, 2),
    ("event_time", 6, 0, 4, 2),
    ("_ingested_at", 6, 0, 6, 1),
    ("_source", 6, 1, 1, 5),
    *((column, 6, 0, 2, 5) for column in ("product_id", "channel", "quantity")),
    *((column, 6, 0, 1, 6) for column in ("store_id", "event_type")),
)
register_example(
    "feed",
    master_data.unknown_pairs,
    "*",
    ("north", "fig", 1, timestamp_at(1), timestamp_at(1), True, False),
)
register_example(
    "feed",
    monitors.stream_source_health,
    "*",
    (timestamp_at(0), "till", 2, 1, 1, 0),
    (timestamp_at(0), None, 1, 1, 0, 0),
    (timestamp_at(2 * HOUR), "till", 1, 0, 0, 1),
    (timestamp_at(4 * HOUR), "till", 2, 0, 0, 2),
)
register_example(
    "labels",
    models.demand_forecast,
    "product_id actual_units naive_units",
    ("tea", 7, 14),
    ("jam", 0, 0),
    ("oil", 0, 0),
)
register_example(
    "labels",
    models.stockout_risk_model,
    "product_id refused",
    ("tea", False),
    ("jam", True),
    ("oil", False),
)


@pytest.fixture(scope="module")
def started(request, spark, tmp_path_factory):
    """Yield a future per selected example, keyed by name. Small Spark jobs run well concurrently."""
    input_dirs = {
        key: write_inputs(tmp_path_factory.mktemp(key), **TABLES[key]) for key in TABLES
    }

    def run_example(dataset_name, query, columns, where, _):
        result = (
            query(spark, input_dirs[dataset_name])
            .filter(where)
            .select(columns)
            .toArrow()
        )
        return result.to_pylist()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    example_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_example, *EXAMPLES[name]) for name in example_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(started, name):
    rows = started[name].result()
    expected = EXAMPLES[name][-1]
    assert len(rows) == len(expected) and {tuple(row.values()) for row in rows} == set(
        expected
    )
    ranks = [row.get("report_rank", 0) for row in rows]
    assert ranks == sorted(ranks)
