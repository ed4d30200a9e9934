"""Test that reorders are the minimum to reach level OK and transfers match a greedy allocation."""

import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stocktide.plans.gold import alert_level
from stocktide.plans.replenishment import suggest_reorders, suggest_transfers
from stocktide.policy import ALERT_LEVELS, DEFAULT_POLICY, OK
from stocktide.schemas import INT, LONG, PAIR_KEYS, TEXT, build_schema
from tests.rows import to_row_multiset, create_df

OUTLOOK_SCHEMA = build_schema(
    store_id=TEXT,
    product_id=TEXT,
    current_stock=LONG,
    min_stock=INT,
    rate=DecimalType(27, 6),
)


def alert_level_for_stock(stock):
    return alert_level(stock, F.col("rate"), DEFAULT_POLICY)


@pytest.fixture(scope="module")
def outlook(spark):
    """Build three products: one in surplus across 200 stores, one short, and one with no donors."""
    rng = random.Random(5)
    rows = [
        {
            "store_id": f"s{i}",
            "product_id": product,
            "current_stock": rng.randint(-2, max_stock),
            "min_stock": rng.choice([None, -1, 3]),
            "rate": Decimal(rng.choice(["0", "0.041667", "0.083333", "0.125"])),
        }
        for product, store_count, max_stock in (
            ("tea", 200, 18),
            ("jam", 30, 8),
            ("oil", 3, 0),
        )
        for i in range(store_count)
    ]
    return create_df(spark, OUTLOOK_SCHEMA, rows).withColumn(
        "alert_level", alert_level_for_stock(F.col("current_stock"))
    )


def test_reorder_quantity_is_minimum_to_reach_level_ok(outlook):
    orders_df = suggest_reorders(outlook).join(
        outlook.select(*PAIR_KEYS, "min_stock", "rate"), PAIR_KEYS
    )
    replenished_stock = F.col("current_stock") + F.col("order_units")
    is_ok_df = orders_df.select(
        alert_level_for_stock(replenished_stock) == OK,
        alert_level_for_stock(replenished_stock - 1) == OK,
    )
    assert set(to_row_multiset(is_ok_df)) == {(True, False)}


def test_transfers_match_unit_by_unit_allocation(outlook, small_slices):
    def get_surplus(row):
        return row.current_stock - max(0, row.min_stock or 0, int(72 * row.rate)) - 1

    def priority_key(row):
        return ALERT_LEVELS.index(row.alert_level), -abs(get_surplus(row)), row.store_id

    rows = sorted(outlook.collect(), key=priority_key)
    expected = Counter()
    for product in ("tea", "jam", "oil"):
        product_rows = [row for row in rows if row.product_id == product]
        supply = [row.store_id for row in product_rows for _ in range(get_surplus(row))]
        demand = [
            row.store_id for row in product_rows for _ in range(-get_surplus(row))
        ]
        expected.update((product, *route) for route in zip(supply, demand))
    assert to_row_multiset(suggest_transfers(outlook)) == Counter(
        (*route, units) for route, units in expected.items()
    )
