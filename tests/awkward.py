"""A small retail dataset made up mostly of edge cases. All data is synthetic,
including the deliberately corrupted values and lines.

The data is skewed: a third of the events belong to one store-product pair, many of them in a single
window. Timestamps tie and fall on window, day and week boundaries, stock is low or negative, and
event IDs are duplicated within and across batches.
"""

import random

from tests.rows import (
    DAY,
    HOUR,
    START,
    timestamp_at,
    make_line_rows,
    make_baseline_row,
    make_sale,
    write_inputs,
)

# The last two sort differently by UTF-8 bytes than by UTF-16 code units.
STORES = ["north", "North", "", "～", "\U0001f6d2"]
PRODUCTS = ["tea", "tea ", "jam", "a|b", "oil", "rye", "fig"]

INVALID_VALUES = {
    "event_id": [None],
    "channel": [None, "", "pos", "WEB ", "ＰＯＳ"],
    "event_type": [None, "sale", "RETURN"],
    "quantity": [None, 0, -4, -(2**31)],
    "event_time": [None],
    "store_id": [None, "nowhere"],
    "product_id": [None, "nothing"],
}

HEADER = "store_id;product_id;observed_on;market_price;demand_index;outlets;note"
EDGE_CASE_LINES = [
    "",
    ";",
    " ",
    'north;"tea";"2025-03-01";"2,5";"NA";"";"a;b ""c"""',
    "north;tea;2025-02-30;1.5;1,;1234567890123456789;x",
    "north;tea;2025-3-1;-0,5;١٢;-7;NA",
    "north;tea;0000-01-01;3;3;3",
    "north;tea;2025-03-04\n;4\n;4;4\n;two\nlines",
    "north;tea;2025-03-05;1;1;1;note;extra",
    "north;tea;2025-03-05;1;1;1;note;",
    'north;tea;2025-03-05;1;1;1;12" wide',
    'north;"tea"x;2025-03-05',
    'north;tea;;;;;"' + 'long ""quoted"" note; ' * 2_000 + '"',
]


def write_edge_case_inputs(output_dir, seed=7, num_events=1_500):
    rng = random.Random(seed)
    pairs = [(store, product) for store in STORES for product in PRODUCTS]

    def generate_baseline_row(store, product):
        return make_baseline_row(
            rng.choice([-3, 0, 2, 9, 40, 400, 2**31 - 1]),
            product,
            store,
            rng.choice([None, -1, 0, 5]),
            store_name=rng.choice([None, "Quay", "quay", "Mall"]),
            updated_at=timestamp_at(rng.randrange(2)),
        )

    def generate_event(index, days):
        store, product = pairs[0] if rng.random() < 0.33 else rng.choice(pairs)
        offset_seconds = rng.choice(days) * DAY + rng.choice([0, 0, 2, 13, 18]) * HOUR
        if rng.random() < 0.02:
            offset_seconds = -START.timestamp()
        offset_seconds += rng.choice(
            [-0.000001, 0, 0, 1, 1, 5, 9.999999, 10, 10.000001, 11, 20, 31]
        )
        if (store, product) == pairs[0] and rng.random() < 0.4:
            offset_seconds = 9 * DAY + rng.randrange(4)
        is_restock = rng.random() < 0.12
        row = make_sale(
            rng.choice(
                [f"e{index}"] * 9 + [f"e{rng.randrange(num_events)}", *STORES[2:4]]
            ),
            offset_seconds,
            rng.choice(
                ([9, 20] * 20 if is_restock else [1, 1, 2, 3, 7] * 9) + [2**31 - 1]
            ),
            rng.choice(["POS", "APP", "WEB"]),
            arrived=max(0, offset_seconds)
            + rng.choice([-1, 0, 10, 10.000001, HOUR, 2 * HOUR, DAY]),
            store_id=store,
            product_id=product,
            event_type="RESTOCK" if is_restock else "SALE",
            _source=rng.choice([None, "", "till", "Till"]),
        )
        for column, values in INVALID_VALUES.items():
            if rng.random() < 0.02:
                row[column] = rng.choice(values)
        return row

    baseline = [generate_baseline_row(*key) for key in pairs[:-3]] + [
        make_baseline_row(5, "idle"),
        make_baseline_row(0, "idle", "shut"),
    ]
    baseline[0]["initial_stock"] = 12
    history = [
        generate_event(index, [0, 1, 7, 8, 9, 12, 13]) for index in range(num_events)
    ]
    history += rng.choices(history, k=num_events // 10)
    live = [
        generate_event(num_events + index, [1, 9, 13, 14])
        for index in range(num_events // 5)
    ]
    live += [
        row | {"_ingested_at": timestamp_at(15 * DAY)}
        for row in rng.choices(history, k=num_events // 10)
    ]
    extract = baseline[:8] + [
        generate_baseline_row(*key) for key in rng.choices(pairs, k=40) + pairs[-3:]
    ]
    extract += [
        generate_baseline_row(*rng.choice(pairs)) | {column: None}
        for column in baseline[0]
    ]
    price_lines = [
        f"{store};{product};2025-03-{rng.randint(2, 14):02};{rng.randint(-1, 4)},25;1;2;"
        for store, product in rng.choices(pairs, k=90)
    ]
    lines = [
        *make_line_rows("quotes.csv", HEADER, *price_lines),
        *make_line_rows("odd.csv", HEADER, *EDGE_CASE_LINES),
        *make_line_rows("narrow.csv", 'NA;"a;""b";', "1;2,5", "3;4;;5", "-6"),
        *make_line_rows("bare.csv", "only;a;header"),
        *make_line_rows("broken_header.csv", 'a;b"', "1;2"),
        *make_line_rows("empty_header.csv", "", "1;2"),
        *make_line_rows("headless.csv", "1;2", first=2),
    ]
    return write_inputs(
        output_dir,
        history=history,
        live=live,
        baseline=baseline,
        extract=extract,
        lines=lines,
    )
