"""Small input tables for the tests. All rows here, the damaged text too, are made up for the tests."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from retailspark.sources.schemas import MONEY_TYPE, SCHEMAS, TIMESTAMP_TYPE

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    MONEY_TYPE: pa.decimal128(18, 2),
    TIMESTAMP_TYPE: pa.timestamp("us"),
}

# Made up for the tests: text that trips up CSV writers and readers.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  padded  ",
    'say "cheese"',
    '"',
    '""',
    "comma, inside",
    "back\\slash\\",
    '\\"',
    "line\nbreak",
    "windows\r\nbreak",
    "lone\rreturn",
    "ends in a break\n",
    "ends in a return\r",
    "#not a comment",
    "tab\tinside",
    "null",
    "Crème brûlée 🍮",
    "\ufeffmarked",
    "long " * 3000,
]

STATUSES = ["On Time"] * 5 + [
    "Slightly Delayed",
    "Significantly Delayed",
    "slightly delayed",
    "Cancelled",
    None,
]
HOT_ORDER_ID = 7
HOT_PRODUCT_ID = 3


def make_arrow_table(name, rows):
    """Rows, given as dicts that may leave columns out, in the declared schema of a table."""
    schema = pa.schema(
        [(column, ARROW_TYPES[declared]) for column, declared in SCHEMAS[name].items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(folder, **tables):
    """Write every input table into ``folder``; those that are not given are empty."""
    for name in SCHEMAS:
        append_table_file(folder, name, tables.get(name, []))
    return str(folder)


def append_table_file(folder, name, rows):
    """Let one more file of a table arrive."""
    table = Path(folder) / f"{name}.parquet"
    table.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table / f"part-{len(list(table.iterdir())):03}.parquet",
    )


def make_csv_line_rows(files):
    """The rows of ``csv_lines`` for files given as lists of lines."""
    return [
        {"file_name": name, "line_no": number, "line_text": text}
        for name, lines in files.items()
        for number, text in enumerate(lines, start=1)
        if text is not None
    ]


def make_edge_case_tables(seed=1):
    """A little shop with nulls, repeats, returns, ties, dangling ids, a hot order and a hot product."""
    rng = random.Random(seed)
    orders = [_make_order(rng, order_id) for order_id in range(1, 701)]
    orders[0]["order_date"] = datetime(2023, 12, 1, 0, 0)
    orders[1]["order_date"] = datetime(2025, 4, 30, 0, 0, 1)
    orders[2] |= {
        "order_date": datetime(2024, 3, 10, 1, 50),
        "promised_delivery_time": datetime(2024, 3, 10, 3, 5),
    }
    orders[3] |= {"order_date": datetime(2024, 3, 10, 2, 30), "store_id": 90}
    orders[HOT_ORDER_ID - 1]["order_date"] = datetime(2024, 8, 8, 8, 8)
    for index, length in enumerate([6, 7, 15, 16, 29, 30, 40]):
        for order, day in zip(orders[20 + 2 * index :], (0, length - 1)):
            order |= {
                "store_id": 100 + length,
                "order_date": datetime(2024, 5, 1, 9) + timedelta(day),
            }
    items = [_make_order_item(rng, rng.randint(1, 720)) for _ in range(1800)] + [
        _make_order_item(rng, HOT_ORDER_ID) for _ in range(900)
    ]
    items += [
        {"order_id": 1, "product_id": 36, "quantity": -2, "unit_price": Decimal("5.00")}
    ]
    items += [
        {"order_id": n, "product_id": 37, "quantity": q, "unit_price": Decimal(3)}
        for n, q in [(1, 4), (2, -4)]
    ]
    trips = [_make_delivery(rng, order_id) for order_id in range(30, 730)]
    updates = [
        {"update_id": number, **_make_order(rng, rng.randint(660, 715))}
        for number in range(1, 90)
    ]
    cases = _make_prediction_cases(rng)
    tables = {
        "products": [_make_product(rng, product_id) for product_id in range(1, 43)],
        "customer_profiles": [
            _make_customer(rng, customer_id) for customer_id in range(1, 40)
        ],
        "shop_orders": orders + orders[::9] + [orders[HOT_ORDER_ID - 1]] * 350,
        "order_items": items + items[::11],
        "deliveries": trips + trips[::7],
        "inventory": [_make_stock_receipt(rng) for _ in range(260)] * 2,
        "order_updates": updates + updates[::4],
        "scored_cases": cases + cases[::5],
        "csv_lines": make_csv_line_rows(MALFORMED_EXPORTS),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _maybe_null(rng, value):
    return None if rng.random() < 0.08 else value


def _random_amount(rng, lowest, highest):
    return _maybe_null(rng, Decimal(rng.randint(lowest * 100, highest * 100)) / 100)


def _make_product(rng, product_id):
    return {
        "product_id": product_id,
        "product_name": EDGE_CASE_TEXTS[product_id % len(EDGE_CASE_TEXTS)],
        "category": rng.choice(
            [
                "Dairy",
                "dairy",
                " Dairy",
                "Baker's \\ best",
                "Épicerie",
                "Unknown",
                "",
                None,
            ]
        ),
        "brand": rng.choice(EDGE_CASE_TEXTS[:-1]),
        "price": _random_amount(rng, -2, 40),
        "mrp": rng.choice(
            [Decimal(0), _random_amount(rng, -5, 60), _random_amount(rng, 20, 60)]
        ),
        "margin_percentage": rng.choice([None, -4.5, 0.0, 20.0, 20.0, 35.5]),
        "shelf_life_days": rng.choice([None, 3, 3, 90, 365]),
        "min_stock_level": rng.choice([None, 10, 150]),
        "max_stock_level": rng.choice([None, 60, 400]),
    }


def _make_customer(rng, customer_id):
    return {
        "customer_id": customer_id,
        "customer_segment": rng.choice(["New", "Regular", "Regulr", None]),
        "total_orders": _maybe_null(rng, rng.randint(0, 50)),
        "avg_order_value": _random_amount(rng, 0, 300),
    }


def _make_order(rng, order_id):
    placed = datetime(2023, 12, 2) + timedelta(
        microseconds=rng.randrange(510 * 86_400_000_000)
    )
    return {
        "order_id": order_id,
        "customer_id": rng.choice([None, rng.randint(1, 45), rng.randint(1, 45)]),
        "order_date": _maybe_null(rng, placed),
        "promised_delivery_time": _maybe_null(
            rng, placed + timedelta(seconds=rng.randint(-120, 2400))
        ),
        "actual_delivery_time": _maybe_null(
            rng, placed + timedelta(minutes=rng.randint(5, 60))
        ),
        "delivery_status": rng.choice(STATUSES),
        "order_total": _random_amount(rng, 0, 900),
        "order_total_clean": _random_amount(rng, -150, 400),
        "payment_method": rng.choice(["cash", "card", "Card ", None]),
        "store_id": rng.choice([None, -1, 0, 1, 1, 1]),
        "delivery_partner_id": _maybe_null(rng, rng.randint(1, 9)),
    }


def _make_order_item(rng, order_id):
    return {
        "order_id": order_id,
        "product_id": _maybe_null(
            rng, rng.choice([HOT_PRODUCT_ID, rng.randint(-2, 35), rng.randint(1, 15)])
        ),
        "quantity": _maybe_null(rng, rng.randint(-1, 5)),
        "unit_price": rng.choice(
            [None, Decimal(0), Decimal("2.50"), Decimal("2.50"), Decimal("19.99")]
        ),
    }


def _make_delivery(rng, order_id):
    return {
        "order_id": order_id,
        "distance_km": _maybe_null(rng, rng.randint(0, 60) / 10),
        "delivery_time_minutes": _maybe_null(rng, rng.uniform(-10, 30)),
        "reasons_if_delayed": rng.choice(EDGE_CASE_TEXTS[:-1]),
    }


def _make_stock_receipt(rng):
    return {
        "product_id": rng.randint(4, 46),
        "stock_received": _maybe_null(rng, rng.randint(-15, 30)),
        "damaged_stock": _maybe_null(rng, rng.choice([0, 0, 0, -1, 2, 12])),
    }


def _make_prediction_cases(rng):
    scores = {
        "rounded": lambda: rng.randint(0, 100) / 100,
        "Rounded": lambda: rng.choice([0.1, 0.35, 0.5, 0.54, 0.57, 0.58, 0.9]),
        "crowded": lambda: 0.5 + rng.uniform(-1e-9, 1e-9),
        "constant": lambda: 0.29,
    }
    cases = [
        {
            "case_id": case_id,
            "model": model,
            "fold_id": fold_id,
            "category": rng.choice(["Dairy", "dairy", "", None]),
            "actual": _maybe_null(rng, rng.random() < 0.3),
            "probability": _maybe_null(rng, score()),
            "case_revenue": rng.choice(
                [None, Decimal(0), Decimal(-3), _random_amount(rng, 0, 99)]
            ),
        }
        for model, score in scores.items()
        for fold_id in (-1, 2, 3, 7, 8)
        for case_id in range(40)
    ]
    return cases + [
        {
            "case_id": 1,
            "model": "only negatives",
            "fold_id": 8,
            "actual": False,
            "probability": 0.7,
        },
        {
            "case_id": 1,
            "model": "only positives",
            "fold_id": 2,
            "actual": True,
            "probability": 0.0,
        },
        {"case_id": 1, "model": "never evaluated", "fold_id": 9, "probability": 0.7},
    ]


ORDER_HEADER = ",".join(SCHEMAS["shop_orders"])
PRODUCT_HEADER = ",".join(SCHEMAS["products"])

# Made up for the tests: exports that are deliberately corrupted in every way the loader knows.
MALFORMED_EXPORTS = {
    "orders/a.csv": [
        "\ufeff" + ORDER_HEADER,
        "1,10,2024-01-01 00:00:00,2024-01-01 00:20:00,,On Time,10.005,-10.005,cash,3,4",
        ' 2 ,x,2024-02-30 10:00:00,2024-3-01 10:00:00,2024-03-01T10:00:00," late, very ","1,204.50",1e3,,-3,+4',
        "3,,2024-03-10 02:30:00,2024-03-10 24:00:00,2024-03-10 23:59:60",
        "4,,2024-04-30 23:59:59,0000-01-01 00:00:00,2024-04-30 23:59:59.5,,.5,5.",
        "",
        ORDER_HEADER,
        "5,,,,,,,,,,,",
        '6,,,,,"cut off',
        "1234567890123456789,1",
        "٧,1",
    ],
    "orders/b.csv": [ORDER_HEADER, "3,,2024-01-15 08:00:00", "3,,2024-02-15 08:00:00"],
    "orders/twice.csv": [ORDER_HEADER + ",order_id", "8"],
    "orders/upper_case.csv": [ORDER_HEADER.upper(), "9"],
    "orders/no_header.csv": [None, "10"],
    "orders/broken_header.csv": ['"' + ORDER_HEADER, "11"],
    "order_items/a.csv": [
        ' unit_price ,"product_id",note,order_id,quantity,note',
        "2.50,1,,1,2.9",
        "2.50,1,,1,2.9",
        'free,2,"a ""quoted"" note",3,-1.9',
        '"1.999999999999999999999999999999999999999999",2,,3,+3',
        "1234567890,,,4,1234567890",
        '1,1,stray"quote,1,1',
        '1,1,"closed"early,1,1',
        "1,1,\t,\t1,1",
        "7,99,,4,1",
    ],
    "order_items/short.csv": ["order_id,quantity", "1,1"],
    "products/a.csv": [
        PRODUCT_HEADER,
        '1,"Pâté, 8"" tray",  Deli ,"",4.445,NaN,-4.5,7.9,-0.5,n/a',
        '2,"' + 'very ""long"", ' * 2000 + '"',
        "2,listed again",
        "0003,back\\slash",
        ",no id",
    ],
    "products": [PRODUCT_HEADER, "4"],
    "notes/readme.csv": ["anything"],
}
