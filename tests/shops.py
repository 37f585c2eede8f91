"""Builders for small shop test datasets. All rows and files are synthetic, and many are deliberately malformed."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

ORDER_HEADER = "order_id,order_date,user_id,product_id,qty,unit_price,order_status"
PRODUCT_HEADER = "product_id,product_name,category,price"
INVENTORY_HEADER = "product_id,warehouse_id,stock_on_hand,last_restock_date"


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a table name or a DDL string such as ``"a bigint, b string"``."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(fields)
        }
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(directory: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every source table to ``directory`` as Parquet. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def write_files(directory: Path, files: dict[str, list[str]]) -> str:
    """Write text files to ``directory``, creating it if needed."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def make_landing_tables(files: dict[str, list[str]]) -> dict[str, list[tuple]]:
    """Build the landing tables for ``files``, which arrive two at a time in the given order."""
    start = datetime(2025, 11, 1)
    lines = [(name, line) for name, content in files.items() for line in content[1:]]
    return {
        "landing_files": [
            (name, content[0] if content else None, start + timedelta(hours=i // 2))
            for i, (name, content) in enumerate(files.items())
        ],
        "landing_lines": [
            (3 * i + 1, name, line) for i, (name, line) in enumerate(lines)
        ],
    }


def make_order_history(*row_overrides: dict) -> list[tuple]:
    """Build ``order_history`` rows. Each dict overrides fields of a default completed order."""
    rows = []
    for line_no, overrides in enumerate(row_overrides, start=1):
        defaults = {
            "order_id": line_no,
            "order_date": datetime(2025, 1, 6),
            "user_id": 1,
            "order_status": "completed",
        }
        defaults |= {
            "product_id": 1,
            "qty": 1,
            "unit_price": 10.0,
            "file_day": date(2025, 1, 6),
            "line_no": line_no,
        }
        rows.append(tuple((defaults | overrides).values()))
    return rows


def make_edge_case_files(seed: int = 1) -> dict[str, list[str]]:
    """Generate landing files that cover edge cases in file names, headers and cell values."""
    choice = random.Random(seed).choice

    def make_weighted_pool(edge_values: list[str], common_values: list) -> list[str]:
        return edge_values + [str(value) for value in common_values] * (
            8 * len(edge_values) // len(common_values) + 1
        )

    int_edge_cases = [
        "",
        "NA",
        "2.0",
        "1e0",
        "003",
        " 4 ",
        '"5"',
        "+1",
        "1.5",
        "3d",
        '"1,200"',
        "9223372036854775808",
    ]
    prices = make_weighted_pool(
        ["", "nan", "1e1", ".5", "7.", "inf", "1e999", "0x10", "2f"],
        [1.005, 1.015, 0.1, 0.2, 0.3, 19.99],
    )
    valid_dates = [
        "2025-10-22 23:59:59",
        "2025-10-23",
        "2025-10-24 12:00:00",
        "2025-10-26 23:59:59",
        "2025-10-27",
    ]
    dates = make_weighted_pool(
        [
            "",
            "null",
            "2025-02-30",
            "2025-10-23T10:00:00",
            "2025-10-23 24:00:00",
            " 2025-10-23",
        ],
        valid_dates,
    )
    text_values = [
        "plain",
        " padded ",
        '"a, b"',
        '"13"" pan"',
        "größe 小型",
        "back\\slash",
        '""',
        "None",
        '"NA"',
        "#1",
    ]
    values_by_column = {
        "order_id": make_weighted_pool(
            [*int_edge_cases, "9007199254740993", "9007199254740993.0"], range(190, 240)
        ),
        "order_date": dates,
        "user_id": make_weighted_pool(int_edge_cases, range(1, 6)),
        "product_id": make_weighted_pool(int_edge_cases + [""] * 6, range(1, 16)),
        "qty": make_weighted_pool(int_edge_cases, [1, 2, 3, 0, -1]),
        "unit_price": prices,
        "order_status": ["completed"] * 5
        + ["COMPLETED", '"Completed"', " completed", "pending", "cancelled", ""],
        "category": ["Toys", "toys", "Toys ", '"Arts, Crafts"', "Émaux", ""],
        "price": prices,
        "warehouse_id": ["N", "S", "s", ""],
        "stock_on_hand": make_weighted_pool(
            int_edge_cases, [-1, 0, 10, 11, 50, 51, 99, 100, 101, 400]
        ),
        "last_restock_date": dates,
    }

    def generate_csv(header: str, n_rows: int = 30) -> list[str]:
        rows = [
            [
                choice(values_by_column.get(name.strip('"'), text_values))
                for name in header.split(",")
            ]
            for _ in range(n_rows)
        ]
        return [
            header,
            *[
                ",".join(
                    choice([row] * 16 + [[], row[:3], [*row, "surplus"], [header]])
                )
                for row in rows
            ],
        ]

    reordered_header = 'note,order_status,"qty",order_date,order_id,product_id,user_id,unit_price,order_total'
    return {
        "products.csv": generate_csv("price,product_id,category,product_name,note", 24),
        "inventory.csv": generate_csv(INVENTORY_HEADER),
        "orders_20251022.csv": generate_csv(ORDER_HEADER),
        "orders_20251023.csv": generate_csv(reordered_header, 60),
        "orders_20251024_resend.csv": generate_csv(ORDER_HEADER),
        "orders_20251024.csv": generate_csv(
            f"{ORDER_HEADER},qty,QTY,category,line_no,a.b`c,,it's ${{x}}"
        ),
        "orders_20251026.csv": generate_csv(
            "order_id,order_date,order_status,product_id,quantity"
        ),
        "orders_20251027.csv": generate_csv(ORDER_HEADER),
        "orders_20251027_resend2.csv": [ORDER_HEADER],
        "orders_20251028.csv": [ORDER_HEADER, "1,2025-10-28,1,77,1,5,completed"],
        "orders_20251029.csv": [ORDER_HEADER, "1,2025-10-29,1,1,1,5,cancelled"],
        "orders_20251031.csv": [],
        "orders_20251131.csv": generate_csv(ORDER_HEADER, 8),
        "orders_20251026_20251027.csv": generate_csv(reordered_header, 8),
        "orders by hand+é [1], o'clock.csv": generate_csv(ORDER_HEADER, 8),
        "Orders_20251025.csv": generate_csv(ORDER_HEADER, 4),
        "orders_20251025.csv.tmp": generate_csv(ORDER_HEADER, 4),
    }


def odd_shop(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all tables with low-cardinality columns so that ties, duplicate keys and boundary cases are common."""
    rng = random.Random(seed)

    def choice_or_null(*values):
        return None if rng.random() < 0.06 else rng.choice(values)

    # 02:30 on the second Sunday of March falls in the DST gap of the session time zone.
    days = [
        datetime(2024, 7, 31),
        datetime(2025, 3, 9),
        datetime(2025, 7, 24),
        datetime(2025, 10, 23),
    ]
    days += [
        datetime(2025, 8, 4) + timedelta(weeks=week, days=day)
        for week in range(12)
        for day in (0, 0, 2)
    ]
    times = [timedelta(minutes=minutes) for minutes in (0, 0, 0, 120, 150, 181, 1439)]
    statuses = ["completed"] * 8 + [
        "COMPLETED",
        " completed",
        "cancelled",
        "Cancelled",
        "pending",
        "PENDING",
    ]

    orders = []
    for _ in range(220):
        day, user_id = rng.choice(days), choice_or_null(
            1, 1, 1, 1, *range(2, 14), rng.randrange(14, 99)
        )
        order_date = choice_or_null(day + rng.choice(times))
        for _ in range(rng.choice([1, 1, 2, 3, 7])):
            file_day = day.date() + timedelta(rng.choice([0, 0, 0, -1, 3, 4, 8, 40]))
            order_id = choice_or_null(7, *[rng.randrange(200), 1000 + len(orders)] * 3)
            product_id = choice_or_null(1, 1, 1, 2, 2, 3, 3, rng.randrange(4, 19))
            qty = choice_or_null(1, 1, 2, 3, 0, -1, 150)
            price = choice_or_null(0.1, 0.1, 0.2, 0.3, 0.0, 1.005, 1.015)
            orders.append(
                (
                    order_id,
                    order_date,
                    user_id,
                    choice_or_null(*statuses),
                    product_id,
                    qty,
                    price,
                    file_day,
                    len(orders),
                )
            )
    orders += [
        (*row[:7], row[7] + timedelta(1), 5000 + i)
        for i, row in enumerate(orders[::25])
    ]
    orders += orders[::10] + orders[:1] * 20

    def make_inventory_row() -> tuple:
        stock = choice_or_null(-5, 0, 10, 10, 11, 50, 51, 99, 100, 101, 130, 400)
        restock_date = choice_or_null(rng.choice(days) + rng.choice(times))
        return (
            choice_or_null(1, 1, 2, *range(3, 16), 30),
            choice_or_null("N", "S", "s", "W"),
            stock,
            restock_date,
        )

    def make_purchase_terms_row() -> tuple:
        valid_from = choice_or_null(*[day.date() for day in days[1:12]])
        return (
            choice_or_null(*range(1, 12)),
            valid_from,
            choice_or_null(1, 2),
            choice_or_null(0.0, 0.1, 0.205),
            choice_or_null(-1, 0, 3, 30),
        )

    inventory_snapshots = [
        (*make_inventory_row(), rng.choice(days).date(), line_no)
        for line_no in range(400)
    ]
    categories = ["Toys", "toys", "Toys ", "Arts, Crafts", "Émaux"]
    return {
        "order_history": rng.sample(orders, len(orders)),
        "products": [
            (
                line_no,
                choice_or_null(*range(1, 14), 1, 2, 30),
                choice_or_null("plain", "a, b"),
                choice_or_null(*categories),
                choice_or_null(0.2, 0.3, 0.0),
            )
            for line_no in rng.sample(range(40), 40)
        ],
        "inventory": [
            (line_no, *make_inventory_row()) for line_no in rng.sample(range(60), 60)
        ],
        "inventory_history": inventory_snapshots + inventory_snapshots[::7],
        **make_landing_tables(make_edge_case_files(seed)),
        "purchase_terms": [
            (line_no, *make_purchase_terms_row())
            for line_no in rng.sample(range(90), 90)
        ],
    }


def extreme_shop(seed: int = 2) -> dict[str, list[tuple]]:
    """Generate edge-case tables with some ordinary values replaced by extremes for their data types."""
    ids = {1: 0, 2: -(2**63), 3: 2**63 - 1, 7: 2**63 - 2, 8: -5}
    prices = {0.3: -0.3, 1.005: 0.000001, 1.015: 1234.567891}
    replacements = {
        "order_id": ids,
        "user_id": ids,
        "product_id": ids,
        "qty": {150: 2**20},
        "stock_on_hand": {400: 2**40, -5: -(2**33)},
        "unit_price": prices,
        "price": prices,
        "unit_cost": {0.205: 1e12},
        "order_status": {" completed": "", "Cancelled": "ÜBERFÄLLIG"},
        "category": {"toys": "", "Toys ": "\uffee", "Émaux": "\U0001fa81"},
        "warehouse_id": {"s": ""},
    }

    def to_extreme_value(column: str, value):
        if column == "line_no":
            return (value - 30) * 10**14
        if isinstance(value, datetime) and value.minute:
            return value + timedelta(microseconds=value.day % 2)
        return replacements.get(column, {}).get(value, value)

    tables = odd_shop(seed)
    for table_name in (
        "order_history",
        "products",
        "inventory",
        "inventory_history",
        "purchase_terms",
    ):
        columns = make_arrow_table(table_name, []).column_names
        tables[table_name] = [
            tuple(map(to_extreme_value, columns, row)) for row in tables[table_name]
        ]
    return tables


def make_small_shop_files() -> dict[str, list[str]]:
    """Return a file set small enough to verify every result by hand. The kettle is stocked in two warehouses."""
    return {
        "products.csv": [
            PRODUCT_HEADER,
            "1,Kettle,Kitchen,20",
            '2," Crème, 13"" pan ",Kitchen,8',
            "3,Kite,Toys,5",
        ],
        "inventory.csv": [
            INVENTORY_HEADER,
            "1,N,100,2025-10-01",
            "1,S,300,",
            "2,N,7,2025-10-02",
            "3,N,lots,",
        ],
        "orders_20251023.csv": [
            f"{ORDER_HEADER},order_total",
            "11,2025-10-23 09:00:00,7,1,2,19.99,completed,999",
            "12,2025-10-23,8,3,3,5,COMPLETED,999",
            "13,2025-10-23,8,3,1,5,cancelled,999",
            "14,2025-10-23,9,2,two,8,completed,999",
        ],
        "orders_20251025.csv": [
            "channel,order_status,qty,unit_price,order_id,order_date,user_id,product_id",
            "web,completed,1,8,21,2025-10-25,7,2",
            "app,completed,1,4.5,22,2025-09-30,9,99",
        ],
        "orders_20251026.csv": [ORDER_HEADER, "31,2025-10-26,7,1,1,20,pending"],
    }
