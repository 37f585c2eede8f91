"""The shop's three input feeds and their required columns."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Feed:
    """Schema of an input feed. ``columns`` maps each required column to int, float, date or str.

    Files may list the columns in any order and may include extra columns. All columns are nullable
    except the ``keys``.
    """

    name: str
    columns: Mapping[str, str]
    keys: tuple[str, ...] = ()


ORDERS = Feed(
    "orders",
    {
        "order_id": "int",
        "order_date": "date",
        "user_id": "int",
        "product_id": "int",
        "qty": "int",
        "unit_price": "float",
        "order_status": "str",
    },
)
PRODUCTS = Feed(
    "products",
    {"product_id": "int", "product_name": "str", "category": "str", "price": "float"},
)
INVENTORY = Feed(
    "inventory",
    {
        "product_id": "int",
        "warehouse_id": "str",
        "stock_on_hand": "int",
        "last_restock_date": "date",
    },
)

FEEDS = (PRODUCTS, INVENTORY, ORDERS)
