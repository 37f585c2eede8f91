"""Tallyhouse: order ETL, reporting, streaming and models for an online shop, built on Apache Spark."""

from tallyhouse.errors import LoadError, ValidationError
from tallyhouse.feeds import INVENTORY, ORDERS, PRODUCTS
from tallyhouse.operators.enrich import enrich_orders
from tallyhouse.operators.validation import validate
from tallyhouse.plans.batch import run_batch
from tallyhouse.plans.daily import run_day

__all__ = [
    "INVENTORY",
    "ORDERS",
    "PRODUCTS",
    "LoadError",
    "ValidationError",
    "enrich_orders",
    "run_batch",
    "run_day",
    "validate",
]
__version__ = "0.1.0"
