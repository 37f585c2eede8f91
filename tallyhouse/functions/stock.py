"""Stock alert levels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive upper threshold for each alert level, in units.
CRITICAL_STOCK = 10
LOW_STOCK = 50
RESTOCK_THRESHOLD = 100


def stock_status(stock: Column) -> Column:
    """Classify stock as Critical, Low, Warning or Normal; null if unknown. Negative stock is Critical."""
    return (
        F.when(stock <= CRITICAL_STOCK, "Critical")
        .when(stock <= LOW_STOCK, "Low")
        .when(stock <= RESTOCK_THRESHOLD, "Warning")
        .when(stock.isNotNull(), "Normal")
    )
