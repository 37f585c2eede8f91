"""First-in, first-out (FIFO) allocation of supply to demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.running import running_maxima, running_sums


def allocate_fifo(entries_df: DataFrame, key: str) -> DataFrame:
    """Allocate supply to demand in FIFO order for each key.

    ``entries_df`` has ``key``, ``is_demand``, a positive number of ``units`` and an ``entry`` struct whose
    sort order defines the queue order. The result has ``key``, ``demand`` and ``supply`` (the matched
    entries) and the allocated ``units``. Any part of a demand left unfulfilled when supply runs out
    is returned as an additional row with a null ``supply``.

    Each entry maps to an interval of cumulative units, and a new allocation can begin only at the start
    of an interval. Scanning those start offsets finds every allocation with one row per entry, whereas
    joining the queues would compare every demand with every supply for the same key.
    """
    is_demand = F.col("is_demand")
    start = F.col("start")
    end = F.col("running_units")
    interval = F.struct(
        end.alias("end"), (end == F.col("overall_units")).alias("is_last"), "entry"
    )
    intervals_df = running_sums(
        entries_df, [key, "is_demand"], ["entry"], "units"
    ).select(
        key,
        (end - F.col("units")).alias("start"),
        is_demand,
        F.when(is_demand, interval).alias("demand"),
        F.when(~is_demand, interval).alias("supply"),
    )

    demand = F.col("running_demand")
    supply = F.col("running_supply")
    allocated_units = F.least(demand["end"], F.coalesce(supply["end"], start)) - start
    unfulfilled_units = F.when(
        supply.isNull() | supply["is_last"],
        demand["end"] - F.greatest(start, supply["end"]),
    )
    allocations = F.array(
        F.struct(supply["entry"].alias("supply"), allocated_units.alias("units")),
        F.struct(F.lit(None).alias("supply"), unfulfilled_units.alias("units")),
    )
    return (
        running_maxima(intervals_df, [key], ["start", "is_demand"], "demand", "supply")
        .filter(demand.isNotNull())
        .select(key, demand["entry"].alias("demand"), F.inline(allocations))
        .filter(F.col("units") > 0)
    )
