"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.shops import make_df

SYLLABLES = {
    "aa": ["ta", "ki", "no", "mu", "ra", "se", "yo", "wa"],
    "bb": ["sch", "ung", "pf", "ö", "keit", "ver", "ü", "tz"],
    "cc": ["до", "ни", "ка", "ще", "лю", "про", "ст", "я"],
}

# Names that the operators use for their intermediate or output columns.
CLASHING_NAMES = (
    "row data digest spans fingerprint component count score verdict stratum kept shard order pool ids host _salt a.b"
).split()


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows covering nulls, empty and very long texts, and duplicate texts, rows and ids."""
    duplicate_row = (6, generate_text(6, 120))
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "One"),
        (5, "ÄB ab\u00a0AB \u2003 🪁\0 x\r\n\ny  \n"),
        duplicate_row,
        duplicate_row,
        (6, generate_text(7, 120, "bb")),
        (None, generate_text(8, 90, "cc")),
        (None, generate_text(9, 90)),
        (-(2**63), generate_text(9, 90)),
        (2**63 - 1, generate_text(10, 40_000)),
        (11, "ha " * 900),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema_suffix: str = ""
) -> DataFrame:
    return make_df(spark, f"doc_id bigint, text string{schema_suffix}", list(rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("own") for name in CLASHING_NAMES})


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def brute_force_components(
    nodes: Iterable[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component by checking every pair."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in combinations(list(components), 2):
        if right not in components[left] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
