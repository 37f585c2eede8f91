"""Exact item co-occurrence counts that avoid enumerating every pair in a very large basket.

Narrow baskets are self-joined, pairing each item with fewer than ``TILE_SIZE`` others. That join would explode
for a wide basket, such as a guest account's orders that all share a midnight timestamp. Each item's widest
baskets are therefore deferred: excluded from pair generation and only probed afterwards. This is the prefix
filter of set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006). The rest of each wide basket is split into
tiles, so that no join key has more than about ``TILE_SIZE`` rows on either side.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tallyhouse.operators.graphs import symmetrize_edges
from tallyhouse.operators.joins import broadcast_if_small, lookup, salted_lookup
from tallyhouse.scratch import materialize

TILE_SIZE = 64

# Up to this rank limit, Spark selects each item's widest baskets before the shuffle. Results are exact for any value.
_MAX_DEFERRED = 1000


def _counted(pairs: DataFrame, min_count: int) -> DataFrame:
    return pairs.groupBy("a", "b").count().filter(F.col("count") >= min_count)


def _add_probed_counts(candidates: DataFrame, probed: DataFrame) -> DataFrame:
    """Add the occurrences found by probing to each candidate pair's ``count``."""
    return (
        candidates.union(probed.select("a", "b", F.lit(1)))
        .groupBy("a", "b")
        .agg(F.sum("count").alias("count"))
    )


class Baskets:
    """Co-occurrence queries over distinct rows of ``item`` and the columns that identify its basket (``keys``).

    The rows are materialized once and reused across queries. Set ``all_narrow`` only if no basket has more than
    ``tile`` items; it skips the basket size check.
    """

    def __init__(
        self, items: DataFrame, tile: int = TILE_SIZE, all_narrow: bool = False
    ):
        self.items = materialize(items)
        self.keys = [name for name in items.columns if name != "item"]
        self._tile = tile
        self._all_narrow = all_narrow

    def derive(self, items: DataFrame) -> "Baskets":
        """Create a new ``Baskets`` from ``items``. Each new basket must be a subset of an existing one."""
        return Baskets(items, self._tile, all_narrow=not self.has_wide)

    @property
    def count(self) -> int:
        """The number of baskets."""
        return self._census.baskets

    @property
    def has_wide(self) -> bool:
        """Whether any basket exceeds the tile size. Usually none does."""
        return not self._all_narrow and self._census.wide > 0

    @cached_property
    def item_counts(self) -> DataFrame:
        """The ``count`` of baskets that contain each ``item``."""
        return materialize(self.items.groupBy("item").count())

    @cached_property
    def narrow_links(self) -> DataFrame:
        """The ``count`` of narrow baskets that contain both ``a`` and ``b``, with ``a < b``."""
        return materialize(self._narrow_pairs().groupBy("a", "b").count())

    @cached_property
    def wide_items(self) -> DataFrame:
        """The items in wide baskets, with their basket's ``size`` and surrogate key (``number``)."""
        return materialize(lookup(self.items, self._wide, self.keys, "inner"))

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return the pairs ``a < b`` that co-occur in at least ``min_support`` baskets, with their ``count``."""
        if not self.has_wide:
            return _counted(self._narrow_pairs(), min_support)
        _, candidates, probed = self._search(min_support)
        return _add_probed_counts(candidates, probed).filter(
            F.col("count") >= min_support
        )

    def similar_pairs(self, min_support: int, min_percent: int) -> DataFrame:
        """Return the ``frequent_pairs`` with a Jaccard similarity of at least ``min_percent`` percent.

        The threshold implies a minimum support per item, so frequent items defer more of their wide baskets.
        Items with very different frequencies cannot reach the threshold, so they are never candidates.
        """
        if self.has_wide:
            pairs = _add_probed_counts(
                *self.similar_candidates(min_support, min_percent)
            )
        else:
            pairs = self._narrow_pairs().groupBy("a", "b").count()
        pairs = self._with_item_counts(
            materialize(pairs.filter(F.col("count") >= min_support)), self.item_counts
        )
        return pairs.filter(
            f"count * 100 >= (count_a + count_b - count) * {min_percent}"
        ).select("a", "b", "count")

    def similar_candidates(
        self, min_support: int, min_percent: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return partial counts for pairs that could meet the thresholds, and their occurrences in deferred baskets."""
        members = salted_lookup(self.wide_items, self.item_counts, ["item"])
        required_support = F.greatest(
            F.ceil(F.col("count") * min_percent / 100), F.lit(min_support)
        )
        deferred, remaining = self._hold_back(
            members, _MAX_DEFERRED, required_support - 1
        )
        length_filter = f"a < b AND least(count_a, count_b) * 100 >= greatest(count_a, count_b) * {min_percent}"
        wide_pairs = (
            self._tiled_join(remaining, remaining, "count")
            .filter(length_filter)
            .drop("count_a", "count_b")
        )
        partial_counts = materialize(
            self._narrow_pairs().unionByName(wide_pairs).groupBy("a", "b").count()
        )

        deferred_counts = deferred.groupBy("item").agg(F.count("*").alias("held"))
        counts = materialize(
            self.item_counts.join(deferred_counts, "item", "left").fillna(0, "held")
        )
        pairs = self._with_item_counts(partial_counts, counts)
        # Both items defer baskets in the same order, so the one with the later cutoff covers all uncounted baskets.
        max_overlap = "least(count + greatest(held_a, held_b), count_a, count_b)"
        min_union = f"count_a + count_b - {max_overlap}"
        is_candidate = f"{max_overlap} >= {min_support} AND {max_overlap} * 100 >= ({min_union}) * {min_percent}"
        candidates = materialize(pairs.filter(is_candidate).select("a", "b", "count"))
        return candidates, self._probe(candidates, deferred, remaining)

    def companions(self, min_share: float, prior: int = 0) -> DataFrame:
        """Return ``count`` and ``share`` for each ``b`` with at least ``min_share`` of ``a``'s co-occurrence total.

        An item's total is the sum of its pair counts over pairs that share at least two baskets, plus ``prior``.
        One-off pairs, like most of those in a very large basket, therefore do not dilute the shares.
        """
        if self.has_wide:
            pairs, contributions = self._companion_candidates(min_share, prior)
        else:
            pairs = contributions = symmetrize_edges(
                materialize(self.frequent_pairs(2))
            )
        totals = materialize(
            contributions.groupBy("a").agg((F.sum("count") + prior).alias("total"))
        )
        shares = salted_lookup(pairs, totals, ["a"]).withColumn(
            "share", F.try_divide("count", "total")
        )
        return shares.filter(F.col("share") >= min_share).select(
            "a", "b", "count", "share"
        )

    def _companion_candidates(
        self, min_share: float, prior: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return candidate pair counts for ``companions``, and rows whose ``count`` sums to the total for ``a``.

        Items in the same set of wide baskets are paired as one group, whose widest basket is only probed. A group's
        co-occurrence total sets its minimum support, and only group pairs that meet it are expanded into item pairs.
        """
        groups = self._groups_by_wide_baskets()
        leaders = groups.filter("item = leader").select("item", "members")
        grouped = Baskets(
            self.wide_items.join(leaders, "item").selectExpr(
                "number AS basket", "item"
            ),
            self._tile,
        )
        self_pairs = grouped.item_counts.filter("count > 1").selectExpr(
            "item AS a", "item AS b", "count"
        )
        pairs = materialize(
            symmetrize_edges(grouped.frequent_pairs(2)).unionByName(self_pairs)
        )
        with_sizes = salted_lookup(pairs, leaders.toDF("b", "members"), ["b"])
        totals = materialize(
            with_sizes.groupBy("a").agg(
                F.expr("sum(count * (members - int(a = b))) AS pairings")
            )
        )

        frequent = salted_lookup(pairs, totals, ["a"]).filter(
            F.try_divide("count", F.col("pairings") + prior) >= min_share
        )
        for side in "ba":
            members = groups.selectExpr(f"leader AS {side}", "item")
            frequent = salted_lookup(materialize(frequent), members, [side], "inner")
            frequent = frequent.withColumn(side, F.col("item")).select(
                "a", "b", "count"
            )

        narrow_pairs = self.narrow_links
        probes = salted_lookup(
            narrow_pairs,
            self.wide_items.selectExpr("item AS a", "number"),
            ["a"],
            "inner",
        )
        probed = lookup(
            probes,
            self.wide_items.selectExpr("item AS b", "number"),
            ["number", "b"],
            "left_semi",
        )
        combined = narrow_pairs.selectExpr("a", "b", "count", "0 AS wide").union(
            probed.selectExpr("a", "b", "1", "1")
        )
        combined = combined.groupBy("a", "b").agg(
            F.sum("count").alias("count"), F.sum("wide").alias("wide")
        )
        combined = symmetrize_edges(materialize(combined.filter("count > 1")))

        candidates = frequent.filter("a <> b").unionByName(combined.drop("wide"))
        candidates = materialize(
            candidates.groupBy("a", "b").agg(F.max("count").alias("count"))
        )
        wide_totals = salted_lookup(
            groups, totals.toDF("leader", "pairings"), ["leader"], "inner"
        )
        # Avoid double counting: if a pair shares two or more wide baskets, the group totals already include them.
        extra_counts = combined.selectExpr(
            "a", "count - if(wide > 1, wide, 0) AS count"
        )
        return candidates, extra_counts.union(wide_totals.select("item", "pairings"))

    def occurrences(self, min_support: int) -> DataFrame:
        """Return the basket keys and pair ``a < b`` for each occurrence of a pair in at least ``min_support`` baskets.

        Less frequent pairs may also appear, so callers must count and filter.
        """
        if not self.has_wide:
            return self._narrow_pairs()
        pairs, _, probed = self._search(min_support)
        return pairs.unionByName(probed)

    def neighbour_counts(self) -> DataFrame:
        """Count the distinct co-occurring items (``neighbours``) of each ``item`` that has any.

        Items in the same set of wide baskets share the neighbours from those baskets, so each group is computed once,
        for its ``leader``. A group's widest basket is counted by its size, and only groups outside it are enumerated.
        """
        narrow_pairs = symmetrize_edges(self.narrow_links.drop("count"))
        if not self.has_wide:
            return narrow_pairs.groupBy("a").count().toDF("item", "neighbours")
        groups = self._groups_by_wide_baskets()
        leaders = materialize(
            self.wide_items.join(groups.filter("item = leader").drop("leader"), "item")
        )
        widest, remaining = self._hold_back(leaders, 1)

        def exclude_widest(pairs: DataFrame) -> DataFrame:
            with_widest = lookup(pairs, widest.selectExpr("item AS a", "number"), ["a"])
            return lookup(
                with_widest,
                leaders.selectExpr("number", "item AS b"),
                ["number", "b"],
                "left_anti",
            )

        group_pairs = (
            self._tiled_join(remaining, leaders, "members")
            .select("a", "b", "members_b")
            .distinct()
        )
        outside = materialize(exclude_widest(group_pairs))
        totals = widest.selectExpr("item AS leader", "size - 1 AS neighbours").union(
            outside.select("a", "members_b")
        )
        totals = totals.groupBy("leader").agg(F.sum("neighbours").alias("neighbours"))
        wide_totals = salted_lookup(groups, totals, ["leader"])

        mapped = narrow_pairs = narrow_pairs.toDF("item", "other")
        for key, side in (("item", "a"), ("other", "b")):
            mapped = salted_lookup(
                mapped,
                groups.select("item", "leader").toDF(key, side),
                [key],
                sample=narrow_pairs,
            )
            mapped = mapped.withColumn(side, F.coalesce(side, key))
        narrow_only = lookup(
            exclude_widest(mapped), outside.select("a", "b"), ["a", "b"], "left_anti"
        )
        counts = wide_totals.select("item", "neighbours").union(
            narrow_only.select("item", F.lit(1))
        )
        return counts.groupBy("item").agg(F.sum("neighbours").alias("neighbours"))

    def _groups_by_wide_baskets(self) -> DataFrame:
        """Group items by a 128-bit digest of the wide baskets that contain them.

        Returns each ``item`` with its group's representative (``leader``) and size (``members``).
        """
        digest = F.struct(
            *[F.bit_xor(F.xxhash64(F.lit(seed), "number")) for seed in (0, 1)]
        )
        item_digests = materialize(
            self.wide_items.groupBy("item").agg(digest.alias("digest"))
        )
        groups = item_digests.groupBy("digest").agg(
            F.min("item").alias("leader"), F.count("*").alias("members")
        )
        return materialize(
            salted_lookup(item_digests, groups, ["digest"]).drop("digest")
        )

    @staticmethod
    def _with_item_counts(pairs: DataFrame, counts: DataFrame) -> DataFrame:
        """Join per-item ``counts`` to both sides of materialized ``pairs``, with the suffixes ``_a`` and ``_b``."""
        enriched = pairs
        for side in "ab":
            side_counts = counts.toDF(
                side, *[f"{name}_{side}" for name in counts.columns[1:]]
            )
            enriched = salted_lookup(enriched, side_counts, [side], sample=pairs)
        return enriched

    def _sizes(self) -> DataFrame:
        return self.items.groupBy(self.keys).agg(F.count("*").alias("size"))

    @cached_property
    def _row_count(self) -> int:
        return self.items.count()

    @cached_property
    def _census(self) -> Row:
        is_wide = F.col("size") > self._tile
        return (
            self._sizes()
            .agg(F.count("*").alias("baskets"), F.count_if(is_wide).alias("wide"))
            .first()
        )

    @cached_property
    def _wide(self) -> DataFrame:
        wide = (
            self._sizes()
            .filter(F.col("size") > self._tile)
            .withColumn("number", F.monotonically_increasing_id())
        )
        return broadcast_if_small(materialize(wide), self._census.wide)

    def _narrow_pairs(self) -> DataFrame:
        items = (
            lookup(self.items, self._wide, self.keys, "left_anti")
            if self.has_wide
            else self.items
        )
        # Both sides of the self-join reuse one shuffle, whereas a broadcast would be built by a single thread.
        left = items.withColumnRenamed("item", "a")
        right = items.withColumnRenamed("item", "b")
        return lookup(
            left, right, self.keys, "inner", row_count=2 * self._row_count
        ).filter("a < b")

    def _search(self, min_support: int) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the self-join's pair occurrences, candidate pair counts, and the occurrences found by probing.

        No frequent pair is missed: at least ``min_support - 1`` shared baskets rank ahead of its smallest one,
        so neither item defers that basket.
        """
        num_deferred = min(min_support - 1, self._census.wide, _MAX_DEFERRED)
        deferred, remaining = self._hold_back(self.wide_items, num_deferred)
        pairs = self._narrow_pairs().unionByName(
            self._tiled_join(remaining, remaining).filter("a < b")
        )
        candidates = materialize(_counted(pairs, min_support - num_deferred))
        return pairs, candidates, self._probe(candidates, deferred, remaining)

    def _probe(
        self, candidates: DataFrame, deferred: DataFrame, remaining: DataFrame
    ) -> DataFrame:
        """Find the occurrences of candidate pairs in baskets deferred by either item."""

        def probe_side(side: str, other_side: str, members: DataFrame) -> DataFrame:
            """Find the baskets deferred by the item on ``side`` that contain the other item in ``members``."""
            probes = lookup(
                candidates.select("a", "b"),
                deferred.withColumnRenamed("item", side),
                [side],
                "inner",
            )
            matches = lookup(
                probes,
                members.withColumnRenamed("item", other_side),
                ["number", other_side],
                "left_semi",
            )
            return matches.select(*self.keys, "a", "b")

        return probe_side("a", "b", self.wide_items).unionByName(
            probe_side("b", "a", remaining)
        )

    @staticmethod
    def _hold_back(
        members: DataFrame, limit: int, item_limit: Column | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows into each item's ``limit`` widest baskets, capped by ``item_limit`` if given, and the rest."""
        rank = F.row_number().over(
            Window.partitionBy("item").orderBy(F.desc("size"), "number")
        )
        widest = members.withColumn("place", rank).filter(F.col("place") <= limit)
        widest = materialize(
            (
                widest
                if item_limit is None
                else widest.filter(F.col("place") <= item_limit)
            ).drop("place")
        )
        return widest, materialize(
            lookup(members, widest, ["number", "item"], "left_anti")
        )

    def _tiled_join(
        self, left: DataFrame, right: DataFrame, *extra_cols: str
    ) -> DataFrame:
        """Join items within each wide basket on a grid of tiles, so that each pair falls in exactly one cell.

        ``extra_cols`` are kept from both sides, with the suffixes ``_a`` and ``_b``.
        The grid is sized from the input rows, so a very large basket costs nothing if either side has no rows for it.
        """

        def count_tiles(items: DataFrame, name: str) -> DataFrame:
            return items.groupBy("number").agg(
                F.ceil(F.count("*") / self._tile).alias(name)
            )

        def assign_cells(
            items: DataFrame, side: str, hash_axis: str, replicate_axis: str
        ) -> DataFrame:
            return items.join(grids, "number").withColumns(
                {
                    side: F.col("item"),
                    **{f"{name}_{side}": F.col(name) for name in extra_cols},
                    hash_axis: F.pmod(F.xxhash64("item"), F.col(f"{hash_axis}s")),
                    replicate_axis: F.explode(
                        F.sequence(F.lit(0), F.col(f"{replicate_axis}s") - 1)
                    ),
                }
            )

        grids = materialize(
            count_tiles(left, "rows").join(count_tiles(right, "columns"), "number")
        )
        grids, cell_keys = broadcast_if_small(grids, self._census.wide), [
            "number",
            "row",
            "column",
        ]
        side_cols = {side: [f"{name}_{side}" for name in extra_cols] for side in "ab"}
        # Force a sort-merge join: Spark would choose a broadcast based on a side's size before per-tile
        # replication, and the replicated side may be far too large.
        tiled_right = (
            assign_cells(right, "b", "column", "row")
            .select(*cell_keys, "b", *side_cols["b"])
            .hint("merge")
        )
        pairs = assign_cells(left, "a", "row", "column").join(tiled_right, cell_keys)
        return pairs.select(*self.keys, "a", "b", *side_cols["a"], *side_cols["b"])
