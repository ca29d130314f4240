"""Exact item co-occurrence analysis that scales even when one basket contains most of the catalogue.

A basket of n items produces O(n^2) pairs, so pairs are never enumerated for an item's *anchor*: its largest basket,
if that exceeds the block size. The anchor's contribution can be derived instead: all its members are neighbours, and
it adds one to the count of a pair found elsewhere. This is the prefix filter from set similarity joins (Chaudhuri et
al., 2006). Pairs in the remaining baskets are joined in bounded blocks distributed across the cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import coalesce_zero
from tillhouse.operators.joins import lookup, filter_to_batch_keys
from tillhouse.runtime import materialize, task_count

# Baskets with more items than this are considered large and are split into blocks of roughly this size.
BLOCK_SIZE = 64

# Within one plan Spark reuses the membership shuffle across iterations, but planning slows as the plan grows.
_STEPS_PER_PLAN = 5


class Baskets:
    """Deduplicated basket-item memberships, materialized once in scratch storage and reused across queries.

    Baskets and items are first assigned numeric surrogate keys, which are much cheaper to join on than long
    identifiers. ``items`` has one row per item: its identifier ``item``, its surrogate key ``item_no``, the number of
    ``baskets`` containing it, how many of those also contain other items (``shared_baskets``), and its ``anchor``.
    """

    def __init__(
        self,
        df: DataFrame,
        basket_col: str,
        item_col: str,
        block_size: int = BLOCK_SIZE,
    ):
        self.block_size = block_size
        size = F.col("size")

        basket_items = df.select(
            F.col(basket_col).alias("basket"), F.col(item_col).alias("item")
        ).distinct()
        basket_items = materialize(basket_items, "basket-contents")
        self._baskets = _with_unique_ids(
            basket_items.groupBy("basket").agg(F.count("*").alias("size")), "basket_no"
        )
        with_sizes = lookup(basket_items, self._baskets, "basket")
        item_stats = with_sizes.groupBy("item").agg(
            F.count("*").alias("baskets"),
            F.count_if(size > 1).alias("shared_baskets"),
            F.sum(size - 1).alias("link_weight"),
            F.max(F.when(size > block_size, F.struct("size", "basket_no"))).alias(
                "anchor"
            ),
        )
        self.items = _with_unique_ids(item_stats, "item_no")
        members = lookup(with_sizes.filter(size > 1), self.items, "item").drop(
            "basket", "item", "baskets"
        )
        self._members = materialize(members, "basket-members")

    def count(self) -> int:
        """Return the number of baskets."""
        return self._baskets.count()

    def repeated_pairs(self) -> DataFrame:
        """Return pairs ``item_a`` < ``item_b`` that co-occur in at least two baskets, with the count ``together``."""
        candidates = self._outside_anchor().filter(F.col("shared_baskets") > 1)
        partners = candidates.select(
            "basket_no",
            "size",
            F.col("item_no").alias("partner_no"),
            F.col("anchor").alias("partner_anchor"),
        )
        pair_counts = (
            self._meet(candidates, partners)
            .filter(F.col("item_no") < F.col("partner_no"))
            .groupBy(
                F.col("item_no").alias("first_no"),
                "partner_no",
                "anchor",
                "partner_anchor",
            )
            .agg(F.count("*").alias("together"))
        )
        frequent_pairs = self._add_shared_anchor(pair_counts).filter(
            F.col("together") > 1
        )
        item_lookup = self.items.select("item_no", "item")
        resolved_pairs = lookup(
            frequent_pairs, item_lookup.toDF("first_no", "first"), "first_no"
        )
        resolved_pairs = lookup(
            resolved_pairs, item_lookup.toDF("partner_no", "partner"), "partner_no"
        )
        return resolved_pairs.select(
            F.least("first", "partner").alias("item_a"),
            F.greatest("first", "partner").alias("item_b"),
            "together",
        )

    def neighbour_counts(self) -> DataFrame:
        """Count each ``item``'s ``neighbours``: the distinct items it co-occurs with in any basket.

        Items in exactly the same large baskets form an equivalence class (``twins``) with the same neighbours in those
        baskets, so only one representative per class is processed. Individual items are paired only in small baskets.
        """
        item_classes = materialize(self._twins(), "twins")
        class_pairs = materialize(self._twins_beyond_anchor(item_classes), "twin-pairs")
        large_basket_counts = class_pairs.groupBy("twin_no").agg(
            F.sum("twins").alias("through_large")
        )

        small_baskets = self._members.filter(F.col("size") <= self.block_size)
        pairs = self._beyond_anchor(small_baskets, small_baskets).filter(
            F.col("item_no") != F.col("partner_no")
        )
        pairs = lookup(pairs, item_classes.select("item_no", "twin_no"), "item_no")
        pairs = lookup(
            pairs,
            item_classes.select("item_no", "twin_no").toDF(
                "partner_no", "partner_twin_no"
            ),
            "partner_no",
        )
        new_pairs = pairs.join(class_pairs, ["twin_no", "partner_twin_no"], "left_anti")
        small_basket_counts = new_pairs.groupBy("item_no").agg(
            F.count("*").alias("through_small")
        )

        items = lookup(
            lookup(self.items, item_classes, "item_no"), large_basket_counts, "twin_no"
        )
        neighbours = (
            coalesce_zero(F.col("anchor.size") - 1)
            + coalesce_zero("through_large")
            + coalesce_zero("through_small")
        )
        return lookup(items, small_basket_counts, "item_no").select(
            "item", neighbours.alias("neighbours")
        )

    def page_rank(self, steps: int = 10, damping: float = 0.85) -> DataFrame:
        """Compute each ``item``'s PageRank ``score``, with edges weighted by the number of shared baskets.

        Edges are never enumerated, so each iteration is linear in the number of memberships. Each item contributes its
        score divided by its total edge weight to each of its baskets, then receives those baskets' totals minus its
        own contributions. Isolated items all have the same score, which is tracked as a scalar.
        """
        has_edges = F.col("link_weight") > 0
        item_count, isolated_count = self.items.agg(
            F.count("*"), F.count_if(~has_edges)
        ).first()
        uniform_score = 1 / max(item_count, 1)

        flows = self._flows()
        isolated_score = uniform_score
        scores = self.items.filter(has_edges).select(
            "item_no", F.lit(uniform_score).alias("score")
        )
        for step in range(steps):
            if step and step % _STEPS_PER_PLAN == 0:
                scores = materialize(scores, "scores")
            # An isolated item's score (teleportation plus dangling-node mass) is also the base score of every item.
            isolated_score = (
                1 - damping + damping * isolated_count * isolated_score
            ) * uniform_score
            contribution_sum = F.sum(F.col("pays") * F.col("score"))
            basket_totals = (
                lookup(flows, scores, "item_no")
                .groupBy("basket_no")
                .agg(contribution_sum.alias("pot"))
            )
            score = isolated_score + damping * F.sum(F.col("draws") * F.col("pot"))
            scores = (
                lookup(flows, basket_totals, "basket_no")
                .groupBy("item_no")
                .agg(score.alias("score"))
            )
        score = F.coalesce("score", F.lit(isolated_score)).alias("score")
        return self.items.join(scores, "item_no", "left").select("item", score)

    def _flows(self) -> DataFrame:
        """Return the item-to-basket (``pays``) and basket-to-item (``draws``) weights used to propagate scores.

        Each item also gets a synthetic basket with a negative id and a negative ``draws`` weight. This cancels the
        item's own contributions without a second join to the previous scores, which would double the plan size.
        """
        out_weight = (1 / F.col("link_weight")).alias("pays")
        basket_flows = self._members.select(
            "item_no", "basket_no", out_weight, F.lit(1).alias("draws")
        )
        self_loop_corrections = self.items.filter(F.col("link_weight") > 0).select(
            "item_no",
            (-1 - F.col("item_no")).alias("basket_no"),
            out_weight,
            (-F.col("shared_baskets")).alias("draws"),
        )
        return basket_flows.unionByName(self_loop_corrections)

    def _twins(self) -> DataFrame:
        """Map each item in a large basket to its equivalence class's minimum item (``twin_no``) and size (``twins``).

        Basket sets are fingerprinted by two sums of 64-bit hashes, so no task has to collect a popular item's baskets.
        """
        hash_sums = (
            F.sum(F.xxhash64(F.lit(seed), "basket_no").cast("decimal(19,0)"))
            for seed in range(2)
        )
        fingerprints = (
            self._large_baskets()
            .groupBy("item_no")
            .agg(F.struct(*hash_sums).alias("baskets"))
        )
        classes = fingerprints.groupBy("baskets").agg(
            F.min("item_no").alias("twin_no"), F.count("*").alias("twins")
        )
        return lookup(fingerprints, classes, "baskets").drop("baskets")

    def _twins_beyond_anchor(self, item_classes: DataFrame) -> DataFrame:
        """Pair each ``twin_no`` with every ``partner_twin_no`` that is in one of its large baskets but not its anchor."""
        representatives = item_classes.filter(F.col("item_no") == F.col("twin_no"))
        members = filter_to_batch_keys(
            self._members.filter(F.col("size") > self.block_size),
            representatives,
            ["item_no"],
        ).drop("size")
        members = lookup(
            members,
            members.groupBy("basket_no").agg(F.count("*").alias("size")),
            "basket_no",
        )
        pairs = self._beyond_anchor(
            members.filter(F.col("basket_no") != F.col("anchor.basket_no")), members
        )
        with_sizes = lookup(
            pairs,
            representatives.select(F.col("item_no").alias("partner_no"), "twins"),
            "partner_no",
        )
        return with_sizes.withColumnsRenamed(
            {"item_no": "twin_no", "partner_no": "partner_twin_no"}
        )

    def _beyond_anchor(self, members: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return distinct co-occurring (``item_no``, ``partner_no``) pairs, excluding partners in the item's anchor."""
        partners = candidates.select(
            "basket_no", "size", F.col("item_no").alias("partner_no")
        )
        pairs = (
            self._meet(members, partners)
            .select("item_no", "anchor.basket_no", "partner_no")
            .distinct()
        )
        anchor_members = self._large_baskets().withColumnRenamed(
            "item_no", "partner_no"
        )
        return pairs.join(
            anchor_members, ["basket_no", "partner_no"], "left_anti"
        ).drop("basket_no")

    def _add_shared_anchor(self, pairs: DataFrame) -> DataFrame:
        """Increment ``together`` if an anchor basket contains both items of the pair.

        Only the smaller of the two anchors needs checking: if the larger contained both, it would anchor both items.
        """
        anchor = F.col("anchor")
        partner_anchor = F.col("partner_anchor")
        both_anchored = anchor.isNotNull() & partner_anchor.isNotNull()
        candidates = pairs.filter(both_anchored | (F.col("together") > 1)).withColumns(
            {
                "basket_no": F.when(
                    both_anchored, F.least(anchor, partner_anchor)["basket_no"]
                ),
                "item_no": F.when(
                    anchor < partner_anchor, F.col("partner_no")
                ).otherwise(F.col("first_no")),
            }
        )
        joined = lookup(
            candidates,
            self._large_baskets().withColumn("found", F.lit(1)),
            ["basket_no", "item_no"],
        )
        return joined.select(
            "first_no",
            "partner_no",
            (F.col("together") + coalesce_zero("found")).alias("together"),
        )

    def _large_baskets(self) -> DataFrame:
        return self._members.filter(F.col("size") > self.block_size).select(
            "basket_no", "item_no"
        )

    def _outside_anchor(self) -> DataFrame:
        return self._members.filter(
            ~F.col("basket_no").eqNullSafe(F.col("anchor.basket_no"))
        )

    def _meet(self, members: DataFrame, partners: DataFrame) -> DataFrame:
        """Join members to partners in the same basket, salting the join key by hashing partners into blocks.

        Spark cannot estimate the fan-out of the explode and the join, so the partition count is set explicitly rather
        than derived from input size, members are repartitioned before exploding, and a merge hint prevents a broadcast.
        """
        num_partitions = task_count(members.sparkSession)
        num_blocks = F.ceil(F.col("size") / self.block_size)
        join_keys = ["basket_no", "block"]
        block_ids = F.explode(F.sequence(F.lit(0), num_blocks - 1))
        replicated_members = members.repartition(
            num_partitions, "basket_no", "item_no"
        ).withColumn("block", block_ids)
        salted_partners = partners.withColumn(
            "block", F.pmod(F.xxhash64("partner_no"), num_blocks)
        ).drop("size")
        return replicated_members.repartition(num_partitions, *join_keys).join(
            salted_partners.hint("merge"), join_keys
        )


def _with_unique_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique non-negative id to each row. The result is materialized because recomputing could change the ids."""
    return materialize(df.withColumn(id_col, F.monotonically_increasing_id()), id_col)
