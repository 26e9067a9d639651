"""Exact co-occurrence of items in baskets of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.operators.joins import lookup_join
from tillwright.operators.kernels import iter_cross_pairs
from tillwright.operators.ranking import top_k_per_group, with_global_rank
from tillwright.session import size_tasks_for_rows
from tillwright.sources.scratch import leaves_only_its_result, materialize

# Number of largest baskets tracked in a bitmask. They split the items into at most 2**N_LARGEST_BASKETS classes.
N_LARGEST_BASKETS = 8
BLOCK_CLASSES = 1024

# An item in more baskets than this is a hot key, so its pairs are distributed across all tasks.
POPULAR_ITEM = 10_000


@leaves_only_its_result
def top_partners(
    lines: DataFrame, basket: str, item: str, k: int, small_basket: int = 64
) -> DataFrame:
    """Find the ``k`` items that co-occur most often with each item, breaking ties by the lower item.

    Returns ``item``, ``rank``, ``partner``, ``n_baskets``, ``confidence`` and ``lift``. Only baskets
    of at most ``small_basket`` lines are exploded into pairs, which bounds the work per line.
    Larger baskets are still counted exactly, by :func:`_add_large_baskets`.
    """
    lines = lines.select(
        F.col(basket).alias("basket"), F.col(item).alias("item")
    ).dropna()
    with size_tasks_for_rows(lines.sparkSession, n_lines := lines.count()):
        large_baskets = materialize(
            lines.groupBy("basket").count().filter(F.col("count") > small_basket)
        )
        small_basket_lines = lookup_join(
            lines, large_baskets, "basket", "left_anti"
        ).repartition("basket")
        small_baskets = materialize(
            small_basket_lines.groupBy("basket")
            .agg(F.collect_set("item").alias("items"))
            .select("items")
        )
        n_small, n_pairs = small_baskets.selectExpr(
            "count(*)", "zeroifnull(sum(size(items) * (size(items) - 1L)))"
        ).first()
        basket_items = small_baskets.select(F.explode("items").alias("item"))
        if n_large := large_baskets.count():
            large_basket_lines = materialize(
                lookup_join(lines, large_baskets, "basket", "left_semi").distinct()
            )
            basket_items = basket_items.union(large_basket_lines.select("item"))
        support = materialize(basket_items.groupBy("item").count())

    with size_tasks_for_rows(lines.sparkSession, max(n_lines, n_pairs)):
        pair_counts = _count_item_pairs(
            small_baskets, materialize(support.filter(F.col("count") > POPULAR_ITEM))
        )
        if n_large:
            largest_basket_ids = [
                row.basket
                for row in large_baskets.orderBy(F.desc("count"), "basket").take(
                    N_LARGEST_BASKETS
                )
            ]
            pair_counts = _add_large_baskets(
                pair_counts, large_basket_lines, largest_basket_ids, k
            )
        top_pairs = materialize(
            top_k_per_group(pair_counts, ["item"], [F.desc("n_baskets"), "partner"], k)
        )

    top_pairs = top_pairs.join(support.toDF("item", "n_item"), "item")
    top_pairs = lookup_join(top_pairs, support.toDF("partner", "n_partner"), "partner")
    confidence = F.col("n_baskets") / F.col("n_item")
    lift = confidence * (n_small + n_large) / F.col("n_partner")
    return top_pairs.select(
        "item",
        "rank",
        "partner",
        "n_baskets",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def _count_item_pairs(small_baskets: DataFrame, popular_items: DataFrame) -> DataFrame:
    """Count the ``small_baskets`` that contain each (``item``, ``partner``) pair, as ``n_baskets``.

    Most pairs occur once, so map-side aggregation saves nothing. Baskets are repartitioned by item instead, so
    one task generates, counts and prunes an item's pairs. Only the pairs of ``popular_items`` are shuffled.
    """

    def count_pairs(basket_items: DataFrame) -> DataFrame:
        pairs = basket_items.select("item", F.explode("items").alias("partner")).filter(
            "item != partner"
        )
        return pairs.groupBy("item", "partner").agg(F.count("*").alias("n_baskets"))

    basket_items = small_baskets.select(F.explode("items").alias("item"), "items")
    if popular_items.isEmpty():
        return count_pairs(basket_items.repartition("item"))
    regular_items = lookup_join(
        basket_items, popular_items, "item", "left_anti"
    ).repartition("item")
    return count_pairs(regular_items).union(
        count_pairs(lookup_join(basket_items, popular_items, "item", "left_semi"))
    )


def _add_large_baskets(
    pair_counts: DataFrame,
    large_basket_lines: DataFrame,
    largest_basket_ids: list,
    k: int,
) -> DataFrame:
    """Add the large baskets to the pair counts, for every pair that can reach an item's top ``k``.

    Items in the same large baskets form an equivalence class, and overlaps are counted between classes.
    Small baskets can only increase a count, so a partner that shares none with an item makes its top ``k``
    only if it does so on the large baskets alone. The same argument applies to the few largest baskets, which
    are encoded as a bitmask to avoid pairing all the classes that the other baskets split them into.
    """
    position = F.array_position(F.lit(largest_basket_ids), F.col("basket"))
    lines = large_basket_lines.withColumn(
        "bit", F.when(position > 0, F.pow(2, position - 1)).otherwise(0).cast("long")
    )
    classes = materialize(_assign_item_classes(lines))
    bitmask_classes = classes.withColumn("class", F.col("class") % 2**N_LARGEST_BASKETS)

    def merge_candidates(pairs: DataFrame, new_pairs: DataFrame) -> DataFrame:
        combined = pairs.unionByName(new_pairs, allowMissingColumns=True)
        return combined.groupBy("item", "partner").agg(
            F.zeroifnull(F.max("n_baskets")).alias("n_baskets")
        )

    candidates = merge_candidates(
        pair_counts,
        _select_top_partners(
            bitmask_classes, _count_largest_basket_overlaps(bitmask_classes), k
        ).drop("n_baskets"),
    )
    candidates = lookup_join(candidates, classes, "item", "left")
    candidates = materialize(
        lookup_join(
            candidates, classes.toDF("partner", "partner_class"), "partner", "left"
        )
    )

    basket_classes = lookup_join(lines.filter("bit = 0"), classes, "item").select(
        "basket", "class"
    )
    overlaps = materialize(
        _count_class_overlaps(
            basket_classes,
            candidates.select("class", "partner_class").dropna().distinct(),
            k,
        )
    )
    n_shared_largest = F.bit_count(
        F.col("class").bitwiseAND(F.col("partner_class")) % 2**N_LARGEST_BASKETS
    )
    totals = lookup_join(
        candidates, overlaps, ["class", "partner_class"], "left"
    ).select(
        "item",
        "partner",
        (F.col("n_baskets") + F.coalesce("n_shared", n_shared_largest, F.lit(0))).alias(
            "n_baskets"
        ),
    )
    return merge_candidates(totals, _select_top_partners(classes, overlaps, k))


def _assign_item_classes(lines: DataFrame) -> DataFrame:
    """Assign each item a ``class``: an index ordered by the class's lowest item, followed by its largest-basket bitmask."""
    # Two independent 64-bit hashes identify a set of baskets without collecting it.
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), "basket")).alias(f"hash_{seed}")
        for seed in (1, 2)
    )
    items = lines.groupBy("item").agg(F.sum("bit").alias("giants"), *hashes)
    class_keys = ["hash_1", "hash_2", "giants"]
    ranked_classes = with_global_rank(
        items.groupBy(*class_keys).agg(F.min("item").alias("lowest")), ["lowest"]
    )
    class_id = (F.col("rank") - 1) * 2**N_LARGEST_BASKETS + F.col("giants")
    return lookup_join(items, ranked_classes, class_keys).select(
        "item", class_id.alias("class")
    )


def _count_largest_basket_overlaps(classes: DataFrame) -> DataFrame:
    """Count the largest baskets that each bitmask in ``classes`` shares with every possible bitmask."""
    all_bitmasks = F.explode(
        F.sequence(F.lit(1).cast("long"), F.lit(2**N_LARGEST_BASKETS - 1))
    ).alias("partner_class")
    pairs = classes.select("class").distinct().select("class", all_bitmasks)
    return pairs.withColumn(
        "n_shared", F.expr("bit_count(class & partner_class)")
    ).filter(F.col("n_shared") > 0)


def _select_top_partners(classes: DataFrame, overlaps: DataFrame, k: int) -> DataFrame:
    """Select each item's top partners by class overlap, returning the overlap as ``n_baskets``."""
    # Keep k + 1, because the item itself may be among them.
    lowest_items = top_k_per_group(
        classes.toDF("partner", "partner_class"), ["partner_class"], ["partner"], k + 1
    )
    candidates = lookup_join(overlaps, lowest_items.drop("rank"), "partner_class")
    top_candidates = top_k_per_group(
        candidates, ["class"], [F.desc("n_shared"), "partner"], k + 1
    )
    pairs = lookup_join(classes, top_candidates, "class").filter("item != partner")
    return pairs.select("item", "partner", F.col("n_shared").alias("n_baskets"))


def _count_class_overlaps(
    basket_classes: DataFrame, requested_pairs: DataFrame, k: int
) -> DataFrame:
    """Count the large baskets, including the largest, shared by classes that co-occur in ``basket_classes``.

    The co-occurrence matrix is split into tiles, and each count is computed within one tile. A tile emits only
    the ``requested_pairs`` and each class's top ``k`` + 1, so the full matrix is never materialized.
    """
    block_size = BLOCK_CLASSES
    n_mask_bits = N_LARGEST_BASKETS

    def get_block_index(name: str) -> Column:
        return F.expr(f"{name} div {block_size << n_mask_bits}")

    def count_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        overlaps = np.zeros((block_size, block_size), np.int64)
        output_mask = np.zeros((block_size, block_size), bool)
        row_class, column_class = np.zeros((2, block_size), np.int64)
        for batch in batches:
            for left, right in iter_cross_pairs(
                batch["classes"].drop_null(), batch["partner_classes"].drop_null()
            ):
                rows = (left >> n_mask_bits) % block_size
                columns = (right >> n_mask_bits) % block_size
                row_class[rows], column_class[columns] = left, right
                np.add.at(overlaps.reshape(-1), rows * block_size + columns, 1)
            pairs = (
                batch[name].drop_null().to_numpy()
                for name in ("class", "partner_class")
            )
            output_mask[
                tuple((class_ids >> n_mask_bits) % block_size for class_ids in pairs)
            ] = True
        rows, columns = np.nonzero(overlaps)
        left = row_class[rows]
        right = column_class[columns]
        counts = overlaps[rows, columns] + np.bitwise_count(
            (left & right) % 2**n_mask_bits
        )
        sort_order = np.lexsort((-counts, rows))
        top_indices = sort_order[np.arange(len(rows)) - rows.searchsorted(rows) <= k]
        output_mask[rows[top_indices], columns[top_indices]] = True
        yield pa.record_batch(
            {"class": left, "partner_class": right, "n_shared": counts}
        ).filter(output_mask[rows, columns])

    # A basket has one row per block, so only two class lists are shuffled to each tile instead of their cross product.
    blocks = basket_classes.groupBy("basket", get_block_index("class")).agg(
        F.collect_set("class")
    )
    join_sides = blocks.toDF("basket", "row", "classes"), blocks.toDF(
        "basket", "column", "partner_classes"
    )
    block_pairs = lookup_join(*join_sides, "basket")
    tile_requests = requested_pairs.withColumns(
        {"row": get_block_index("class"), "column": get_block_index("partner_class")}
    )
    tiles = (
        block_pairs.drop("basket")
        .unionByName(tile_requests, allowMissingColumns=True)
        .groupBy("row", "column")
    )
    return tiles.applyInArrow(
        count_tile, "class bigint, partner_class bigint, n_shared bigint"
    )
