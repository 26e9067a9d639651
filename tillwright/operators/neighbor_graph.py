"""Approximate k-nearest-neighbor graph, with the search depth increased only until a target recall is met.

Measuring recall against a deeper search would cost several times the search itself. Instead, items are
hashed into small random groups and searched exactly within each group, at a cost linear in the item count.
With g groups, a pair lands in the same group with probability 1 / g, so each sampled pair that the index
missed represents g misses. Inputs and results have the same schemas as in :mod:`.neighbors`.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.kernels import top_k_cosine_matches, to_normalized_matrix
from tillwright.operators.neighbors import MATCH_SCHEMA, rank_matches
from tillwright.operators.vector_index import VectorIndex
from tillwright.sources.scratch import IterationCheckpointer, discard, materialize
from tillwright.sources.tables import create_small_dataframe

# The precision of the miss estimate depends only on the group size, not on the number of items.
GROUP_ROWS = 256

_STANDARD_ERRORS = 3


def build_neighbor_graph(
    index: VectorIndex, items: DataFrame, k: int, recall: float
) -> DataFrame:
    """Find ``k`` neighbors for each of the ``items`` the index was built from, or all others if there are fewer.

    The search depth grows until at least the fraction ``recall`` of results is as close as the true ``k`` nearest,
    by a margin of three standard errors, or until the search is exact. Each iteration compares only pairs that
    earlier ones skipped, and a match found in one direction counts for both items.
    """
    n_items = items.count()
    n_groups = max(1, math.ceil(n_items / GROUP_ROWS))
    max_missed = (1 - recall) * k * n_items
    sampled_pairs = materialize(_top_k_in_random_groups(items, k, n_groups))
    graph = create_small_dataframe(items.sparkSession, [], MATCH_SCHEMA)
    checkpointer = IterationCheckpointer()
    prev_depth = 0
    depth = 3
    while True:
        matches = _symmetrize_matches(
            index.matches(items, k, depth, exclude_self=True, beyond=prev_depth)
        )
        pairs = matches.union(graph.select(*matches.columns)).groupBy("query_id", "id")
        graph = checkpointer.store(
            rank_matches(pairs.agg(F.max("similarity").alias("similarity")), k)
        )
        if (
            index.probes_everything(depth)
            or (n_missed := _missed_pairs_upper_bound(graph, sampled_pairs, n_groups))
            <= max_missed
        ):
            discard(sampled_pairs)
            return graph
        # Misses fall roughly with the cube of the depth, so growth slows near the target to limit overshoot.
        growth_factor = (n_missed / max(max_missed, 1)) ** (1 / 3)
        prev_depth = depth
        depth = math.ceil(depth * min(max(growth_factor, 1.1), 2))


def _symmetrize_matches(matches: DataFrame) -> DataFrame:
    reversed_pair = F.struct(
        F.col("id").alias("query_id"), F.col("query_id").alias("id")
    )
    return matches.select(
        F.inline(F.array(F.struct("query_id", "id"), reversed_pair)), "similarity"
    )


def _top_k_in_random_groups(items: DataFrame, k: int, n_groups: int) -> DataFrame:
    def score_group(group: pa.Table) -> pa.Table:
        ids_and_vectors = group["id"].to_numpy(), to_normalized_matrix(group["vector"])
        return top_k_cosine_matches(*ids_and_vectors, *ids_and_vectors, k + 1)

    groups = items.select("id", "vector").groupBy(
        F.pmod(F.xxhash64("id"), F.lit(n_groups))
    )
    return groups.applyInArrow(score_group, MATCH_SCHEMA).filter(
        F.col("query_id") != F.col("id")
    )


def _missed_pairs_upper_bound(
    graph: DataFrame, sampled_pairs: DataFrame, n_groups: int
) -> float:
    """Return an upper confidence bound on the number of missing pairs that are closer than a neighbor in ``graph``."""
    neighbor_lists = graph.groupBy("query_id").agg(
        F.collect_list("id").alias("ids"), F.min("similarity").alias("weakest")
    )
    is_missed = (F.col("similarity") > F.col("weakest")) & ~F.array_contains(
        "ids", F.col("id")
    )
    n_sampled_misses = (
        sampled_pairs.join(neighbor_lists, "query_id").filter(is_missed).count()
    )
    # A pair can be missed in both directions, which doubles the variance. With one group, every pair is sampled.
    variance = 2 * (n_sampled_misses + _STANDARD_ERRORS**2) * (1 - 1 / n_groups)
    return n_groups * (n_sampled_misses + _STANDARD_ERRORS * math.sqrt(variance))
