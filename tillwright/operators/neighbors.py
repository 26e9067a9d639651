"""Nearest-neighbor search by cosine similarity. Queries and items have a bigint ``id`` and a valid ``vector``.

Results contain ``query_id``, ``rank``, the item's ``id`` and ``similarity``, which is rounded to six
decimals before ranking; ties go to the lower id.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.kernels import top_k_cosine_matches, to_normalized_matrix
from tillwright.operators.ranking import top_k_per_group
from tillwright.sources.tables import create_small_dataframe

MAX_BROADCAST_QUERIES = 4096
TILE_ROWS = 16_384

MATCH_SCHEMA = "query_id bigint, id bigint, similarity double"


def find_exact_neighbors(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    max_broadcast: int = MAX_BROADCAST_QUERIES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the exact ``k`` nearest items for each query.

    Up to ``max_broadcast`` queries are broadcast, which avoids shuffling the items. Larger query sets
    are scored against the items in square tiles. Either way, each batch or tile emits only its top ``k`` per query.
    """
    collected_queries = (
        queries.select("id", "vector").limit(max_broadcast + 1).toArrow()
    )
    if collected_queries.num_rows == 0:
        return rank_matches(
            create_small_dataframe(items.sparkSession, [], MATCH_SCHEMA), k
        )
    if collected_queries.num_rows <= max_broadcast:
        return rank_matches(_scan(collected_queries, items, k), k)

    def score_tile(query_tile: pa.Table, item_tile: pa.Table) -> pa.Table:
        query_ids = query_tile["id"].to_numpy()
        item_ids = item_tile["id"].to_numpy()
        return top_k_cosine_matches(
            query_ids,
            to_normalized_matrix(query_tile["vector"]),
            item_ids,
            to_normalized_matrix(item_tile["vector"]),
            k,
        )

    grid = [
        (0, *(math.ceil(max(df.count(), 1) / tile_rows) for df in (queries, items)))
    ]
    queries, items = (
        df.select("id", "vector", F.lit(0).alias("cell")) for df in (queries, items)
    )
    return rank_matches(score_in_tiles(queries, items, grid, score_tile), k)


def rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches for each query, with their rank."""
    top_k = top_k_per_group(matches, ["query_id"], [F.desc("similarity"), "id"], k)
    return top_k.select("query_id", "rank", "id", "similarity")


def _scan(queries: pa.Table, items: DataFrame, k: int) -> DataFrame:
    queries_bc = items.sparkSession.sparkContext.broadcast(
        (queries["id"].to_numpy(), to_normalized_matrix(queries["vector"]))
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from top_k_cosine_matches(
                *queries_bc.value,
                batch["id"].to_numpy(),
                to_normalized_matrix(batch["vector"]),
                k,
            ).to_batches()

    return items.select("id", "vector").mapInArrow(score_batches, MATCH_SCHEMA)


def score_in_tiles(
    queries: DataFrame,
    items: DataFrame,
    grid: Sequence[Sequence[int]],
    score_fn: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """Apply ``score_fn`` to each ``cell``'s queries and items tile by tile, splitting skewed cells into small groups.

    ``grid`` holds (cell, n_rows, n_columns) entries. Queries are hashed into the rows and items into the columns.
    """
    grid_df = F.broadcast(
        create_small_dataframe(
            items.sparkSession, grid, "cell int, n_rows int, n_columns int"
        )
    )

    def group_by_tile(df: DataFrame, hash_axis: str, replicate_axis: str):
        return (
            df.join(grid_df, "cell")
            .withColumn(hash_axis, F.pmod(F.hash("id"), f"n_{hash_axis}s"))
            .withColumn(
                replicate_axis,
                F.explode(F.sequence(F.lit(0), F.col(f"n_{replicate_axis}s") - 1)),
            )
            .select(*df.columns, "row", "column")
            .groupBy("cell", "row", "column")
        )

    def score_tile(query_tile: pa.Table, item_tile: pa.Table) -> pa.Table:
        if query_tile.num_rows and item_tile.num_rows:
            return score_fn(query_tile, item_tile)
        return pa.schema(
            {"query_id": pa.int64(), "id": pa.int64(), "similarity": pa.float64()}
        ).empty_table()

    return (
        group_by_tile(queries, "row", "column")
        .cogroup(group_by_tile(items, "column", "row"))
        .applyInArrow(score_tile, MATCH_SCHEMA)
    )
