"""Maximum inner product search using one persisted vantage-point tree per shard of vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.arrays import (
    to_matrix,
    pack_binary,
    pack_lists,
    unpack_binary,
    unpack_lists,
)
from tillwright.llm.embeddings import select_valid_vectors
from tillwright.llm.vantage_tree import LEAF_ROWS, TreeSearch, VantageTree
from tillwright.operators.ranking import top_k_per_group
from tillwright.sources.scratch import materialize

# Target number of vector components per index shard and per query block.
SHARD_VALUES = 2**20
QUERY_BLOCK_VALUES = 2**18

# Each vector counts as at least this many components, which also bounds the rows per shard.
_MIN_ROW_LOAD = 32

_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VantageIndex:
    """A vector index. ``trees`` is a plain DataFrame with one row per shard, so it can be saved and reloaded."""

    trees: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        shard_values: int = SHARD_VALUES,
        leaf_rows: int = LEAF_ROWS,
    ) -> VantageIndex:
        """Index all valid vectors, hash-partitioning by id so that duplicate vectors spread across shards.

        Rows are dropped if their id is null, or their vector is null, empty or zero or contains a null or
        non-finite component. For duplicate ids, the greatest valid vector is kept. Other columns are
        ignored, and empty input gives an index that returns no matches.
        """

        def build_tree(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
            tree = VantageTree.build(
                shard["id"].to_numpy(), to_matrix(shard["vector"]), leaf_rows
            )
            vectors = pack_lists(tree.vectors.ravel(), [0, tree.vectors.size]).cast(
                shard["vector"].type
            )
            arrays = {
                name: getattr(tree, name) for name in ("ids", "vantages", "radii")
            }
            packed = {
                name: pack_binary(values, [0, len(values)])
                for name, values in arrays.items()
            }
            return pa.table(
                {
                    "dimensions": [key[0]],
                    "shard": [key[1]],
                    "vectors": vectors,
                    **packed,
                }
            )

        vectors = select_valid_vectors(embeddings)
        vector_type = vectors.schema["vector"].dataType.simpleString()
        schema = f"dimensions int, shard bigint, vectors {vector_type}, ids binary, vantages binary, radii binary"
        shards = _assign_partitions(vectors, "shard", shard_values).groupBy(
            "dimensions", "shard"
        )
        return cls(materialize(shards.applyInArrow(build_tree, schema)))

    def search(
        self,
        queries: DataFrame,
        k: int,
        factor: float = 1.0,
        exclude_self: bool = False,
        block_values: int = QUERY_BLOCK_VALUES,
    ) -> DataFrame:
        """Find the top ``k`` matches by inner product for each valid query, or all matches if there are fewer.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, computed in double precision on the
        original vectors; ties go to the lower id. A ``factor`` of 1 is exact; higher values prune more and may
        miss neighbours. ``exclude_self`` skips the query's own id. Queries are validated like indexed rows and
        only match vectors of the same dimension. Each task holds one shard and one query block.
        """
        if k < 1 or factor < 1:
            raise ValueError("k and the factor must be at least 1")

        def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
            query_ids = query_block["id"].to_numpy()
            ids = unpack_binary(shard["ids"], np.int64)[0]
            vectors = (
                unpack_lists(shard["vectors"])[0]
                .astype(np.float64)
                .reshape(len(ids), -1)
            )
            nodes = (
                unpack_binary(shard["vantages"], np.int64)[0],
                unpack_binary(shard["radii"], np.float64)[0],
            )
            excluded_ids = query_ids if exclude_self else None
            result = TreeSearch(
                VantageTree(ids, vectors, *nodes),
                to_matrix(query_block["vector"]),
                excluded_ids,
                k,
                factor,
            )
            matches = pa.table(
                [query_ids.repeat(k), result.ids.ravel(), result.scores.ravel()],
                schema=_MATCHES_SCHEMA,
            )
            return matches.filter(result.is_found.ravel())

        blocks = materialize(
            _assign_partitions(select_valid_vectors(queries), "block", block_values)
        )
        tile_keys = "dimensions", "shard", "block"
        query_groups = _replicate_to_partitions(blocks, self.trees, "shard").groupBy(
            *tile_keys
        )
        tree_groups = _replicate_to_partitions(self.trees, blocks, "block").groupBy(
            *tile_keys
        )
        matches = query_groups.cogroup(tree_groups).applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score double"
        )
        top_matches = top_k_per_group(
            matches, ["query_id"], [F.desc("score"), "vec_id"], k
        )
        return top_matches.select("query_id", "rank", "vec_id", "score")

    def recall(
        self, queries: DataFrame, k: int, factor: float, exclude_self: bool = False
    ) -> float:
        """Return recall@k for ``factor`` relative to exact search, or 1 if exact search has no matches."""
        exact, approximate = (
            self.search(queries, k, search_factor, exclude_self)
            for search_factor in (1.0, factor)
        )
        hits = approximate.select("query_id", "vec_id", F.lit(1).alias("hit"))
        recall_at_k = (
            exact.join(hits, ["query_id", "vec_id"], "left")
            .agg(F.avg(F.zeroifnull("hit")))
            .first()[0]
        )
        return 1.0 if recall_at_k is None else recall_at_k


def _assign_partitions(
    vectors: DataFrame, partition_col: str, target_size: int
) -> DataFrame:
    """Hash vectors into zero-based partitions of about ``target_size`` components, separately per dimension."""
    row_weight = F.greatest("dimensions", F.lit(_MIN_ROW_LOAD))
    # Small enough to broadcast: one row per dimension, and d distinct dimensions need at least d^2/2 components.
    partition_counts = vectors.groupBy("dimensions").agg(
        F.ceil(F.sum(row_weight) / target_size).alias("n")
    )
    return (
        vectors.join(F.broadcast(partition_counts), "dimensions")
        .withColumn(partition_col, F.pmod(F.xxhash64("id"), "n"))
        .drop("n")
    )


def _replicate_to_partitions(
    df: DataFrame, other_df: DataFrame, partition_col: str
) -> DataFrame:
    """Replicate each row to every partition of ``other_df`` that holds vectors of the same dimension."""
    partitions = other_df.select("dimensions", partition_col).distinct()
    # Re-alias the columns to avoid ambiguous references, since each side of the cogroup derives from both tables.
    return df.join(partitions, "dimensions").select(
        *(F.col(name).alias(name) for name in (*df.columns, partition_col))
    )
