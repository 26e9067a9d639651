"""Iterative graph algorithms on edge tables. Each pass is checkpointed to the shared folder before the next."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.joins import lookup_join
from tillwright.operators.kernels import link_to_component_min
from tillwright.sources.buckets import BucketedFolder
from tillwright.sources.files import Location
from tillwright.sources.scratch import IterationCheckpointer, new_scratch_path


def connected_components(edges: DataFrame, chunk_edges: int = 2_000_000) -> DataFrame:
    """Label each node with the minimum node ID in its component. Returns ``node`` and ``component``.

    ``edges`` has two non-null bigint columns. Nodes that have only self-loops are omitted.
    Passes alternate the large-star step of Kiveris et al. (2014) with merging within partitions, at most
    ``chunk_edges`` at a time, so the number of passes is logarithmic in the length of the longest chain.
    """
    links = edges.toDF("node", "parent")
    checkpointer = IterationCheckpointer()
    while True:
        # Merging before the shuffle leaves a high-degree node one link per task, so no task receives all its edges.
        repartitioned = _merge_within_partitions(links, chunk_edges).repartition("node")
        links = checkpointer.store(_merge_within_partitions(repartitioned, chunk_edges))
        labels = (
            links.select(F.explode(F.array("node", "parent")).alias("node"), "parent")
            .groupBy("node")
            .agg(F.min("parent").alias("component"), F.max("parent").alias("rival"))
        )
        if labels.filter(F.col("component") != F.col("rival")).isEmpty():
            return labels.drop("rival")
        parent_labels = labels.select(F.col("node").alias("parent"), "component")
        links = lookup_join(links, parent_labels, "parent").select(
            "node", F.col("component").alias("parent")
        )


def _merge_within_partitions(links: DataFrame, chunk_edges: int) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, n_edges = [], 0
        for batch in batches:
            if n_edges >= chunk_edges:
                yield link_to_component_min(np.concatenate(chunk))
                # Overlap chunks by one edge so that a node spanning the boundary stays connected.
                chunk, n_edges = [chunk[-1][-1:]], 0
            chunk.append(
                np.column_stack([column.to_numpy() for column in batch.columns])
            )
            n_edges += batch.num_rows
        if n_edges:
            yield link_to_component_min(np.concatenate(chunk))

    # Sorting makes the chunks, and therefore the output, deterministic across task retries.
    return links.sortWithinPartitions("node", "parent").mapInArrow(
        merge_partition, "node bigint, parent bigint"
    )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    relative_error: float = 0.001,
    steps_per_pass: int = 6,
    bucket_edges: int = 1_000_000,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, with uniform teleportation.

    ``edges`` has a source, a target and a positive weight, and is read several times. Dangling nodes
    (those without outgoing edges) always teleport. Scores sum to 1, and iteration stops only
    when every score is guaranteed to be within ``relative_error`` of its true value.

    The edges are written once, bucketed by source, so each step shuffles only scores. A source with more
    than ``bucket_edges`` edges is salted, and its score is replicated for each salt value.
    """
    edges = edges.toDF("source", "target", "weight")
    node_type = edges.schema["source"].dataType.simpleString()
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("source")
    ).distinct()
    n_parts = F.ceil(F.count("*") / bucket_edges).alias("n_parts")
    source_stats = edges.groupBy("source").agg(F.sum("weight").alias("total"), n_parts)
    transition_prob = damping * F.col("weight") / F.col("total")
    salt = F.pmod(F.xxhash64("target"), "n_parts")
    transitions = lookup_join(edges, source_stats, "source").select(
        "source", salt, "target", transition_prob, F.lit(None)
    )
    # A zero-weight self-loop keeps each node in the result and carries its previous score and salt count.
    self_loops = nodes.join(source_stats, "source", "left").select(
        "source", F.lit(0), "source", F.lit(0.0), "n_parts"
    )
    column_types = {
        "source": node_type,
        "part": "bigint",
        "target": node_type,
        "share": "double",
        "n_parts": "bigint",
    }
    edge_store = BucketedFolder(
        Location(edges.sparkSession, new_scratch_path(edges.sparkSession, "edges")),
        ", ".join(map(" ".join, column_types.items())),
        ["source", "part"],
        min(
            edges.count() // bucket_edges + 1,
            BucketedFolder.most_buckets(edges.sparkSession),
        ),
    )
    edge_store.write(
        transitions.union(self_loops.fillna(1, ["n_parts"])).toDF(*column_types)
    )
    links = edge_store.read()

    score = F.col("score")
    delta = F.col("score") - F.col("previous")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("part")
    scores = links.filter(F.col("share") == 0).select(
        "source", "n_parts", F.lit(1.0).alias("score")
    )
    teleport = 1 - damping
    checkpointer = IterationCheckpointer()
    while True:
        for _ in range(steps_per_pass):
            scores = (
                links.join(
                    scores.select("source", "score", all_salts), ["source", "part"]
                )
                .groupBy(F.col("target").alias("node"))
                .agg(
                    (teleport + F.sum(score * F.col("share"))).alias("score"),
                    F.max(F.when(F.col("share") == 0, score)).alias("previous"),
                    F.max("n_parts").alias("n_parts"),
                )
                .withColumnRenamed("node", "source")
            )
        scores = checkpointer.store(scores)
        total, min_delta, mean_delta, max_delta = scores.agg(
            F.sum(score), F.min(delta), F.avg(delta), F.max(delta)
        ).first()
        # Any positive teleport term has a fixed point proportional to the true scores. The previous scores are the
        # exact fixed point for a per-node term of `teleport - delta`, so its range bounds every node's error.
        if total is None or max_delta - min_delta <= relative_error * (
            teleport - max_delta
        ):
            edge_store.location.remove()
            return scores.select(
                F.col("source").alias("node"), (score / F.lit(total)).alias("score")
            )
        # Adjusting the teleport term to keep the total constant removes the slowest-decaying error component.
        teleport -= mean_delta


def find_ancestor_paths(
    nodes: DataFrame, node: str, parent: str, hops_per_pass: int = 3
) -> DataFrame:
    """Find each node's ancestors by following parent links. Returns the node, ``path`` and ``root``.

    ``path`` lists the node and then its ancestors, each once even in a cycle. ``root`` is the last of
    them if that has a null parent; it is null if the links form a cycle or reference a missing node. Each pass
    concatenates known paths (pointer jumping), so path length grows geometrically.
    """
    path = F.col("path")
    next_ancestor = F.col("_next")
    checkpointer = IterationCheckpointer()
    paths = nodes.select(
        node,
        F.array(node).alias("path"),
        F.when(F.col(parent).isNull(), F.col(node)).alias("root"),
        F.col(parent).alias("_next"),
    )
    while True:
        ancestor_paths = paths.toDF("_next", "_more", "_root", "_after")
        for _ in range(hops_per_pass):
            joined = lookup_join(paths, ancestor_paths, "_next", "left")
            extended = joined.withColumn(
                "path", F.coalesce(F.array_union(path, "_more"), path)
            )
            paths = extended.select(
                node,
                path,
                F.coalesce("root", "_root").alias("root"),
                F.when(~F.array_contains(path, F.col("_after")), F.col("_after")).alias(
                    "_next"
                ),
            )
        paths = checkpointer.store(paths)
        if paths.filter(next_ancestor.isNotNull()).isEmpty():
            return paths.drop("_next")
