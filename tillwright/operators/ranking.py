"""Ranking, top-k selection and deduplication by key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.sources.scratch import materialize, temporary_steps

# monotonically_increasing_id stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), every map task keeps
    only its local top ``k`` per group, so skewed groups are reduced before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key, treating nulls as lowest.

    Columns named in ``aggregations`` are instead aggregated over all rows of the key. Unlike a window,
    this reduces each key to one row per map task before the shuffle.
    """
    other_cols = [
        name for name in df.columns if name not in (*keys, *order_by, *aggregations)
    ]
    grouped = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_latest"),
        *(agg.alias(name) for name, agg in aggregations.items()),
    )
    return grouped.select(*keys, "_latest.*", *aggregations).select(*df.columns)


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], weight_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of the integer ``weight_col``. ``order_by`` must define a total order.

    Uses a distributed sort and per-partition offsets, so no single task processes all rows.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    totals = partitioned.groupBy("_range").agg(F.sum(weight_col).alias("_size"))
    offsets = totals.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias(
            "_offset"
        ),
    )
    local_sum = F.sum(weight_col).over(
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result = partitioned.join(F.broadcast(offsets), "_range").withColumn(
        output_col, F.col("_offset") + local_sum - F.col(weight_col)
    )
    return result.select(*df.columns, output_col)


def with_quantile_buckets(
    df: DataFrame, measures: Mapping[str, Column], n_grades: int
) -> DataFrame:
    """Add an exact quantile bucket for each non-null integer measure.

    The bucket is 1 + floor(``n_grades`` * the fraction of rows with a lower value). Only the distinct
    values are sorted to find the bucket boundaries; the input rows are not shuffled.
    """
    n_rows, bucket_cols = df.count(), {}
    values = df.select(
        F.posexplode(F.array(*measures.values())).alias("measure", "value")
    )
    with temporary_steps():
        counts = with_prefix_sum(
            values.groupBy("measure", "value").count(),
            ["measure", "value"],
            "count",
            "before",
        )
        bucket = F.expr(
            f"1 + {n_grades} * (before - measure * {n_rows}L) div {max(n_rows, 1)}"
        ).alias("grade")
        boundaries = sorted(
            counts.groupBy("measure", bucket).agg(F.min("value")).collect()
        )
    for index, (name, value) in enumerate(measures.items()):
        bucket_cols[name] = F.lit(1)
        for _, bucket, lower_bound in (
            row for row in boundaries if row.measure == index
        ):
            bucket_cols[name] = F.when(value >= lower_bound, bucket).otherwise(
                bucket_cols[name]
            )
    return df.withColumns(bucket_cols)


def with_global_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based global row number as ``rank``, using a distributed sort and per-partition offsets."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [0]
    for index in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(index, 0))
    local_index = F.col("_id").bitwiseAND(2**_ROW_BITS - 1)
    return sorted_df.withColumn(
        "rank", F.lit(offsets)[partition_id] + local_index + 1
    ).drop("_id")
