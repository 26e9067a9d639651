"""Column profiling and key integrity checks.

Quantiles are computed on a numeric *measure* of each value: the value itself for numbers, epoch
microseconds for timestamps, epoch days for dates, and the length in code points for strings.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tillwright.functions.money import finite_or_null
from tillwright.functions.times import to_epoch_micros
from tillwright.sources.scratch import materialize
from tillwright.sources.tables import create_small_dataframe

# 2**14 registers: a standard error of 0.8% in about 16 kB.
HLL_BITS = 14


def _to_numeric(field: StructField) -> Column:
    value = F.col(field.name)
    match field.dataType:
        case StringType():
            value = F.length(value)
        case TimestampNTZType():
            value = to_epoch_micros(value)
        case TimestampType():
            value = F.unix_micros(value)
        case DateType():
            value = F.unix_date(value)
        case FloatType() | DoubleType():
            value = finite_or_null(value)
    return value.cast("double")


def approximate_profile(
    df: DataFrame, percents: Sequence[int], accuracy: int = 500
) -> DataFrame:
    """Profile every column in a single scan, shuffling only small sketches.

    Returns ``column_name``, exact ``n_rows`` and ``n_nulls``, ``approx_distinct``, exact ``min_value``
    and ``max_value``, and ``p<percent>`` percentiles with a relative rank error of at most ``1 / accuracy``.
    """
    probabilities = [percent / 100 for percent in percents]

    def summarize_column(name: str) -> Column:
        value = F.col(name)
        measure = F.col(f"_measure_{name}")
        hll_sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), HLL_BITS
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(value.isNull()).alias("n_nulls"),
            F.hll_sketch_estimate(hll_sketch).alias("approx_distinct"),
            F.min(measure).alias("min_value"),
            F.max(measure).alias("max_value"),
            F.percentile_approx(measure, probabilities, accuracy).alias("_quantiles"),
        )

    measures_df = df.withColumns(
        {f"_measure_{field.name}": _to_numeric(field) for field in df.schema}
    )
    stats_df = measures_df.agg(
        F.array(*map(summarize_column, df.columns)).alias("_columns")
    ).select(F.inline("_columns"))
    percentile_cols = {
        f"p{percent}": F.col("_quantiles")[index]
        for index, percent in enumerate(percents)
    }
    return stats_df.withColumns(percentile_cols).drop("_quantiles")


def exact_profile(
    df: DataFrame, percents: Sequence[int], n_bins: int = 16_384
) -> DataFrame:
    """Profile every column exactly, without sorting its values or collecting them to the driver.

    Returns ``column_name``, ``n_rows``, ``n_nulls``, ``n_distinct``, ``min_value``, ``max_value`` and
    ``p<percent>``: the smallest measure with at least that percentage of the measures at or below it.
    """

    def to_value_struct(index: int, field: StructField) -> Column:
        value = F.col(field.name)
        measure = _to_numeric(field)
        # Shuffle the string form only when the measure alone cannot distinguish two values.
        if (
            isinstance(field.dataType, StringType)
            or getattr(field.dataType, "precision", 0) > 15
        ):
            text = value.cast("string")
        else:
            text = F.when(F.abs(measure) < 2.0**53, None).otherwise(
                value.cast("string")
            )
        return F.struct(
            F.lit(index).alias("column"), measure.alias("measure"), text.alias("text")
        )

    unpivoted = df.select(
        F.inline(
            F.array(
                *(
                    to_value_struct(index, field)
                    for index, field in enumerate(df.schema)
                )
            )
        )
    )
    is_not_null = F.col("measure").isNotNull() | F.col("text").isNotNull()
    value_counts = unpivoted.groupBy("column", "measure", "text").agg(
        F.count("*").alias("n")
    )
    value_counts = materialize(
        value_counts.select("column", "measure", "n", is_not_null.alias("is_value"))
    )
    summaries = value_counts.groupBy("column").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("is_value"), 0).otherwise(F.col("n"))).alias("n_nulls"),
        F.count_if("is_value").alias("n_distinct"),
        F.min("measure").alias("low"),
        F.max("measure").alias("high"),
        F.sum(F.when(F.col("measure").isNotNull(), F.col("n"))).alias("n_measures"),
    )
    stats_by_column = {row.column: row for row in summaries.collect()}
    brackets = {
        (col_index, percent): _Bracket(
            row.low, row.high, max(1, -(-row.n_measures * percent // 100))
        )
        for col_index, row in stats_by_column.items()
        for percent in percents
        if row.n_measures
    }
    quantiles = _select_ranks(value_counts, brackets, n_bins)

    def build_row(col_index: int, name: str) -> tuple:
        stats = (
            stats_by_column[col_index][1:6]
            if col_index in stats_by_column
            else (0, 0, 0, None, None)
        )
        return (
            name,
            *stats,
            *(quantiles.get((col_index, percent)) for percent in percents),
        )

    double_fields = ", ".join(
        f"{name} double"
        for name in ("min_value", "max_value", *(f"p{p}" for p in percents))
    )
    schema = f"column_name string, n_rows bigint, n_nulls bigint, n_distinct bigint, {double_fields}"
    return create_small_dataframe(
        df.sparkSession, [build_row(*entry) for entry in enumerate(df.columns)], schema
    )


class _Bracket(NamedTuple):
    """A search interval from ``low`` to ``high``, and the 1-based ``rank`` of the target measure within it."""

    low: float
    high: float
    rank: int


def _select_ranks(
    value_counts: DataFrame, initial_brackets: Mapping[tuple, _Bracket], n_bins: int
) -> dict[tuple, float]:
    """Find the measure at each target rank by iteratively narrowing its bracket to one histogram bin.

    Each pass shuffles at most ``n_bins`` rows per bracket and task, and collects one row per bracket.
    """
    brackets = dict(initial_brackets)
    measure = F.col("measure")
    low = F.col("low")
    high = F.col("high")
    range_keys = ["column", "low", "high"]
    while unresolved := [
        (*key, *bracket)
        for key, bracket in brackets.items()
        if bracket.low < bracket.high
    ]:
        schema = "column int, percent int, low double, high double, rank bigint"
        targets = create_small_dataframe(value_counts.sparkSession, unresolved, schema)
        bins = (
            value_counts.join(
                F.broadcast(targets.select(range_keys).distinct()), "column"
            )
            .filter(measure.between(low, high))
            .groupBy(
                *range_keys,
                F.floor((measure - low) / (high - low) * n_bins).alias("bin"),
            )
            .agg(
                F.sum("n").alias("n"),
                F.min(measure).alias("least"),
                F.max(measure).alias("most"),
            )
            .withColumn(
                "n_below",
                F.sum("n").over(Window.partitionBy(*range_keys).orderBy("bin"))
                - F.col("n"),
            )
        )
        ranked = bins.join(F.broadcast(targets), range_keys).withColumn(
            "rank", F.col("rank") - F.col("n_below")
        )
        for row in ranked.filter(F.col("rank").between(1, F.col("n"))).collect():
            brackets[row.column, row.percent] = _Bracket(row.least, row.most, row.rank)
    return {key: bracket.low for key, bracket in brackets.items()}


def find_frequent_keys(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Find values that make up at least ``share`` of a column's non-null rows, in one scan with fixed memory.

    Returns ``column_name``, ``key_id``, ``approx_rows`` and ``n_values``. The columns must have the same
    type. The estimation error is at most a tenth of ``share``, so values slightly below it may be included.
    """
    # The sketch's error is at most 3.5 / n_counters of the rows processed.
    n_counters = round(40 / share)
    max_keys = round(2 / share)

    def summarize_column(name: str) -> Column:
        top_k = F.expr(
            f"approx_top_k(`{name}`, {max_keys}, {n_counters}) FILTER (WHERE `{name}` IS NOT NULL)"
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            top_k.alias("top"),
            F.count(name).alias("n_values"),
        )

    return (
        df.agg(F.array(*map(summarize_column, columns)).alias("_columns"))
        .select(F.inline("_columns"))
        .select(
            "column_name", F.inline("top").alias("key_id", "approx_rows"), "n_values"
        )
        .filter(F.col("approx_rows") >= 0.75 * share * F.col("n_values"))
    )


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the non-null keys that occur in more than one row, with their ``n_rows``."""
    counts = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("n_rows"))
    )
    return counts.filter(F.col("n_rows") > 1)


def find_orphaned_keys(df: DataFrame, key: str, parent_keys: DataFrame) -> DataFrame:
    """Return non-null ``key`` values missing from the single-column ``parent_keys``, with their ``n_rows``."""
    counts = df.dropna(subset=[key]).groupBy(key).agg(F.count("*").alias("n_rows"))
    return counts.join(parent_keys.toDF(key).distinct(), key, "left_anti")
