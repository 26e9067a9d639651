"""Tiled pairwise comparison within groups, so that no task holds more than two slices of a group."""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwright.operators.joins import lookup_join
from tillwright.sources.scratch import materialize


def compare_in_tiles(
    df: DataFrame,
    keys: Sequence[str],
    row_weight: Column,
    slice_weight: int,
    compare: Callable[[pa.Table, pa.Table | None], pa.Table],
    schema: str,
) -> DataFrame:
    """Compare each pair of rows with equal ``keys`` in exactly one tile if their ``band`` differs by at most 1.

    Pairs of ``passive`` rows are skipped. Each band is hash-partitioned by ``id`` into slices whose ``row_weight``
    sums to about ``slice_weight``. ``compare`` receives two non-empty slices, of which only the first can be
    passive, or one slice and None for a self-comparison. ``df`` is read twice.
    """
    passive = F.col("passive")
    slice_id = F.col("_slice")
    partner_id = F.col("_partner")
    by_band = Window.partitionBy(*keys).orderBy("band")

    def count_slices(condition: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(condition, row_weight)) / slice_weight),
            F.count_if(condition),
        )

    def count_slices_up_to(count_col: str, band_offset: int) -> Column:
        return F.zeroifnull(
            F.sum(count_col).over(
                by_band.rangeBetween(Window.unboundedPreceding, band_offset)
            )
        )

    def build_slice_ranges(count_col: str) -> Column:
        bounds = {
            "first_near": count_slices_up_to(count_col, -2),
            "first": count_slices_up_to(count_col, -1),
            "end": count_slices_up_to(count_col, 1),
        }
        return F.struct(
            F.col(count_col).alias("n"),
            *(bound.alias(name) for name, bound in bounds.items())
        )

    def assign_slice(ranges: Column) -> Column:
        return ranges["first"] + F.pmod(F.xxhash64("id"), ranges["n"])

    def list_slice_ids(start: Column, end: Column) -> Column:
        return F.when(start < end, F.sequence(start, end - 1)).otherwise(
            F.array().cast("array<bigint>")
        )

    band_sizes = df.groupBy(*keys, "band").agg(
        F.count_if(~passive).alias("_n_active"),
        count_slices(~passive).alias("_active"),
        count_slices(passive).alias("_idle"),
    )
    # Materialize so Spark knows the slice plan's size and broadcasts it if small, instead of shuffling the wide rows.
    slice_plan = materialize(
        band_sizes.withColumns(
            {name: build_slice_ranges(name) for name in ("_active", "_idle")}
        )
    )
    # Active slices are numbered from 0 upwards, and passive ones from -1 downwards.
    active_ranges = F.col("_active")
    passive_ranges = F.col("_idle")
    active_partners = list_slice_ids(active_ranges.first_near, active_ranges.end)
    passive_partners = list_slice_ids(-passive_ranges.end, -passive_ranges.first_near)
    tiled = (
        lookup_join(df, slice_plan, [*keys, "band"])
        .withColumn(
            "_slice",
            F.when(passive, -1 - assign_slice(passive_ranges)).otherwise(
                assign_slice(active_ranges)
            ),
        )
        .withColumn(
            "_partner",
            F.explode(
                F.when(passive, active_partners).otherwise(
                    F.concat(active_partners, passive_partners)
                )
            ),
        )
        .where((slice_id != partner_id) | (F.col("_n_active") > 1))
        .select(
            *df.columns,
            slice_id,
            F.least(slice_id, partner_id).alias("_left"),
            F.greatest(slice_id, partner_id).alias("_right")
        )
    )
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def compare_slices(tile: pa.Table) -> pa.Table:
        if tile["_left"][0] == tile["_right"][0]:
            return compare(tile, None)
        left, right = (
            tile.filter(pc.equal(tile["_slice"], tile[side]))
            for side in ("_left", "_right")
        )
        return compare(left, right) if len(left) and len(right) else empty_result

    return tiled.groupBy(*keys, "_left", "_right").applyInArrow(compare_slices, schema)
