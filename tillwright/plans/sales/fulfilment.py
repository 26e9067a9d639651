"""Order status transition metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.times import HOUR, to_epoch_micros, timedelta_to_micros
from tillwright.operators.ordered import with_lags
from tillwright.plans.loads.order_exports import parse_order_lines
from tillwright.sources.scratch import materialize
from tillwright.sources.tables import read_table


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions between order statuses, with the average hours spent in the previous status.

    Each order's valid export lines are sorted by ``exported_at``, then ``line_id``, and a status starts
    at the first line that reports it. Transitions such as 'shipped' to 'open' indicate upstream errors.
    """
    parsed = parse_order_lines(read_table(spark, data_dir, "order_exports"))
    # Materialize before filtering so the optimizer does not inline the parser into every filter predicate.
    lines = materialize(
        parsed.select(
            "order_id",
            "line_id",
            "status",
            to_epoch_micros("exported_at").alias("at"),
            "reason",
        )
    )
    exported_micros = F.col("at")
    status = F.col("status")
    with_previous_status = with_lags(
        lines.filter("reason IS NULL"),
        ["order_id"],
        exported_micros,
        status,
        ["shown_before"],
        ["line_id"],
    )
    status_changes = with_previous_status.filter(
        ~status.eqNullSafe(F.col("shown_before"))
    )
    transitions = with_lags(
        status_changes,
        ["order_id"],
        exported_micros,
        F.struct(status, exported_micros),
        tiebreak=["line_id"],
    )
    return (
        transitions.filter(F.col("previous").isNotNull())
        .groupBy(
            F.col("previous.status").alias("from_status"), status.alias("to_status")
        )
        .agg(
            F.count("*").alias("n_moves"),
            (
                F.avg(exported_micros - F.col("previous.at"))
                / timedelta_to_micros(HOUR)
            ).alias("avg_hours"),
        )
    )
