"""Compute global running totals without shuffling all rows into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seedsift.runtime import materialize


def add_running_totals(
    df: DataFrame, order_by: Sequence[str], sum_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive running total for each of ``sum_exprs``. ``order_by`` must be a unique key.

    Rows are range-partitioned and materialized to keep partition assignments stable. Each partition
    computes its own running totals and adds the totals of all preceding partitions, taken from a
    lookup table with one row per partition.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    partition_totals = partitioned.groupBy("_range").agg(
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = F.struct(
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
            for name in sum_exprs
        )
    )
    with_offsets = partitioned.join(
        F.broadcast(partition_totals.select("_range", offsets.alias("_before"))),
        "_range",
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col("_before")[name] + F.sum(sum_exprs[name]).over(running_window)
        for name in sum_exprs
    }
    return with_offsets.withColumns(running_totals).drop("_range", "_before")
