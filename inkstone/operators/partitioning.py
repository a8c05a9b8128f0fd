"""Partitioning helpers for compute-heavy Python stages."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it has fewer partitions than that.

    A table stored as one large row group scans as one task, which would leave image decoding or network
    passes on a single core; a table that already scans wide is returned unchanged, so no shuffle is added. The
    partitions of a plan with a shuffle are only known once it has run, so its rows are spread without asking.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    if any(step in plan for step in ("Aggregate", "Join", "Window", "Sort", "Repartition")) or df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
