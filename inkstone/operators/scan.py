"""Ranks, running totals and next values within ordered groups, without giving any group to a single task.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task, so one hot run or one
global ordering becomes a straggler. Here the order of ``keys + order`` is cut into slices at fixed split points,
so a big group spans many slices. Windows run within each slice. Only groups that lie across a split point need
more: a table of at most two rows per slice holds what they had before each slice, and is added on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

_SLICE = "_scan_slice"
#: Sampled rows per split point. More make the slices more even.
SAMPLE_PER_SLICE = 10


def _fields(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """The columns as values that can be written as literals in the same order; times become microseconds."""
    return [
        (F.unix_micros(c) if isinstance(df.schema[c].dataType, TimestampType) else F.col(c)).alias(f"f{i}")
        for i, c in enumerate(columns)
    ]


def split_points(df: DataFrame, columns: Sequence[str], slices: int) -> list[tuple]:
    """Up to ``slices - 1`` different tuples that cut ``df``, ordered by ``columns``, into even parts.

    They come from the rows with the smallest hashes: a random choice, yet the same one however ``df`` is partitioned.
    """
    values = df.select(*_fields(df, columns))
    sample = values.orderBy(F.xxhash64(*values.columns)).limit(slices * SAMPLE_PER_SLICE)
    ordered = sorted(map(tuple, sample.collect()), key=lambda row: [(v is not None, v != v, v) for v in row])
    return list(dict.fromkeys(ordered[i * len(ordered) // slices] for i in range(1, slices) if ordered))


def _literal(df: DataFrame, columns: Sequence[str], points: list[tuple]) -> Column:
    kinds = df.limit(0).select(*_fields(df, columns)).schema
    return F.array(*[F.struct(*[F.lit(v).cast(k.dataType).alias(k.name) for v, k in zip(p, kinds)]) for p in points])


def _points_up_to(points: Column, count: int, row: Column) -> Column:
    """How many of the ordered ``points`` are at or below the row, by binary search."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(count.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(points, at + step - 1) <= row, at + step).otherwise(at))


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    rank: str | None = None,
    means: dict[str, str] | None = None,
    totals: dict[str, str] | None = None,
    xors: dict[str, str] | None = None,
    lead: str | None = None,
    sample: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ordered-group columns to ``df``; every row is kept, rows with null keys form groups of their own.

    - ``rank``: name of a 1-based row number within each ``keys`` group in ``order`` (``keys`` may be empty for
      one global numbering). Ties in ``order`` are broken arbitrarily, so give a unique order for stable ranks.
    - ``means``: ``{source: output}`` running mean of ``source`` over rows 1..this; nulls are skipped and a NaN
      makes this and every later mean NaN.
    - ``totals``: ``{source: output}`` running sum (nulls skipped, NaN propagates).
    - ``xors``: ``{source: output}`` running exclusive-or of whole numbers without nulls.
    - ``lead``: name of a column holding the next row's value of the first ``order`` column in the group, null on
      the group's last row.

    - ``sample``: a table to find the split points in, with the columns of ``keys`` and ``order``, if reading it costs
      less than working out ``df``. The split points only decide how evenly the work is shared out.

    The split points are found by one small job when this is called.
    """
    spark = df.sparkSession
    keys, order = list(keys), list(order)
    means, totals, xors = dict(means or {}), dict(totals or {}), dict(xors or {})
    sources = list(dict.fromkeys([*means, *totals]))
    slices = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    points = split_points(df if sample is None else sample, [*keys, *order], slices)
    place = F.struct(*_fields(df, [*keys, *order]))
    borders = _literal(df, [*keys, *order], points)
    rows = df.withColumn(_SLICE, _points_up_to(borders, len(points), place) if points else F.lit(0)).repartition(_SLICE, *keys)

    own = Window.partitionBy(_SLICE, *keys).orderBy(*order)
    upto = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.select(
        "*",
        F.row_number().over(own).cast("long").alias("_rank"),
        *[F.sum(F.col(c).cast("double")).over(upto).alias(f"_sum_{c}") for c in sources],
        *[F.count(c).over(upto).alias(f"_count_{c}") for c in sources],
        *[F.bit_xor(c).over(upto).alias(f"_xor_{c}") for c in xors],
        *([F.lead(order[0]).over(own).alias("_lead")] if lead else []),
    )
    slice_totals = rows.groupBy(_SLICE, *keys).agg(
        F.count("*").alias("_rank"),
        # Needs every column, so Spark shuffles the rows once for both tables and works out ``df`` only once.
        F.max(F.xxhash64(*df.columns)).alias("_whole"),
        F.min(order[0]).alias("_first"),
        *[F.sum(F.col(c).cast("double")).alias(f"_sum_{c}") for c in sources],
        *[F.count(c).alias(f"_count_{c}") for c in sources],
        *[F.bit_xor(c).alias(f"_xor_{c}") for c in xors],
    )
    by_slice = Window.partitionBy(*keys).orderBy(_SLICE)
    before = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    spread = slice_totals.withColumn("_slices", F.count("*").over(Window.partitionBy(*keys))).where("_slices > 1 and _whole is not null")
    offsets = spread.select(
        F.col(_SLICE).alias("_o_slice"),
        *[F.col(k).alias(f"_o_key_{k}") for k in keys],
        F.sum("_rank").over(before).alias("_o_rank"),
        F.lead("_first").over(by_slice).alias("_o_lead"),
        *[F.sum(f"_sum_{c}").over(before).alias(f"_o_sum_{c}") for c in sources],
        *[F.sum(f"_count_{c}").over(before).alias(f"_o_count_{c}") for c in sources],
        *[F.bit_xor(f"_xor_{c}").over(before).alias(f"_o_xor_{c}") for c in xors],
    )
    same_group = F.col(_SLICE) == F.col("_o_slice")
    for k in keys:
        same_group &= F.col(k).eqNullSafe(F.col(f"_o_key_{k}"))
    joined = local.join(F.broadcast(offsets), same_group, "left")

    def total(c: str):
        return F.coalesce(F.col(f"_sum_{c}") + F.col(f"_o_sum_{c}"), F.col(f"_sum_{c}"), F.col(f"_o_sum_{c}"))

    def added(name: str) -> Column:
        return F.col(f"_{name}") + F.coalesce(F.col(f"_o_{name}"), F.lit(0))

    return joined.select(
        *df.columns,
        *([added("rank").alias(rank)] if rank else []),
        *[total(c).alias(name) for c, name in totals.items()],
        *[F.try_divide(total(c), added(f"count_{c}")).alias(name) for c, name in means.items()],
        *[F.col(f"_xor_{c}").bitwiseXOR(F.coalesce(F.col(f"_o_xor_{c}"), F.lit(0))).alias(name) for c, name in xors.items()],
        *([F.coalesce("_lead", "_o_lead").alias(lead)] if lead else []),
    )
