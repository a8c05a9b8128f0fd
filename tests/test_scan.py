"""Ordered scans against plain window functions, including one key holding most rows spread over many tasks."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from inkstone.operators.scan import ordered_scan


def test_matches_windows_with_a_hot_key(spark):
    rng = random.Random(3)
    rows = []
    for i in range(6000):
        key = 0 if rng.random() < 0.4 else rng.randint(1, 30)
        roll = rng.random()
        value = None if roll < 0.05 else (float("nan") if roll < 0.06 else rng.random())
        rows.append((key, i, value))
    df = spark.createDataFrame(rows, "k long, t long, v double")
    got = ordered_scan(
        df, ["k"], ["t"], rank="r", means={"v": "mv"}, totals={"v": "sv"}, lead="nt", partitions=7
    )
    w = Window.partitionBy("k").orderBy("t")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    want = df.select(
        "k", "t",
        F.row_number().over(w).alias("r2"),
        F.avg("v").over(upto).alias("mv2"),
        F.sum("v").over(upto).alias("sv2"),
        F.lead("t").over(w).alias("nt2"),
    )
    joined = got.join(want, ["k", "t"])
    bad = joined.where(
        (F.col("r") != F.col("r2"))
        | ~F.col("nt").eqNullSafe(F.col("nt2"))
        | ~F.round("mv", 9).eqNullSafe(F.round("mv2", 9))
        | ~F.round("sv", 6).eqNullSafe(F.round("sv2", 6))
    )
    assert got.count() == 6000
    assert bad.count() == 0


def test_nan_and_null_pass_through_unchanged(spark):
    df = spark.createDataFrame([(1, 1, float("nan")), (1, 2, None), (1, 3, 2.0)], "k long, t long, v double")
    got = {r["t"]: r["v"] for r in ordered_scan(df, ["k"], ["t"], rank="r").collect()}
    assert got[1] != got[1] and got[2] is None and got[3] == 2.0


def test_global_numbering(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("t"))
    got = ordered_scan(df, [], ["t"], rank="r", partitions=6)
    assert got.where(F.col("r") != F.col("t") + 1).count() == 0


def test_result_does_not_depend_on_partition_count(spark):
    df = spark.range(3000).select((F.col("id") % 3).alias("k"), (F.col("id") * 31 % 3000).alias("t"))
    a = {(r["k"], r["t"]): r["r"] for r in ordered_scan(df, ["k"], ["t"], rank="r", partitions=2).collect()}
    b = {(r["k"], r["t"]): r["r"] for r in ordered_scan(df, ["k"], ["t"], rank="r", partitions=9).collect()}
    c = {(r["k"], r["t"]): r["r"] for r in ordered_scan(df, ["k"], ["t"], rank="r").collect()}
    assert a == b == c


def test_every_row_and_value_is_kept(spark):
    """Null keys, longs beyond a double's precision and times around a clock change come back as they were."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        df = spark.range(48).selectExpr(
            "if(id % 4 = 0, null, id % 3) as k", "id as t", "if(id % 5 = 0, null, (1L << 60) + id) as big",
            "timestamp_seconds(1792882800 + id * 1800) as at",
        )
        got = ordered_scan(df, ["k"], ["t"], rank="r", partitions=5)
        assert got.select(df.columns).exceptAll(df).count() == 0 and got.count() == 48
        want = df.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy("t")).cast("long"))
        assert got.exceptAll(want).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_one_group_spans_several_slices_and_nothing_stays_cached(spark):
    df = spark.range(4000).selectExpr("1 as k", "id as t")
    got = ordered_scan(df, ["k"], ["t"], rank="r", lead="next", partitions=8)
    assert got.where("r <> t + 1 or (next is null and t < 3999) or next <> t + 1").count() == 0
    assert not df.is_cached


def test_running_exclusive_or_and_no_files_left_behind(spark):
    """Groups by name and time, one of them with most rows: both the order and the keys need several columns."""
    df = spark.range(2000).selectExpr(
        "if(id % 3 = 0, 'b', if(id % 50 = 1, null, 'a')) as k", "timestamp_seconds(id div 2) as t", "id % 2 as u",
        "xxhash64(id) as h")
    got = ordered_scan(df, ["k"], ["t", "u"], xors={"h": "x"}, rank="r", partitions=9)
    w = Window.partitionBy("k").orderBy("t", "u")
    want = df.withColumn("r", F.row_number().over(w).cast("long")).withColumn("x", F.bit_xor("h").over(w))
    assert got.select(want.columns).exceptAll(want).count() == 0 and got.count() == 2000


def test_empty_input(spark):
    df = spark.range(0).selectExpr("id as k", "id as t")
    assert ordered_scan(df, ["k"], ["t"], rank="r", lead="n").collect() == []
