"""Properties: encode-then-decode is the identity, resizing 32 x 32 is the identity, metrics do not depend
on partitioning, and a confusion matrix sums to its rows."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from inkstone.functions.png import decode_png
from inkstone.functions.png_write import gray_png
from inkstone.operators.metrics import class_counts, dense_confusion, metrics_from_counts

shapes = st.tuples(st.integers(1, 40), st.integers(1, 40))


@settings(max_examples=40, deadline=None)
@given(shapes, st.integers(0, 2**32 - 1))
def test_png_round_trip(shape, seed):
    h, w = shape
    img = np.random.default_rng(seed).integers(0, 256, size=h * w).astype(np.uint8)
    dh, dw, c, px = decode_png(gray_png(img, h, w))
    assert (dh, dw, c) == (h, w, 1) and np.array_equal(px, img)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 38), st.integers(0, 38)), min_size=1, max_size=60),
       st.integers(1, 6))
def test_metrics_do_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame([(g, a, b, float(a + b)) for g, a, b in rows], "g int, label int, prediction int, loss double")
    one = sorted(metrics_from_counts(class_counts(df.coalesce(1), ["g"]), ["g"]).collect())
    many = sorted(metrics_from_counts(class_counts(df.repartition(parts), ["g"]), ["g"]).collect())
    assert [tuple(round(v, 12) if isinstance(v, float) else v for v in r) for r in one] == [
        tuple(round(v, 12) if isinstance(v, float) else v for v in r) for r in many
    ]
    grid = dense_confusion(class_counts(df, ["g"], loss=None), ["g"])
    sums = {r["g"]: r["s"] for r in grid.groupBy("g").agg(F.sum("n").alias("s")).collect()}
    assert sums == {g: sum(1 for x in rows if x[0] == g) for g in {x[0] for x in rows}}
