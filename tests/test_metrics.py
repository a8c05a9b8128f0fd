"""Classification metrics on hand-sized cases, and the driver-side metric helper against the Spark one."""

import pytest
from pyspark.sql import functions as F

from inkstone.operators.metrics import class_counts, dense_confusion, metrics_from_counts
from inkstone.operators.model_jobs import metrics_from_cells


def test_golden_macro_metrics(spark):
    pairs = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 3), (2, 1)]
    df = spark.createDataFrame([(1, lab, pred, 0.5) for lab, pred in pairs], "g int, label int, prediction int, loss double")
    m = metrics_from_counts(class_counts(df, ["g"]), ["g"]).first()
    assert m["n"] == 6
    assert m["accuracy"] == pytest.approx(0.5)
    assert m["precision"] == pytest.approx(0.333333, abs=1e-6)
    assert m["recall"] == pytest.approx(0.291667, abs=1e-6)
    assert m["f1"] == pytest.approx(0.311111, abs=1e-6)
    assert m["loss"] == pytest.approx(0.5)


def test_f1_is_zero_when_nothing_is_right(spark):
    df = spark.createDataFrame([(1, 0, 1, 1.0), (1, 1, 0, 1.0)], "g int, label int, prediction int, loss double")
    m = metrics_from_counts(class_counts(df, ["g"]), ["g"]).first()
    assert m["precision"] == 0 and m["recall"] == 0 and m["f1"] == 0


def test_driver_metrics_match_spark(spark):
    rows = [(1, (i * 7) % 5, (i * 3) % 6, i / 10) for i in range(40)]
    df = spark.createDataFrame(rows, "g int, label int, prediction int, loss double")
    counts = class_counts(df, [])
    cells = [(r["label"], r["prediction"], r["n"], r["loss_sum"]) for r in counts.collect()]
    local = metrics_from_cells(cells)
    spark_m = metrics_from_counts(counts, []).first()
    for key in ("accuracy", "loss", "precision", "recall", "f1"):
        assert local[key] == pytest.approx(spark_m[key])


def test_dense_confusion_has_every_cell_and_sums_to_rows(spark):
    df = spark.createDataFrame([(7, 1, 2), (7, 1, 2), (7, 38, 0), (8, 5, 5)], "run_id int, label int, prediction int")
    grid = dense_confusion(class_counts(df, ["run_id"], loss=None), ["run_id"])
    per_run = {r["run_id"]: (r["cells"], r["total"]) for r in grid.groupBy("run_id").agg(
        F.count("*").alias("cells"), F.sum("n").alias("total")).collect()}
    assert per_run == {7: (1521, 3), 8: (1521, 1)}
    assert grid.where((F.col("run_id") == 7) & (F.col("label") == 1) & (F.col("prediction") == 2)).first()["n"] == 2
