"""Stored checkpoints: completeness, refusing incomplete tags, and restoring weights in chunk order."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkstone.functions.layout import TENSORS, expected_chunks, parameter_count
from inkstone.plans.checkpoints import IncompleteCheckpoint, inventory, load_checkpoint, parameter_chunks


def test_layout_counts():
    assert parameter_count() == 548263
    assert len(expected_chunks()) == 73


def test_incomplete_tag_is_refused(spark, sf001):
    ckpt = spark.read.parquet(f"{sf001}/checkpoint_tensors.parquet")
    with pytest.raises(IncompleteCheckpoint):
        parameter_chunks(ckpt, "glyph-cnn", "epoch-6-batch-1000")
    with pytest.raises(IncompleteCheckpoint):
        parameter_chunks(ckpt, "glyph-cnn", "no-such-tag")


def test_restored_tensors_follow_chunk_order(spark, sf001):
    ckpt = spark.read.parquet(f"{sf001}/checkpoint_tensors.parquet")
    got = {r["tensor"]: r for r in load_checkpoint(ckpt).collect()}
    assert set(got) == {name for name, _ in TENSORS}
    for name, shape in TENSORS:
        assert got[name]["length"] == int(np.prod(shape)) == len(got[name]["values"])
    rows = ckpt.where("tag = 'epoch-5' AND tensor = 'fc1.weight' AND chunk = 3").first()
    assert got["fc1.weight"]["values"][3 * 8192 : 4 * 8192] == pytest.approx(list(rows["value"]), rel=0, abs=0)


def test_wrong_shape_makes_a_tag_incomplete(spark, sf001):
    ckpt = spark.read.parquet(f"{sf001}/checkpoint_tensors.parquet").where("tag = 'epoch-5'")
    bent = ckpt.withColumn("shape", F.when(F.col("tensor") == "fc2.bias", F.array(F.lit(40))).otherwise(F.col("shape")))
    assert inventory(ckpt).first()["complete"]
    assert not inventory(bent).first()["complete"]
