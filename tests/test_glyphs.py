"""Image-folder jobs on a small made-up tree of PNG files built by the test."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkstone.functions.png_write import gray_png
from inkstone.plans import glyphs
from tests.test_png import encode


@pytest.fixture(scope="module")
def files(spark):
    rng = np.random.default_rng(0)
    rows = []

    def add(path, data):
        rows.append((path, dt.datetime(2026, 3, 2), len(data), data))

    for folder in ["A", "O", "0", "#", "$", "&", "@", "a", "B "]:
        for k in range(2):
            img = rng.integers(0, 256, size=(28, 28)).astype(np.uint8)
            add(f"/data/glyphs/train/{folder}/f{k}.png", gray_png(img, 28, 28))
    rgb = rng.integers(0, 256, size=(40, 32, 3)).astype(np.uint8)
    add("/data/glyphs/test/Z/rgb.PNG", encode(rgb, 2, [0, 1, 2, 3, 4]))
    add("/data/glyphs/test/Z/copy.png", rows[0][3])
    add("/data/glyphs/test/Z/broken.png", rows[1][3][:40])  # made up for the test: a cut-off file
    add("/data/glyphs/test/Z/empty.png", b"")
    add("/data/glyphs/test/misc/notes.txt", b"made up for the test")
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def test_labels_and_unknown_folders(files):
    labels = {r["folder"]: r["label"] for r in glyphs.labelled_files(files.select("path")).collect()}
    assert labels == {"A": 0, "O": 14, "0": 14, "#": 36, "$": 37, "&": 38, "@": 35, "Z": 25}
    unknown = {(r["split"], r["folder"]): r["files"] for r in glyphs.unknown_folders(files).collect()}
    assert unknown == {("train", "a"): 2, ("train", "B "): 2, ("test", "misc"): 1}


def test_decode_and_quarantine(files):
    decoded = {r["path"]: r for r in glyphs.decoded_images(files).collect()}
    assert len(decoded) == 20
    rgb = decoded["/data/glyphs/test/Z/rgb.PNG"]
    assert (rgb["height"], rgb["width"], rgb["channels"]) == (40, 32, 3)
    bad = {r["path"] for r in glyphs.decode_quarantine(files).collect()}
    assert bad == {"/data/glyphs/test/Z/broken.png", "/data/glyphs/test/Z/empty.png", "/data/glyphs/test/misc/notes.txt"}


def test_samples_are_32_by_32_in_unit_range(files):
    samples = glyphs.glyph_samples(files).collect()
    assert len(samples) == 7 * 2 + 2
    for r in samples:
        assert len(r["pixels"]) == 1024 and 0 <= min(r["pixels"]) and max(r["pixels"]) <= 1


def test_duplicates(files):
    groups = glyphs.duplicate_groups(files).collect()
    assert len(groups) == 1
    g = groups[0]
    assert g["files"] == 2 and g["cross_split"] and g["labels"] == [0, 25]
    assert g["first_path"] == "/data/glyphs/test/Z/copy.png"


def test_publish_parse_round_trip(files):
    samples = glyphs.glyph_samples(files).where(F.col("split") == "train")
    batches = glyphs.feed_batches(samples, batch_size=4).orderBy("batch_id").collect()
    assert [b["n"] for b in batches] == [4, 4, 4, 2]
    # Folder order is by code point: # $ & 0 @ A O.
    assert batches[0]["labels"] == [36, 36, 37, 37]
    assert '"label":36}' in batches[0]["value"] and batches[0]["value"].startswith('{"0":{"feature0":')
    same = glyphs.roundtrip(samples, batch_size=4).collect()
    assert len(same) == 14 and all(r["same"] for r in same)


def test_epoch_expansion(files):
    samples = glyphs.glyph_samples(files).where(F.col("split") == "train")
    rows = glyphs.repeat_epochs(glyphs.feed_batches(samples, batch_size=4), 3).collect()
    assert sorted((r["epoch"], r["batch_id"]) for r in rows) == [(e, b) for e in range(3) for b in range(4)]


def test_fused_sample_path_equals_the_composed_steps(files):
    from inkstone.functions.pixels import resize_udf, scale_unit

    fused = {r["path"]: r["pixels"] for r in glyphs.glyph_samples(files).collect()}
    gray = glyphs.gray_images(glyphs.decoded_images(glyphs.labelled_files(files.select("path", "content"))))
    resized = resize_udf(32, 32)(F.col("gray"), F.col("height"), F.col("width"), F.lit(1))
    composed = {r["path"]: r["p"] for r in gray.select("path", scale_unit(resized).alias("p")).collect()}
    assert fused == composed


def test_feed_samples_are_gathered_as_numbers(spark):
    numbered = spark.range(1, 131).select(F.col("id").alias("rank"), F.lit(3).alias("label"), F.array(F.lit(0.5), F.col("id") / 256).alias("pixels"))
    batches = glyphs.batch_lines(numbered, 64)
    written, gathered = batches._jdf.queryExecution().optimizedPlan().toString().split("Aggregate", 1)
    assert "feature0" in written and "feature0" not in gathered
    last = batches.where("batch_id = 2").first()
    assert (last.n, last.labels) == (2, [3, 3])
    assert last.value == '{"0":{"feature0":0.5,"feature1":0.50390625,"label":3},"1":{"feature0":0.5,"feature1":0.5078125,"label":3}}'
