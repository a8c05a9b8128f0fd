"""Jobs over labelled image folders: class labels from folder names, decoding, gray conversion, resizing,
normalisation, the 32 x 32 sample table, class balance, duplicate detection and feed publishing.

The folder listing is a table ``path, modification_time, length, content`` as Spark's ``binaryFile`` source
returns it; paths look like ``<root>/<split>/<folder>/<file>``. Folder filters run before any decoding, and
decoding runs in Arrow batches on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkstone.functions.classes import folder_label, symbol_of
from inkstone.functions.pixels import (
    decode_image,
    hwc_to_chw,
    normalize,
    resize_udf,
    sample_udf,
    to_gray,
)
from inkstone.operators.partitioning import spread
from inkstone.operators.scan import ordered_scan
from inkstone.sources.tables import read_table

IMAGE_SIZE = 32
FEED_BATCH_SIZE = 64


def split_of(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -3)


def folder_of(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -2)


def with_folders(files: DataFrame) -> DataFrame:
    """Add ``split``, ``folder`` and ``label`` (null for folders that are not classes)."""
    return files.select(
        "*",
        split_of(F.col("path")).alias("split"),
        folder_of(F.col("path")).alias("folder"),
    ).withColumn("label", folder_label(F.col("folder")))


def labelled_files(files: DataFrame) -> DataFrame:
    """Files in known class folders with their label; files in other folders are dropped."""
    return with_folders(files).where(F.col("label").isNotNull())


def unknown_folders(files: DataFrame) -> DataFrame:
    """``split, folder, files`` for every folder whose name is not a class (compared exactly)."""
    return (
        with_folders(files.select("path"))
        .where(F.col("label").isNull())
        .groupBy("split", "folder")
        .agg(F.count(F.lit(1)).alias("files"))
    )


def decode_files(files: DataFrame) -> DataFrame:
    """All files with ``height, width, channels, pixels`` decoded, or ``error`` for those that do not decode."""
    d = spread(files).select("*", decode_image(F.col("content")).alias("img")).drop("content")
    return d.select(
        *[c for c in d.columns if c != "img"],
        F.col("img.height").alias("height"),
        F.col("img.width").alias("width"),
        F.col("img.channels").alias("channels"),
        F.col("img.pixels").alias("pixels"),
        F.col("img.error").alias("error"),
    )


def decoded_images(files: DataFrame) -> DataFrame:
    return decode_files(files).where(F.col("error").isNull()).drop("error")


def decode_quarantine(files: DataFrame) -> DataFrame:
    """``path, error`` of every file that is empty, cut off, corrupt or not an image."""
    return decode_files(files.select("path", "content")).where(F.col("error").isNotNull()).select("path", "error")


def gray_images(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("gray", to_gray(F.col("pixels"), F.col("channels")))


def shape_check(decoded: DataFrame) -> DataFrame:
    """The normaliser takes 2-D gray or H x W x 1 or 3 channels; anything else is rejected."""
    valid = F.col("channels").isin(1, 3)
    return decoded.select(
        "*", valid.alias("valid"), F.when(~valid, F.lit("channels")).alias("reason")
    )


def normalized_images(decoded: DataFrame, mean: Sequence[float] = (0.5,), std: Sequence[float] = (0.5,)) -> DataFrame:
    expr = normalize(F.col("pixels"), F.col("channels"), mean, std)
    return shape_check(decoded).where(F.col("valid")).select("path", "height", "width", "channels", expr.alias("values"))


def glyph_samples(files: DataFrame, size: int = IMAGE_SIZE, split: str | None = None) -> DataFrame:
    """Known-folder images as ``path, split, folder, label, pixels``: gray, resized to size x size, / 255.

    Folder (and, when given, ``split``) filtering runs before any decoding; pass ``split`` rather than filtering
    the result, since the decoding step keeps later filters above it. Decoding, the luma rule, resizing and
    scaling then run as one Arrow-batched pass per image, the same arithmetic as ``decoded_images``,
    ``gray_images`` and the resize UDF.
    """
    known = labelled_files(files.select("path", "content"))
    if split is not None:
        known = known.where(F.col("split") == split)
    known = spread(known)
    sampled = known.select("path", "split", "folder", "label", sample_udf(size)(F.col("content")).alias("s"))
    return sampled.where(F.col("s.error").isNull()).select(
        "path", "split", "folder", "label", F.col("s.pixels").alias("pixels")
    )


def balance(samples: DataFrame) -> DataFrame:
    per_class = samples.groupBy("split", "label").agg(F.count(F.lit(1)).alias("images"))
    total = F.sum("images").over(Window.partitionBy("split"))
    return per_class.select(
        "split",
        "label",
        symbol_of(F.col("label")).alias("symbol"),
        "images",
        (F.col("images") / total).alias("share"),
    )


def duplicate_groups(files: DataFrame) -> DataFrame:
    """Groups of two or more non-empty files with identical bytes.

    Files are grouped by (SHA-256 of the content, length), so only a 32-byte digest and the path cross the
    shuffle; counts, minimum path and labels aggregate map-side.
    """
    keyed = with_folders(files.where(F.col("length") > 0).select("path", "length", "content")).select(
        F.sha2(F.col("content"), 256).alias("digest"), "length", "path", "split", "label"
    )
    groups = keyed.groupBy("digest", "length").agg(
        F.count(F.lit(1)).alias("files"),
        F.min("path").alias("first_path"),
        F.array_sort(F.collect_list("path")).alias("paths"),
        (F.min("split") != F.max("split")).alias("cross_split"),
        F.array_sort(F.collect_set("label")).alias("labels"),
    )
    return groups.where(F.col("files") >= 2).select(
        "first_path", F.col("files").cast("int").alias("files"), "paths", "cross_split", "labels"
    )


def distinct_contents(files: DataFrame, rsd: float = 0.004) -> DataFrame:
    return files.select(split_of(F.col("path")).alias("split"), "content").groupBy("split").agg(
        F.count(F.lit(1)).alias("files"), F.approx_count_distinct("content", rsd).alias("distinct")
    )


def _sample_json(pixels: Column, label: Column, features: int = 1024) -> Column:
    """``{"feature0":f,...,"feature1023":f,"label":i}`` with the label written as an integer.

    The features become an ordered map from a constant key array, written by ``to_json``; the label is
    appended as an integer.
    """
    names = F.array(*[F.lit(f"feature{i}") for i in range(features)])
    body = F.to_json(F.map_from_arrays(F.slice(names, 1, F.size(pixels)), pixels))
    return F.concat(F.substring_index(body, "}", 1), F.lit(',"label":'), label.cast("int").cast("string"), F.lit("}"))


def in_feed_order(samples: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Samples with their place in the feed as ``rank``, from 1; ``files`` is the listing they were decoded from.

    They are ordered by folder name in code-point order (the alias folder 0 sorts between & and 1), then by path; the
    ranks come from a range-partitioned scan, so no single task sorts everything.
    """
    listing = None if files is None else labelled_files(files)
    return ordered_scan(
        samples.select("folder", "path", "label", "pixels"), [], ["folder", "path"], rank="rank", sample=listing)


def feed_batches(samples: DataFrame, batch_size: int = FEED_BATCH_SIZE, files: DataFrame | None = None) -> DataFrame:
    """Class-ordered batches of ``batch_size`` samples, one JSON line each: ``batch_id, n, labels, value``."""
    return batch_lines(in_feed_order(samples, files), batch_size)


def batch_lines(numbered: DataFrame, batch_size: int) -> DataFrame:
    """The batches of :func:`feed_batches` from samples that have their ``rank``.

    Samples are gathered as numbers and written as JSON afterwards, since the text is several times as large.
    """
    seq = F.col("rank") - 1
    parts = numbered.select(
        (seq / batch_size).cast("long").alias("batch_id"),
        (seq % batch_size).cast("int").alias("slot"),
        "label",
        "pixels",
    )
    grouped = parts.groupBy("batch_id").agg(F.array_sort(F.collect_list(F.struct("slot", "label", "pixels"))).alias("s"))
    entries = F.transform(F.col("s"), lambda e: F.concat(
        F.lit('"'), e["slot"].cast("string"), F.lit('":'), _sample_json(e["pixels"], e["label"])))
    return grouped.select(
        "batch_id",
        F.size("s").cast("int").alias("n"),
        F.transform("s", lambda e: e["label"]).alias("labels"),
        F.concat(F.lit("{"), F.array_join(entries, ","), F.lit("}")).alias("value"),
    )


def write_feed_lines(batches: DataFrame, path: str) -> None:
    """One text line per batch, in batch order."""
    batches.select("batch_id", "value").orderBy("batch_id").select("value").write.mode("overwrite").text(path)


def repeat_epochs(batches: DataFrame, epochs: int = 3) -> DataFrame:
    """The batch sequence repeated once per pass, with a pass counter (a generator, not a join)."""
    return batches.select(
        F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"), "batch_id", "n", "labels"
    ).select(F.col("epoch").cast("int").alias("epoch"), "batch_id", "n", "labels")


def roundtrip(samples: DataFrame, batch_size: int = FEED_BATCH_SIZE) -> DataFrame:
    """Publish the samples as feed lines, parse them back with the feed rules, and compare pixel by pixel."""
    from inkstone.plans.feed import parse_feed

    numbered = in_feed_order(samples)
    seq = F.col("rank") - 1
    exported = numbered.select(
        (seq / batch_size).cast("long").alias("batch_id"),
        (seq % batch_size).cast("int").alias("position"),
        F.col("pixels").alias("sent"),
    )
    lines = batch_lines(numbered, batch_size).select(
        F.col("batch_id").alias("msg_id"), F.lit("train").alias("feed"), F.current_timestamp().alias("sent_at"), "value"
    )
    parsed = parse_feed(lines).where(F.col("reason").isNull())
    return parsed.join(exported, (parsed.msg_id == exported.batch_id) & (parsed.position == exported.position)).select(
        exported.batch_id, exported.position, parsed.label, (parsed.pixels == exported.sent).alias("same")
    )


# Jobs over a dataset folder.


def _files(spark, data_dir):
    return read_table(spark, data_dir, "glyph_files")


def encode_class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_files(_files(spark, data_dir).select("path")).select("path", "folder", "label")


def unknown_class_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return unknown_folders(_files(spark, data_dir))


def decode_glyph_images(spark: SparkSession, data_dir: str) -> DataFrame:
    files = _files(spark, data_dir).select("path", "content")
    return decoded_images(files).select("path", "height", "width", "channels", "pixels")


def grayscale_glyphs(spark: SparkSession, data_dir: str) -> DataFrame:
    files = _files(spark, data_dir).select("path", "content")
    return gray_images(decoded_images(files)).select("path", "height", "width", "gray")


def validate_image_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    files = _files(spark, data_dir).select("path", "content")
    return shape_check(decoded_images(files)).select("path", "height", "width", "channels", "valid", "reason")


def normalize_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized_images(decoded_images(_files(spark, data_dir).select("path", "content")))


def transpose_hwc_chw(spark: SparkSession, data_dir: str) -> DataFrame:
    rgb = decoded_images(_files(spark, data_dir).select("path", "content")).where(F.col("channels") == 3)
    chw = hwc_to_chw(F.col("pixels"), F.col("height"), F.col("width"), F.col("channels"))
    return rgb.select("path", "height", "width", chw.alias("chw"))


def resize_glyphs_gray(spark: SparkSession, data_dir: str) -> DataFrame:
    gray = gray_images(decoded_images(_files(spark, data_dir).select("path", "content")))
    resize = resize_udf(IMAGE_SIZE, IMAGE_SIZE)
    return gray.select("path", resize(F.col("gray"), F.col("height"), F.col("width"), F.lit(1)).alias("gray32"))


def resize_rgb_glyphs(spark: SparkSession, data_dir: str) -> DataFrame:
    rgb = decoded_images(_files(spark, data_dir).select("path", "content")).where(F.col("channels") == 3)
    resize = resize_udf(IMAGE_SIZE, IMAGE_SIZE)
    return rgb.select(
        "path", resize(F.col("pixels"), F.col("height"), F.col("width"), F.col("channels")).alias("rgb32")
    )


def ingest_glyph_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    return glyph_samples(_files(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance(glyph_samples(_files(spark, data_dir)).select("split", "label"))


def duplicate_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_groups(_files(spark, data_dir))


def approx_distinct_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_contents(_files(spark, data_dir))


def publish_glyph_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    files = _files(spark, data_dir)
    return feed_batches(glyph_samples(files, split="train"), files=files)


def epoch_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_epochs(publish_glyph_feed(spark, data_dir), 3)


def feed_message_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    return roundtrip(glyph_samples(_files(spark, data_dir), split="train"))
