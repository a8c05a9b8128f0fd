"""Jobs over the JSON sample feed: parsing, validation and quarantine, per-message counts, pixel statistics,
normalisation, image export and shuffled re-batching.

Each feed line is one producer batch ``{"0": {"feature0": f, ..., "feature1023": f, "label": i}, ...}``.
Lines are parsed once with ``from_json`` into ``map<string, map<string, double>>`` (maps keep document order and
accept the NaN and Infinity tokens). Validity is checked with array expressions on the parsed map, so counts
and statistics are computed per line before any shuffle. Redelivered lines share a ``msg_id`` and are exact
copies; they collapse on small per-line or per-sample rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.functions.classes import NUM_CLASSES
from inkstone.functions.pixels import denormalize_bytes, normalize
from inkstone.operators.scan import ordered_scan
from inkstone.sources.tables import read_table

FEATURES = 1024
MESSAGE_SCHEMA = "map<string, map<string, double>>"
VARIANT_SCHEMA = "map<string, map<string, variant>>"
DEFAULT_MEAN = (0.5,)
DEFAULT_STD = (0.5,)


def sample_reason(sample: Column) -> Column:
    """First reason a parsed sample is rejected, or null when it is valid."""
    keys = F.map_keys(sample)
    values = F.map_values(sample)
    features = F.slice(values, 1, F.greatest(F.size(values) - 1, F.lit(1)))
    label = F.element_at(values, -1)
    bad_feature = F.exists(features, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        F.when(~F.array_contains(keys, "label"), F.lit("no_label"))
        .when(F.element_at(keys, -1) != "label", F.lit("label_not_last"))
        .when(F.size(values) - 1 != FEATURES, F.lit("feature_count"))
        .when(bad_feature, F.lit("non_finite"))
        .when(
            label.isNull() | F.isnan(label) | (label != F.floor(label)) | (label < 0) | (label >= NUM_CLASSES),
            F.lit("label_range"),
        )
    )


def line_reason(parsed: Column) -> Column:
    return F.when(parsed.isNull(), F.lit("unparsable")).when(F.size(parsed) == 0, F.lit("empty"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Feed rows with ``parsed`` (the map, null when the line does not parse) and ``line_reason``.

    The parse sits inside a one-element generator so that Catalyst cannot copy ``from_json`` into every filter
    and projection above it: each line is parsed exactly once.
    """
    # In brackets, a line with anything before or after its object is no valid array of one object.
    wrapped = F.concat(F.lit("["), F.col("value"), F.lit("]"))
    strict = {"allowSingleQuotes": "false"}
    typed = F.from_json(wrapped, f"array<{MESSAGE_SCHEMA}>", strict)
    # A line whose samples hold a non-number (a string, an object) fails the typed parse as a whole; reading it
    # again with values of any type keeps the line and turns each such value into null, which rejects that sample only.
    number = lambda x: F.when(F.schema_of_variant(x).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), F.try_variant_get(x, "$", "double"))
    any_type = F.transform(
        F.from_json(wrapped, f"array<{VARIANT_SCHEMA}>", strict),
        lambda line: F.transform_values(line, lambda _, sample: F.transform_values(sample, lambda _k, x: number(x))),
    )
    # Each lambda names a value that is used twice, so that it is computed once.
    only = F.transform(F.array(F.coalesce(typed, any_type)), lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0))))
    parsed = F.transform(only, lambda line: F.when(~F.exists(F.map_values(line), lambda sample: sample.isNull()), line))
    once = lines.select("msg_id", "feed", "sent_at", F.explode(parsed).alias("parsed"))
    return once.withColumn("line_reason", line_reason(F.col("parsed")))


def parse_feed(lines: DataFrame) -> DataFrame:
    """One row per sample of each parsed line, plus one row per rejected line (``position`` null).

    Columns ``msg_id, feed, sent_at, position, label, pixels, reason``; ``reason`` is null for valid samples.
    A rejected line explodes to a single row with no sample, so lines are read and parsed in one pass. Copies
    are not removed here.
    """
    p = parse_lines(lines)
    samples = F.when(F.col("line_reason").isNull(), F.map_values("parsed"))
    exploded = p.select(
        "msg_id", "feed", "sent_at", "line_reason", F.posexplode_outer(samples).alias("position", "sample")
    )
    reason = F.coalesce(F.col("line_reason"), sample_reason(F.col("sample")))
    values = F.map_values(F.col("sample"))
    return exploded.select(
        "msg_id",
        "feed",
        "sent_at",
        F.col("position").cast("int").alias("position"),
        F.when(reason.isNull(), F.element_at(values, -1).cast("int")).alias("label"),
        F.when(reason.isNull(), F.slice(values, 1, FEATURES)).alias("pixels"),
        reason.alias("reason"),
    )


def valid_samples(lines: DataFrame) -> DataFrame:
    """``msg_id, feed, sent_at, position, label, pixels`` once per (msg_id, position)."""
    return (
        parse_feed(lines)
        .where(F.col("reason").isNull())
        .drop("reason")
        .dropDuplicates(["msg_id", "position"])
    )


def rejects(lines: DataFrame) -> DataFrame:
    """``msg_id, position, reason`` for every rejected line (position null) or sample, once each."""
    return (
        parse_feed(lines)
        .where(F.col("reason").isNotNull())
        .select("msg_id", "position", "reason")
        .dropDuplicates(["msg_id", "position"])
    )


def line_summary(lines: DataFrame) -> DataFrame:
    """Per distinct message: valid and rejected sample counts, computed per line before the de-duplication."""
    p = parse_lines(lines)
    samples = F.coalesce(F.map_values("parsed"), F.array().cast("array<map<string,double>>"))
    valid = F.size(F.filter(samples, lambda s: sample_reason(s).isNull()))
    return (
        p.select(
            "msg_id",
            "feed",
            "sent_at",
            valid.cast("int").alias("samples"),
            (F.size(samples) - valid).cast("int").alias("rejected"),
            F.col("line_reason").isNull().alias("line_ok"),
        )
        .dropDuplicates(["msg_id"])
    )


def _valid_pixel_arrays(parsed: Column) -> Column:
    samples = F.coalesce(F.map_values(parsed), F.array().cast("array<map<string,double>>"))
    good = F.filter(samples, lambda s: sample_reason(s).isNull())
    return F.transform(good, lambda s: F.slice(F.map_values(s), 1, FEATURES))


def pixel_stats(lines: DataFrame) -> DataFrame:
    """Per feed: count, mean, population std, min and max of all pixels of valid samples.

    Each line is summarised with array aggregates (count, sum, sum of squares, min, max); copies collapse on
    those five numbers, and the per-feed combine is a plain aggregate.
    """
    p = parse_lines(lines).select("msg_id", "feed", _valid_pixel_arrays(F.col("parsed")).alias("px"))
    flat = F.flatten(F.col("px"))
    per_line = p.select(
        "msg_id",
        "feed",
        F.size(flat).alias("cnt"),
        F.aggregate(flat, F.lit(0.0), lambda a, x: a + x).alias("s"),
        F.aggregate(flat, F.lit(0.0), lambda a, x: a + x * x).alias("ss"),
        F.array_min(flat).alias("lo"),
        F.array_max(flat).alias("hi"),
    ).dropDuplicates(["msg_id"])
    agg = per_line.groupBy("feed").agg(
        F.sum("cnt").alias("values"),
        F.sum("s").alias("s"),
        F.sum("ss").alias("ss"),
        F.min("lo").alias("min"),
        F.max("hi").alias("max"),
    )
    mean = F.col("s") / F.col("values")
    return agg.where(F.col("values") > 0).select(
        "feed",
        F.col("values").cast("long").alias("values"),
        mean.alias("mean"),
        F.sqrt(F.greatest(F.col("ss") / F.col("values") - mean * mean, F.lit(0.0))).alias("std"),
        "min",
        "max",
    )


def ink_quantiles(samples: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate p50 / p90 of per-sample mean ink, per label."""
    ink = F.aggregate("pixels", F.lit(0.0), lambda a, x: a + x) / F.size("pixels")
    return (
        samples.select("label", ink.alias("ink"))
        .groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.percentile_approx("ink", 0.5, accuracy).alias("p50"),
            F.percentile_approx("ink", 0.9, accuracy).alias("p90"),
        )
    )


def normalized_samples(samples: DataFrame, mean=DEFAULT_MEAN, std=DEFAULT_STD) -> DataFrame:
    """The default transform chain: a 2-D Normalize that divides by 255 itself, ``(x / 255 - mean) / std``."""
    return samples.select("msg_id", "position", "label", normalize(F.col("pixels"), F.lit(1), mean, std).alias("values"))


def training_images(samples: DataFrame) -> DataFrame:
    """8-bit 32 x 32 gray images of samples: ``byte = min(255, max(0, round(x * 255)))``, halves up."""
    return samples.select(
        "msg_id",
        "position",
        "label",
        F.lit(32).alias("height"),
        F.lit(32).alias("width"),
        denormalize_bytes(F.col("pixels")).alias("bytes"),
    )


def rebatch(samples: DataFrame, seed: int, batch_size: int = 64) -> DataFrame:
    """Shuffle samples in an order drawn from ``seed`` alone and cut them into batches of ``batch_size``.

    The order is a seeded hash of (msg_id, position), so it does not depend on partitioning; ranks come from a
    range-partitioned scan, so no task holds the whole sequence.
    """
    keyed = samples.select(
        "msg_id", "position", "label", F.xxhash64(F.lit(seed), "msg_id", "position").alias("draw")
    )
    ranked = ordered_scan(keyed, [], ["draw", "msg_id", "position"], rank="rank")
    seq = F.col("rank") - 1
    return ranked.select(
        "msg_id",
        "position",
        "label",
        (seq / batch_size).cast("long").alias("batch_id"),
        (seq % batch_size).cast("int").alias("slot"),
    )


# Jobs over a dataset folder.


def _feed(spark, data_dir):
    return read_table(spark, data_dir, "feed_messages")


def ingest_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_samples(_feed(spark, data_dir))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejects(_feed(spark, data_dir))


def feed_batch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_summary(_feed(spark, data_dir))


def normalization_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return pixel_stats(_feed(spark, data_dir))


def normalize_feed_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized_samples(valid_samples(_feed(spark, data_dir)))


def export_training_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_images(valid_samples(_feed(spark, data_dir).where(F.col("feed") == "train")))


def approx_pixel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ink_quantiles(valid_samples(_feed(spark, data_dir)))


SHUFFLE_SEED = 20260302


def shuffle_rebatch_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebatch(valid_samples(_feed(spark, data_dir).where(F.col("feed") == "train")), SHUFFLE_SEED)
