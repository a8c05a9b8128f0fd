"""Model jobs: scoring feed samples and image folders with a stored checkpoint, feature maps, one gradient,
one Adam update, one training step and per-class contact sheets.

Network inputs follow the project's default chain, Normalize(mean 0.5, std 0.5) dividing by 255 itself, so a
feed value x enters the network as (x / 255 - 0.5) / 0.5.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkstone.functions.pixels import normalize
from inkstone.operators.metrics import class_counts, metrics_from_counts
from inkstone.operators.model_jobs import (
    adam_table,
    block1_features,
    conv1_feature_maps,
    params_from_chunks,
    reduce_counts,
    reduce_gradients,
    score,
    training_pass,
)
from inkstone.plans.checkpoints import DEFAULT_MODEL, DEFAULT_TAG, parameter_chunks, tensors_from_chunks
from inkstone.plans.feed import valid_samples
from inkstone.plans.glyphs import glyph_samples
from inkstone.sources.tables import read_table

MEAN = (0.5,)
STD = (0.5,)
SHEET_TILE = 32
SHEET_PAD = 2
SHEET_COLUMNS = 5
SHEET_MAX_TILES = 10


def network_input(pixels: Column) -> Column:
    """The chain applied to feed values in [0, 1]: Normalize divides by 255 itself, so inputs lie in
    [-1, -0.992157], as the online trainer and evaluator have always seen them."""
    return normalize(pixels, F.lit(1), MEAN, STD)


def network_input_unit(pixels: Column) -> Column:
    """Normalize(0.5, 0.5) of 8-bit values given already scaled to [0, 1]: ``(x - 0.5) / 0.5``."""
    return normalize(pixels, F.lit(1), MEAN, STD, scale=1.0)


def feed_inputs(feed_messages: DataFrame, feed: str | None = None, to_input=network_input) -> DataFrame:
    """Valid feed samples with their network input ``values``, made from the pixels by ``to_input``."""
    lines = feed_messages if feed is None else feed_messages.where(F.col("feed") == feed)
    return valid_samples(lines).select(
        "msg_id", "feed", "sent_at", "position", "label", to_input(F.col("pixels")).alias("values")
    )


def stored_weights(checkpoint_tensors: DataFrame, model_name: str = DEFAULT_MODEL, tag: str = DEFAULT_TAG):
    """Validated weights of a tag as NumPy arrays (parameter-sized, collected once)."""
    return params_from_chunks(parameter_chunks(checkpoint_tensors, model_name, tag))


def first_message(inputs: DataFrame) -> DataFrame:
    """Samples of the message with the smallest (sent_at, msg_id)."""
    first = inputs.select("sent_at", "msg_id").orderBy("sent_at", "msg_id").limit(1)
    return inputs.join(first, ["sent_at", "msg_id"], "left_semi")


def gradient_table(batch: DataFrame, params, shapes: DataFrame) -> DataFrame:
    """Mean-loss gradient as one row per tensor, ``tensor, shape, gradient``."""
    grads = reduce_gradients(training_pass(batch, params)).join(shapes, ["tensor", "chunk"])
    per_tensor = tensors_from_chunks(grads, value="grad")
    return per_tensor.select("tensor", "shape", F.col("values").alias("gradient"))


def adam_first_step(chunks: DataFrame, grads: DataFrame, lr: float = 1e-3) -> DataFrame:
    zero = F.transform("value", lambda x: F.lit(0.0))
    params = chunks.select("tensor", "shape", "chunk", "value", zero.alias("m"), zero.alias("v"))
    return adam_table(params, grads, t=1, lr=lr)


def contact_sheets(scored: DataFrame) -> DataFrame:
    """Tile the first ten samples of each (msg_id, prediction) by position into one sheet.

    One tile is the sheet itself; otherwise tiles sit 5 to a row on a zero background with 2-pixel padding, so
    a sheet is (34 rows + 2) high and (34 columns + 2) wide.
    """
    order = Window.partitionBy("msg_id", "prediction").orderBy("position")
    first = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= SHEET_MAX_TILES)
    grouped = first.groupBy("msg_id", "prediction").agg(
        F.array_sort(F.collect_list(F.struct("rank", "values"))).alias("t")
    )
    k = F.size("t")
    cols = F.least(k, F.lit(SHEET_COLUMNS))
    rows = F.ceil(k / SHEET_COLUMNS)
    step = SHEET_TILE + SHEET_PAD
    height = F.when(k == 1, SHEET_TILE).otherwise(rows * step + SHEET_PAD).cast("int")
    width = F.when(k == 1, SHEET_TILE).otherwise(cols * step + SHEET_PAD).cast("int")
    sized = grouped.select("msg_id", "prediction", "t", k.cast("int").alias("tiles"), height.alias("height"), width.alias("width"))

    def pixel(idx):
        y = (idx / F.col("width")).cast("int")
        x = idx % F.col("width")
        single = F.get(F.get(F.col("t"), 0)["values"], idx)
        ty = (y - SHEET_PAD) % step
        tx = (x - SHEET_PAD) % step
        tile = ((y - SHEET_PAD) / step).cast("int") * SHEET_COLUMNS + ((x - SHEET_PAD) / step).cast("int")
        inside = (y >= SHEET_PAD) & (x >= SHEET_PAD) & (ty < SHEET_TILE) & (tx < SHEET_TILE) & (tile < F.col("tiles"))
        tiled = F.when(inside, F.get(F.get(F.col("t"), tile)["values"], ty * SHEET_TILE + tx)).otherwise(F.lit(0.0))
        return F.when(F.col("tiles") == 1, single).otherwise(tiled)

    pixels = F.transform(F.sequence(F.lit(0), F.col("height") * F.col("width") - 1), pixel)
    return sized.select("msg_id", "prediction", "tiles", "height", "width", pixels.alias("pixels"))


# Jobs over a dataset folder.


def _feed(spark, data_dir):
    return read_table(spark, data_dir, "feed_messages")


def _ckpt(spark, data_dir):
    return read_table(spark, data_dir, "checkpoint_tensors")


def score_feed_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    params = stored_weights(_ckpt(spark, data_dir))
    inputs = feed_inputs(_feed(spark, data_dir)).select("msg_id", "position", "label", "values")
    return score(inputs, params).select("msg_id", "position", "label", "logits", "prediction", "loss")


def conv_feature_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    params = stored_weights(_ckpt(spark, data_dir))
    inputs = feed_inputs(_feed(spark, data_dir), "test")
    return conv1_feature_maps(inputs, params, ["msg_id", "position"])


def conv_block_features(spark: SparkSession, data_dir: str) -> DataFrame:
    params = stored_weights(_ckpt(spark, data_dir))
    inputs = feed_inputs(_feed(spark, data_dir), "test")
    return block1_features(inputs, params, ["msg_id", "position"])


def evaluate_glyph_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    params = stored_weights(_ckpt(spark, data_dir))
    samples = glyph_samples(read_table(spark, data_dir, "glyph_files"), split="test")
    inputs = samples.select("path", "label", network_input(F.col("pixels")).alias("values"))
    scored = score(inputs, params)
    return metrics_from_counts(class_counts(scored, []), []).select("n", "accuracy", "loss", "precision", "recall", "f1")


def gradient_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    ckpt = _ckpt(spark, data_dir)
    chunks = parameter_chunks(ckpt, DEFAULT_MODEL, DEFAULT_TAG)
    params = params_from_chunks(chunks)
    batch = first_message(feed_inputs(_feed(spark, data_dir), "train"))
    return gradient_table(batch, params, chunks.select("tensor", "chunk", "shape"))


def _field(name: str):
    return lambda e: e[name]


def adam_update(spark: SparkSession, data_dir: str) -> DataFrame:
    ckpt = _ckpt(spark, data_dir)
    chunks = parameter_chunks(ckpt, DEFAULT_MODEL, DEFAULT_TAG)
    params = params_from_chunks(chunks)
    batch = first_message(feed_inputs(_feed(spark, data_dir), "train"))
    updated = adam_first_step(chunks, reduce_gradients(training_pass(batch, params)))
    parts = updated.groupBy("tensor").agg(F.array_sort(F.collect_list(F.struct("chunk", "value", "m", "v"))).alias("p"))
    return parts.select(
        "tensor",
        *[F.flatten(F.transform("p", _field(c))).alias(c) for c in ("value", "m", "v")],
    ).withColumnRenamed("value", "values")


def train_one_step_result(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One step on the first train message: metrics before the update; the updated table is written when asked."""
    ckpt = _ckpt(spark, data_dir)
    chunks = parameter_chunks(ckpt, DEFAULT_MODEL, DEFAULT_TAG)
    params = params_from_chunks(chunks)
    batch = first_message(feed_inputs(_feed(spark, data_dir), "train"))
    passed = training_pass(batch, params)
    metrics = metrics_from_counts(reduce_counts(passed), [])
    if output_dir:
        adam_first_step(chunks, reduce_gradients(passed)).write.mode("overwrite").parquet(output_dir)
    first = batch.select("msg_id").first()
    msg_id = first["msg_id"] if first else None
    return metrics.select(
        F.lit(msg_id).cast("long").alias("msg_id"), "n", "loss", "accuracy", "precision", "recall", "f1"
    )


def train_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_one_step_result(spark, data_dir)


def contact_sheets_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    params = stored_weights(_ckpt(spark, data_dir))
    inputs = feed_inputs(_feed(spark, data_dir), "test").select("msg_id", "position", "label", "values")
    scored = score(inputs.withColumn("input", F.col("values")), params, input_col="input")
    return contact_sheets(scored)
