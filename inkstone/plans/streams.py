"""Streaming and training jobs over a dataset folder, each run in a fresh folder under the checkpoint root.

These run their stream to the end of the available input (``availableNow``) and return the final result read
back from the job's output; the functions in ``inkstone.streaming.jobs`` take explicit paths and can also run
continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.operators.model_jobs import init_parameter_table, params_from_tensors
from inkstone.operators.training import TrainSettings, train_in_batches
from inkstone.plans.checkpoints import DEFAULT_MODEL, DEFAULT_TAG, tensors_from_chunks
from inkstone.plans.glyphs import glyph_samples
from inkstone.plans.model import network_input_unit, stored_weights
from inkstone.session import run_folder
from inkstone.sources.tables import read_table, table_path
from inkstone.streaming import jobs

INIT_SEED = 20260302
SHUFFLE_SEED = 7
STEP_COLUMNS = ["step", "msg_id", "n", "loss", "accuracy", "precision", "recall", "f1"]


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_ingest_feed")
    jobs.ingest_stream(spark, table_path(data_dir, "feed_messages"), out)
    return jobs.ingested_samples(spark, out)


def stream_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected line or sample of the streamed feed once, however often its line is delivered."""
    out = run_folder(spark, "stream_feed_rejects")
    jobs.ingest_stream(spark, table_path(data_dir, "feed_passes"), out)
    return jobs.ingested_rejects(spark, out)


def stream_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_class_counts")
    jobs.class_count_stream(spark, table_path(data_dir, "feed_messages"), out)
    return jobs.class_count_result(spark, out)


def tumbling_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "tumbling_arrival_windows")
    jobs.window_stream(spark, table_path(data_dir, "feed_messages"), out)
    return jobs.latest_windows(spark, out)


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "stream_batch_metrics")
    jobs.score_metric_stream(spark, table_path(data_dir, "score_log"), out)
    return jobs.stream_metrics(spark, out)


def _evaluate(spark: SparkSession, data_dir: str, job: str) -> str:
    out = run_folder(spark, job)
    ckpt = read_table(spark, data_dir, "checkpoint_tensors")
    jobs.evaluation_stream(spark, table_path(data_dir, "feed_messages"), ckpt, out)
    return out


def evaluate_checkpoint_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _evaluate(spark, data_dir, "evaluate_checkpoint_stream")
    return jobs.running_report(spark, out)


def stream_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _evaluate(spark, data_dir, "stream_confusion_matrix")
    return jobs.stream_confusion(spark, out)


def _history(spark: SparkSession, out: str, columns) -> DataFrame:
    h = jobs.training_history(spark, out)
    return h.select(*[F.col(c).cast("long") if c == "step" else F.col(c) for c in columns])


def train_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "train_from_checkpoint")
    params = stored_weights(read_table(spark, data_dir, "checkpoint_tensors"), DEFAULT_MODEL, DEFAULT_TAG)
    jobs.train_stream(spark, table_path(data_dir, "feed_messages"), out, params, TrainSettings())
    return _history(spark, out, STEP_COLUMNS)


def resume_training_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train as ``train_from_checkpoint``, stopping the query after its first step and restarting it."""
    out = run_folder(spark, "resume_training_after_stop")
    params = stored_weights(read_table(spark, data_dir, "checkpoint_tensors"), DEFAULT_MODEL, DEFAULT_TAG)
    path = table_path(data_dir, "feed_messages")
    jobs.train_stream(spark, path, out, params, TrainSettings(), stop_after_steps=1)
    jobs.train_stream(spark, path, out, params, TrainSettings())
    return _history(spark, out, STEP_COLUMNS)


def init_parameters(spark: SparkSession, seed: int = INIT_SEED):
    return params_from_tensors(tensors_from_chunks(init_parameter_table(spark, seed)))


def init_parameter_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return init_parameter_table(spark, INIT_SEED)


def train_online(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "train_online")
    settings = TrainSettings(num_samples=50000, batch_size=64, ckpt_interval=1, ckpt_interval_batch=1000)
    jobs.train_stream(spark, table_path(data_dir, "feed_messages"), out, init_parameters(spark), settings)
    return _history(
        spark,
        out,
        ["step", "msg_id", "n", "epoch", "batch", "loss", "accuracy", "precision", "recall", "f1", "smooth_loss", "smooth_accuracy"],
    )


def train_on_folders(files: DataFrame, out: str, epochs: int) -> list[dict]:
    """Epochs of seeded mini-batches of 64 from fresh weights, scored on the test split after each; one dict per epoch.

    Folder samples are 8-bit gray images scaled once to [0, 1]; the network sees them through the default
    Normalize(0.5, 0.5) applied to the 8-bit values, i.e. ``(gray / 255 - 0.5) / 0.5``, inputs in [-1, 1].
    Checkpoints are kept under ``out/checkpoints``.
    """

    def inputs(split: str) -> DataFrame:
        samples = glyph_samples(files, split=split)
        return samples.select(F.col("path").alias("sample"), "label", network_input_unit(F.col("pixels")).alias("values"))

    start = init_parameters(files.sparkSession)
    return list(train_in_batches(inputs("train"), inputs("test"), start, TrainSettings(), epochs, SHUFFLE_SEED, output_dir=out))


def train_batch_glyph_folder(spark: SparkSession, data_dir: str, epochs: int = 10) -> DataFrame:
    """Loss and accuracy of each epoch of :func:`train_on_folders`."""
    rows = train_on_folders(read_table(spark, data_dir, "glyph_files"), run_folder(spark, "train_batch_glyph_folder"), epochs)
    return spark.createDataFrame(
        [(r["epoch"], r["steps"], r["train_loss"], r["test_accuracy"], r["test_loss"]) for r in rows],
        "epoch int, steps long, train_loss double, test_accuracy double, test_loss double",
    )


def pluggable_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user model trained and evaluated through the same trainer, scorer and metrics."""
    out = run_folder(spark, "pluggable_model_training")
    evaluated = jobs.user_model_run(spark, table_path(data_dir, "feed_messages"), out)
    trained = _history(spark, out, STEP_COLUMNS).select(F.lit("train").alias("phase"), *STEP_COLUMNS)
    tested = evaluated.select(
        F.lit("test").alias("phase"), F.lit(None).cast("long").alias("step"), "msg_id", "n", "loss", "accuracy",
        "precision", "recall", "f1",
    )
    return trained.unionByName(tested)


def invert_ink(image):
    """Example user transform: dark ink on a light background (values in [0, 1])."""
    return 1.0 - image


def custom_transform_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user transform placed first in the default chain, applied to feed samples and folder images."""
    from inkstone.functions.transforms import Normalize, Transforms, UserTransform
    from inkstone.plans.feed import valid_samples

    chain = Transforms([UserTransform(invert_ink), Normalize((0.5,), (0.5,))])
    feed = valid_samples(read_table(spark, data_dir, "feed_messages")).select(
        F.lit("feed").alias("source"),
        F.format_string("%d/%d", "msg_id", "position").alias("sample"),
        F.col("pixels").alias("values"),
        F.lit(32).alias("height"),
        F.lit(32).alias("width"),
        F.lit(1).alias("channels"),
    )
    folder = glyph_samples(read_table(spark, data_dir, "glyph_files")).select(
        F.lit("folder").alias("source"),
        F.col("path").alias("sample"),
        F.col("pixels").alias("values"),
        F.lit(32).alias("height"),
        F.lit(32).alias("width"),
        F.lit(1).alias("channels"),
    )
    return chain.apply(feed.unionByName(folder))
