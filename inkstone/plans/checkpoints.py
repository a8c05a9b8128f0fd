"""Stored model weights: completeness checks, loading a tag and per-tensor statistics.

Weights are stored as a chunked parameter table ``model_name, tag, tensor, shape, chunk, value``; a chunk row
may be stored more than once (repeats are exact copies). The expected chunk list of the network is fixed
(73 rows), so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.functions.layout import TENSORS, expected_chunks, parameter_count
from inkstone.sources.tables import read_table

# The checkpoint the evaluation and continued-training jobs load by default.
DEFAULT_MODEL = "glyph-cnn"
DEFAULT_TAG = "epoch-5"

_KEY = ["model_name", "tag", "tensor", "chunk"]


class IncompleteCheckpoint(ValueError):
    """Raised when a tag is asked for that is missing or not complete."""


def expected_chunk_table(spark: SparkSession, tensors=TENSORS) -> DataFrame:
    return spark.createDataFrame(
        expected_chunks(tensors), "tensor string, exp_shape array<int>, chunk int, exp_length int"
    )


def inventory(checkpoint_tensors: DataFrame, tensors=TENSORS) -> DataFrame:
    """One row per (model_name, tag): tensors, chunks, parameters present and whether the tag is complete."""
    spark = checkpoint_tensors.sparkSession
    chunks = (
        checkpoint_tensors.select(*_KEY, "shape", F.size("value").alias("length"))
        .dropDuplicates(_KEY)
    )
    expected = F.broadcast(expected_chunk_table(spark, tensors))
    n_expected = len(expected_chunks(tensors))
    checked = chunks.join(expected, ["tensor", "chunk"], "left").select(
        *_KEY,
        "length",
        (
            F.col("exp_length").isNotNull()
            & (F.col("length") == F.col("exp_length"))
            & (F.col("shape") == F.col("exp_shape"))
        ).alias("ok"),
    )
    return (
        checked.groupBy("model_name", "tag")
        .agg(
            F.size(F.collect_set("tensor")).alias("tensors"),
            F.count(F.lit(1)).alias("chunks"),
            F.sum("length").alias("parameters"),
            F.sum(F.col("ok").cast("int")).alias("ok_chunks"),
        )
        .select(
            "model_name",
            "tag",
            F.col("tensors").cast("int").alias("tensors"),
            F.col("chunks").cast("int").alias("chunks"),
            F.col("parameters").cast("long").alias("parameters"),
            (
                (F.col("ok_chunks") == n_expected)
                & (F.col("chunks") == n_expected)
                & (F.col("parameters") == parameter_count(tensors))
            ).alias("complete"),
        )
    )


def require_complete(checkpoint_tensors: DataFrame, model_name: str, tag: str, tensors=TENSORS) -> None:
    """Fail unless the tag is stored and complete; only one small row reaches the driver."""
    require_all_complete(checkpoint_tensors, model_name, [tag], tensors)


def require_all_complete(checkpoint_tensors: DataFrame, model_name: str, tags: list[str], tensors=TENSORS) -> None:
    """Fail unless every tag is stored and complete; one job for all of them."""
    own = checkpoint_tensors.where((F.col("model_name") == model_name) & F.col("tag").isin(tags))
    complete = {row["tag"] for row in inventory(own, tensors).where("complete").select("tag").collect()}
    for tag in tags:
        if tag not in complete:
            raise IncompleteCheckpoint(f"checkpoint {model_name}/{tag} is missing or incomplete")


def parameter_chunks(checkpoint_tensors: DataFrame, model_name: str, tag: str, tensors=TENSORS) -> DataFrame:
    """Validated chunk rows of one tag as a parameter table ``tensor, shape, chunk, value array<double>``."""
    require_complete(checkpoint_tensors, model_name, tag, tensors)
    return (
        checkpoint_tensors.where((F.col("model_name") == model_name) & (F.col("tag") == tag))
        .dropDuplicates(_KEY)
        .select("tensor", "shape", "chunk", F.col("value").cast("array<double>").alias("value"))
    )


def tensors_from_chunks(chunks: DataFrame, value: str = "value") -> DataFrame:
    """One row per tensor with its chunks' values concatenated in chunk order."""
    grouped = chunks.groupBy("tensor").agg(
        F.first("shape").alias("shape"),
        F.array_sort(F.collect_list(F.struct("chunk", F.col(value).alias("v")))).alias("parts"),
    )
    values = F.flatten(F.transform(F.col("parts"), lambda p: p["v"]))
    return grouped.select("tensor", "shape", F.size(values).cast("long").alias("length"), values.alias("values"))


def load_checkpoint(checkpoint_tensors: DataFrame, model_name: str = DEFAULT_MODEL, tag: str = DEFAULT_TAG) -> DataFrame:
    return tensors_from_chunks(parameter_chunks(checkpoint_tensors, model_name, tag))


def tensor_stats(checkpoint_tensors: DataFrame) -> DataFrame:
    """Per (model_name, tag, tensor): distinct chunks, weights, min, max, mean and L2 norm.

    Each chunk is summarised with array aggregates first, so weights are never exploded into rows.
    """
    per_chunk = checkpoint_tensors.dropDuplicates(_KEY).select(
        "model_name",
        "tag",
        "tensor",
        F.size("value").alias("len"),
        F.array_min("value").cast("double").alias("lo"),
        F.array_max("value").cast("double").alias("hi"),
        F.aggregate("value", F.lit(0.0), lambda a, x: a + x.cast("double")).alias("s"),
        F.aggregate("value", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")).alias("ss"),
    )
    return per_chunk.groupBy("model_name", "tag", "tensor").agg(
        F.count(F.lit(1)).cast("int").alias("chunks"),
        F.sum("len").cast("long").alias("values"),
        F.min("lo").alias("min"),
        F.max("hi").alias("max"),
        (F.sum("s") / F.sum("len")).alias("mean"),
        F.sqrt(F.sum("ss")).alias("l2"),
    )


def checkpoint_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory(read_table(spark, data_dir, "checkpoint_tensors"))


def read_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_checkpoint(read_table(spark, data_dir, "checkpoint_tensors"), DEFAULT_MODEL, DEFAULT_TAG)


def checkpoint_tensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return tensor_stats(read_table(spark, data_dir, "checkpoint_tensors"))
