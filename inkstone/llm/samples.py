"""Bounded training samples, drawn the same way on every run whatever the partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold a document falls in: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds))


def sample_per_class(labelled: DataFrame, label: str, docs: DataFrame, per_class: int, characters: int) -> list:
    """Collect up to ``per_class`` texts of each class, at most ``characters`` of each, as ``(label, text)`` rows.

    ``labelled`` has ``doc_id`` and the label. Ids are drawn by hash on narrow rows, so only the texts drawn
    leave the executors; the sample is all that reaches the driver, and its size does not follow the input.
    """
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = labelled.select("doc_id", label).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_class)
    texts = docs.select("doc_id", F.substring("text", 1, characters).alias("text")).where("text is not null")
    return texts.join(F.broadcast(drawn.select("doc_id", label)), "doc_id").orderBy("doc_id").select(label, "text").collect()
