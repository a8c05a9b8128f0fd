"""Prepare a text corpus for training: drop toxic texts, copies, near copies and benchmark leaks, then pack the rest.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is written as Parquet and read back as the
``docs`` of the next stage. All but the last return the columns they were given. Rows are told apart by ``doc_id``; the
first stage sees to it that every row has one of its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.llm.decontaminate import find_benchmark_items
from inkstone.llm.exact_dedup import exact_duplicates
from inkstone.llm.packing import pack_documents
from inkstone.llm.simhash import near_duplicates
from inkstone.llm.storage import Workspace
from inkstone.llm.toxicity import classify_toxicity
from inkstone.sources.tables import read_table


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less those whose id is in ``dropped``; the ids are renamed so that no column name can clash."""
    ids = dropped.select(F.col("doc_id").alias("dropped id")).distinct()
    return docs.join(ids, docs["doc_id"] == ids["dropped id"], "left_anti")


def with_own_ids(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a ``doc_id`` of its own in every row.

    Of rows that share an id, one keeps it. The others, and rows without an id, get new ids above all given ones, so
    that of equal texts the one with a given id is kept.
    """
    shared = docs.groupBy(F.col("doc_id").alias("shared id")).count().where("count > 1 or `shared id` is null").drop("count")
    if shared.isEmpty():
        return docs
    same = docs["doc_id"].eqNullSafe(shared["shared id"])
    place = F.struct(F.xxhash64("text").alias("hash"), F.monotonically_increasing_id().alias("number"))
    rows = Workspace(spark, "document-ids").store(docs.join(shared, same, "left_semi").withColumn("own place", place))
    keepers = rows.where("doc_id is not null").groupBy("doc_id").agg(F.min("own place").alias("kept place")).select("kept place")
    greatest = docs.agg(F.coalesce(F.max("doc_id"), F.lit(0))).first()[0]
    new = F.when(F.col("kept place").isNull(), F.col("own place.number") + greatest + 1).otherwise(F.col("doc_id"))
    renamed = rows.join(keepers, rows["own place"] == keepers["kept place"], "left").withColumn("doc_id", new)
    return docs.join(shared, same, "left_anti").unionByName(renamed.select(docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts; it learns from the labelled ones among ``docs``."""
    docs = with_own_ids(spark, docs)
    return without(docs, classify_toxicity(docs, read_table(spark, data_dir, "labels")).where("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group with equal text."""
    return without(docs, exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates."""
    return without(docs, near_duplicates(docs).where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without(docs, find_benchmark_items(docs, read_table(spark, data_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens, one row per piece of a document."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a dataset folder."""
    workspace = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = workspace.store(stage(spark, docs, sf_dir))
    return docs
