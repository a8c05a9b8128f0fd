"""Exact de-duplication of documents by whole content, in three merging stages that no frequent text can overload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.sources.tables import read_table

WHITE_SPACE = (" ", "\t", "\n", "\x0b", "\x0c", "\r")
#: Tasks that share the merging of one frequent text before its winners meet.
SALTS = 64


def without_white_space(text: Column) -> Column:
    """The text without spaces, tabs and line breaks; null counts as empty."""
    kept = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        kept = F.replace(kept, F.lit(character), F.lit(""))
    return kept


def digests(docs: DataFrame) -> DataFrame:
    """Every document's id, length in code points, text without white space and two digests of that text."""
    content = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("code_points"),
                          without_white_space(F.col("text")).alias("content"))
    return content.select("*", F.unhex(F.sha2("content", 256)).alias("sha256"), F.xxhash64("content").alias("xxh64"))


def winners(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per distinct content: its digests, the document that stays and the number of copies.

    Rows are merged inside each task first (Spark's partial aggregate), then per salt, where the salt is the
    task's number, then over all salts. Each merge groups by the content itself beside its digest, so texts whose
    digests collide stay apart. However common a text is, a task hands on one row for it, and one reducer
    receives at most one row per task of its salt and one per salt.
    """
    best = F.min(F.struct((-F.col("code_points")).alias("shortness"), "doc_id"))
    by_salt = (
        digests(docs)
        .withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
        .groupBy("sha256", "xxh64", "salt", "content")
        .agg(best.alias("best"), F.count("*").alias("copies"))
    )
    return (
        by_salt.groupBy("sha256", "xxh64", "content")
        .agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))
        .select("sha256", "xxh64", F.col("best.doc_id").alias("keep_id"), F.col("copies").alias("group_size"))
    )


def exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """For every document the id of the one that stays of those with equal text, ignoring white space.

    Of equal texts the one with the most code points stays, then the smallest ``doc_id``. Returns ``doc_id,
    keep_id, group_size, kept, text_sha256``. Null texts count as empty, and empty texts equal each other. Rows
    that repeat a ``doc_id`` with the same text share one decision and count in ``group_size``. A null ``doc_id``
    sorts before every other id. Other columns are ignored; an empty table gives an empty result.
    """
    members = digests(docs).select("doc_id", "sha256", "xxh64")
    stay = winners(docs, salts)
    return members.join(stay, ["sha256", "xxh64"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all ``documents`` of a dataset folder."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
