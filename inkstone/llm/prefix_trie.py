"""The trie of all conversation openings: which turns conversations share, and what sharing them would save.

A node is a run of first turns that at least one conversation starts with. Totals over subtrees are summed in bands of
fixed height: a node hands its amounts only to its ancestors in its own band. Each band's top node then stands for the
whole band in a trie one level up, whose completed totals are handed down again. A trie of depth d needs about
log(d) / log(height) such levels, and no node is copied more than ``height`` times.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkstone.llm.storage import Workspace
from inkstone.operators.scan import ordered_scan
from inkstone.session import ship_package

HEIGHT = 32
#: Range of conversation ids that are written as one text before a node's ids are hashed.
IDS_PER_PART = 1024
_NODE = "struct<a:long,b:long>"


def conversation_steps(turns: DataFrame, conversations: DataFrame | None, workspace: Workspace) -> DataFrame:
    """``conv_id, depth, node, parent, last, bytes``: every node that every conversation passes, from the root down.

    A node is named by 128 bits: the exclusive-or of the hashes of its turns, each hashed with its depth.
    """
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    hashed = said.select("conv_id", "turn", F.octet_length("text").cast("long").alias("bytes"),
                         *[F.xxhash64(F.lit(seed), "role", "text").alias(name) for seed, name in enumerate(("one", "two"))])
    placed = ordered_scan(hashed, ["conv_id"], ["turn", "one", "two"], rank="depth")
    marked = workspace.store(placed.select("conv_id", "depth", "bytes", *[
        F.xxhash64(F.lit(seed), "depth", "one", "two").alias(name) for seed, name in enumerate(("x", "y"))]))
    steps = ordered_scan(marked, ["conv_id"], ["depth"], xors={"x": "a", "y": "b"}, lead="next").select(
        "conv_id", "depth", F.struct("a", "b").alias("node"),
        F.struct(F.col("a").bitwiseXOR(F.col("x")).alias("a"), F.col("b").bitwiseXOR(F.col("y")).alias("b")).alias("parent"),
        F.col("next").isNull().alias("last"), "bytes")
    begun = marked.where("depth = 1").select("conv_id", F.lit(False).alias("last"))
    if conversations is not None:
        known = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        begun = begun.union(known.join(begun, "conv_id", "left_anti").select("conv_id", F.lit(True)))
    zero = F.lit(0).cast("long")
    root = F.struct(zero, zero).cast(_NODE)
    return steps.union(begun.select("conv_id", zero, root, F.lit(None).cast(_NODE), "last", zero))


def subtree_totals(steps: DataFrame, amounts: DataFrame, depth: int, height: int) -> DataFrame:
    """``node, leaves, saved`` summed over the subtree of every node.

    ``steps`` has ``conv_id, depth, node, parent, own``, with ``own`` true in one conversation per node; ``amounts`` has
    each node's own ``leaves`` and ``saved``; ``depth`` is the greatest depth.
    """
    band = Window.partitionBy("conv_id", F.floor(F.col("depth") / height)).orderBy("depth")
    above = steps.select("node", "own", F.collect_list("node").over(band).alias("above")).where("own").drop("own")
    held = above.join(amounts, "node")
    sums = [F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")]
    if depth >= height:
        tops = held.groupBy(F.get("above", F.lit(0)).alias("node")).agg(*sums)
        top_steps = steps.where(F.col("depth") % height == 0).withColumn("depth", F.floor(F.col("depth") / height))
        before = top_steps.select("conv_id", F.col("depth") + 1, F.col("node").alias("top before")).toDF("conv_id", "depth", "top before")
        upper = top_steps.join(before, ["conv_id", "depth"], "left")
        done = subtree_totals(upper.drop("parent").withColumnRenamed("top before", "parent"), tops, depth // height, height)
        handed = (
            done.join(top_steps.where("own and depth > 0").select("node", "parent"), "node").groupBy("parent").agg(*sums)
            .toDF("node", "more leaves", "more saved")
        )
        held = held.join(handed, "node", "left").select(
            "above", *[(F.col(c) + F.coalesce(F.col(f"more {c}"), F.lit(0))).alias(c) for c in ("leaves", "saved")])
    return held.select(F.explode("above").alias("node"), "leaves", "saved").groupBy("node").agg(*sums)


def hashed_ids(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: SHA-256 of the ids that end at each node, in ascending order and comma-joined.

    A hash has to read its ids in order. They are written out in parts first, so that the task with the most common
    conversation reads a row per part instead of one per id, and never holds more than a batch of parts.
    """
    part = F.floor(F.col("conv_id") / IDS_PER_PART)
    parts = ends.groupBy("node", part.alias("part")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if (a, b) == current:
                    state.update(b"," + ids.encode())
                    continue
                if current:
                    done.append((*current, state.hexdigest()))
                current, state = (a, b), hashlib.sha256(ids.encode())
            yield rows(done)
        if current:
            yield rows([(*current, state.hexdigest())])

    def rows(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [(), (), ()]
        kinds = (pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["a", "b", "ends_sha256"])

    ordered = parts.select("node.a", "node.b", "part", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "part")
    hashes = ordered.select("a", "b", "ids").mapInArrow(run, "a long, b long, ends_sha256 string")
    return hashes.select(F.struct("a", "b").alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = HEIGHT) -> DataFrame:
    """One row per node: ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256``.

    ``turns`` has ``conv_id, turn, role, text``; a conversation's turns are ordered by ``turn``, null first, and those
    that share a number by their hashes. A null role or text is empty, and repeated rows are turns of their own. Nodes are
    equal if all their turns have equal roles and texts. ``conv_id`` is the smallest conversation of a node,
    ``n_convs`` how many there are; ``n_leaves`` counts the nodes without children in its subtree, itself included;
    ``saved_tokens`` is what its subtree saves by storing each shared turn once, in bytes of text; ``ends_sha256`` stands
    for the conversations that end there. ``conversations`` names those that may have no turns and so end at the root.
    Rows without ``conv_id`` and other columns are ignored; without any conversation the result is empty.
    """
    spark = turns.sparkSession
    ship_package(spark)
    workspace = Workspace(spark, "prefix-trie")
    steps = workspace.store(conversation_steps(turns, conversations, workspace))
    passed = steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("depth").alias("depth"),
        F.first("parent").alias("parent"), F.first("bytes").alias("bytes"))
    nodes = workspace.store(passed)
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    counted = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    amounts = counted.select("node", (F.col("n_children") == 0).cast("long").alias("leaves"),
                             ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    first = nodes.select("conv_id", "node", F.lit(True).alias("own"))
    marked = steps.select("conv_id", "depth", "node", "parent").join(first, ["conv_id", "node"], "left").withColumn(
        "own", F.coalesce("own", F.lit(False)))
    deepest, root_id = nodes.agg(F.max("depth"), F.min("conv_id")).first()
    totals = subtree_totals(marked, amounts, deepest or 0, height)
    ends = hashed_ids(steps.where("last").select("node", "conv_id"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # Most conversations differ from their first turn on; their parent is the root, which needs no lookup.
    below = counted.where("depth > 1").join(parents, "parent", "left").select(*counted.columns, "parent_conv_id")
    top = counted.where("depth <= 1").withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(root_id)).cast("long"))
    return top.union(below).join(totals, "node").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
