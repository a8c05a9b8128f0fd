"""Near-duplicate documents by 64-bit SimHash fingerprints, compared through tables of pivot distances."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.llm.components import connected_components
from inkstone.llm.groups import group_starts, whole_groups
from inkstone.llm.storage import Workspace
from inkstone.session import ship_package
from inkstone.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Reference fingerprints; a pair is compared in full only if its distances to all of them nearly agree.
PIVOTS = np.array([xxhash.xxh64_intdigest(b"pivot %d" % i, SEED) for i in range(24)], dtype=np.uint64)
#: Fingerprints of one bucket that one task compares with one another; larger buckets are split into tiles.
TILE = 2048


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: each bit is the majority of that bit over the hashes of all word shingles."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    first, last = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    set_bits = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(first), 16384):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(first[at : at + 16384], last[at : at + 16384])]
        octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(first), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits``: the fingerprint of every document, as a signed 64-bit number."""

    ship_package(docs.sparkSession)
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, bits long"
    )


def bucket_masks(max_bits: int = MAX_BITS) -> list[int]:
    """Masks of which every two fingerprints within ``max_bits`` agree on at least one.

    The 64 bits form ``max_bits + 3`` blocks; differing bits touch at most ``max_bits`` of them, so three whole
    blocks are equal, and there is a mask for every three.
    """
    edges = np.linspace(0, 64, max_bits + 4).astype(int)
    blocks = [sum(1 << int(i) for i in range(a, b)) for a, b in zip(edges, edges[1:])]
    return [x | y | z for x, y, z in combinations(blocks, 3)]


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask)


def near_links(bits: DataFrame, max_bits: int = MAX_BITS, tile: int = TILE) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints that connect everything within ``max_bits`` differing bits.

    Fingerprints meet in buckets, one per mask. In a bucket, pairs already connected there are passed over, so a
    bucket gives fewer links than members rather than all pairs. Buckets above ``tile`` members are cut into
    tiles and every two tiles are compared in a task of their own. The keys are one row per fingerprint and mask,
    far more than Spark expects of a small table of fingerprints, so they are merged with the buckets, not broadcast.
    """
    keys = bits.select(
        "bits",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(_signed(m)).alias("bucket"))
            for i, m in enumerate(bucket_masks(max_bits))
        ])).alias("key"),
    ).select("bits", "key.*")
    shared = keys.groupBy("mask", "bucket").agg(F.count("*").alias("members")).where("members > 1")
    tiles = F.ceil(F.col("members") / tile)
    own = F.pmod(F.xxhash64("bits"), F.col("tiles"))
    met = (
        keys.join(shared.hint("merge"), ["mask", "bucket"])
        .withColumn("tiles", tiles)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
        .select(F.xxhash64("mask", "bucket", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"), "bits")
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["meeting"]):
            a, b = links_in_groups(table.column("bits").to_numpy().view(np.uint64),
                                   group_starts(table, ["meeting"]), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return met.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(run, "a long, b long")


def links_in_groups(bits: np.ndarray, starts: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each group, all fingerprints at most ``max_bits`` apart.

    The table of distances to the pivots decides most pairs: by the triangle inequality two fingerprints within
    ``max_bits`` have nearly equal distances to every pivot. Members are sorted by their first distance, so a
    member meets only those close to it in that order; the largest difference over all pivots discards most of
    them, and the rest are compared bit by bit.
    """
    n = len(bits)
    group = np.zeros(n, dtype=np.int64)
    group[starts[1:]] = 1
    group = np.cumsum(group)
    table = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], group))
    bits, table = bits[order], table[order]
    lows = starts[group]
    highs = np.append(starts[1:], n)[group]
    label = np.arange(n)
    found: list[tuple[int, int]] = []
    live = np.arange(n)
    lag = 0
    while len(live):
        lag += 1
        live = live[live + lag < highs[live]]
        live = live[table[live + lag, 0] - table[live, 0] <= max_bits]
        left = live[label[live] != label[live + lag]]
        left = left[np.abs(table[left] - table[left + lag]).max(axis=1, initial=0) <= max_bits]
        left = left[np.bitwise_count(bits[left] ^ bits[left + lag]) <= max_bits]
        for i in left.tolist():
            one, two = label[i], label[i + lag]
            if one != two:
                part = label[lows[i] : highs[i]]
                part[part == two] = one
                found.append((i, i + lag))
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return bits[pairs[:, 0]], bits[pairs[:, 1]]


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents are near-duplicates when a chain of fingerprints, each at most ``max_bits`` bits from the next, joins
    them; ``component_id`` is the smallest ``doc_id`` of the chain. Texts without words, null or empty, have
    fingerprint zero and link like any other. Equal fingerprints are compared once, so copies cost nothing more.
    Rows that repeat a ``doc_id`` each get their row; a null ``doc_id`` is never a ``component_id`` unless its
    component has no other. Other columns are ignored; an empty table gives an empty result.
    """
    workspace = Workspace(docs.sparkSession, "near-duplicates")
    prints = workspace.store(fingerprints(docs, shingle_words))
    distinct = workspace.store(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    roots = workspace.store(connected_components(near_links(distinct, max_bits), workspace))
    linked = distinct.join(roots.withColumnRenamed("node", "bits"), "bits")
    firsts = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(firsts, "root").select("bits", "component_id")
    named = distinct.join(linked, "bits", "left").select("bits", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(named, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                                             "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all ``documents`` of a dataset folder."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
