"""Remove passages that an earlier document already has, with suffix automata over shards of reference passages.

An automaton of all documents would fit no machine, and streaming every document past every shard would cost the
square of the corpus. Each window of words therefore has an anchor, the smallest hash among its short word runs.
Equal windows have equal anchors, so documents are cut into passages of one anchor, and a passage is only streamed
through the automaton of its anchor's shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.llm.groups import group_starts, whole_groups
from inkstone.llm.storage import Workspace
from inkstone.llm.suffix_automaton import SuffixAutomaton
from inkstone.session import ship_package
from inkstone.sources.tables import read_table

WINDOW_WORDS = 50
#: Words of the runs that anchors are chosen from.
ANCHOR_WORDS = 16
#: Different passages of one anchor that share an automaton at most. Beyond, each window becomes its own shard.
SHARD_PASSAGES = 400
#: Words hashed at a time, so that a very long text needs no more memory than others.
STRETCH = 200_000
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    """The powers 0 to ``STRETCH`` of a number, modulo 2 to the 64."""
    factors = np.full(STRETCH + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit sums evenly, so that the smallest one is a random choice."""
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(29)


def anchored_passages(words: list[bytes], window: int = WINDOW_WORDS, run: int = ANCHOR_WORDS) -> Iterator[np.ndarray]:
    """Arrays ``(start, windows, anchor, content)``: stretches of successive windows with the same anchor.

    A passage of k windows has k + window - 1 words; ``content`` is the hash of them. Every window is in one passage.
    """
    run = min(run, window)
    choices = window - run + 1
    for at in range(0, len(words) - window + 1, STRETCH - window + 1):
        part = words[at : at + STRETCH]
        hashes = _mix(np.fromiter(map(xxhash.xxh3_64_intdigest, part), np.uint64, len(part)))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * _POWERS[: len(part)])))
        least = _mix((sums[run:] - sums[:-run]) * _INVERSES[: len(part) - run + 1])
        reach = 1
        while reach < choices:  # doubles the reach of each minimum up to all runs of a window
            step = min(reach, choices - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        new = np.concatenate(([True], least[1:] != least[:-1]))
        begins = np.flatnonzero(new)
        since = np.arange(len(least)) - np.repeat(begins, np.diff(np.append(begins, len(least))))
        starts = np.flatnonzero(since % choices == 0)  # text that repeats itself keeps an anchor for long
        counts = np.diff(np.append(starts, len(least)))
        content = _mix((sums[starts + counts + window - 1] - sums[starts]) * _INVERSES[starts])
        yield np.array([starts + at, counts, least[starts].view(np.int64), content.view(np.int64)])


def passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, start, windows, anchor, content`` of every passage of every document."""

    ship_package(docs.sparkSession)
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for found in anchored_passages((text.as_py() or b"").split(), window):
                    yield doc_id, found

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for doc_id, found in cut(batches):
            held.append(np.vstack((np.full(found.shape[1], doc_id), found)))
            rows += found.shape[1]
            if rows > 100_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.hstack(held)], names)
                held, rows = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.hstack(held)], names)

    names = ["doc_id", "start", "windows", "anchor", "content"]
    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, ", ".join(f"{n} long" for n in names))


def reference_words(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """The words of the ``wanted`` passages, read from the documents that have them first.

    Passages of crowded anchors come as one row per window, with a 128-bit hash in place of the words.
    """
    by_document = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "anchor", "content", "crowded")).alias("cuts"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).join(by_document, "doc_id")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, cuts in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("cuts")):
                words = text.as_py().split()
                for c in cuts.as_py():
                    part = words[c["start"] : c["start"] + c["windows"] + window - 1]
                    if c["crowded"]:
                        rows += [(doc_id, c["anchor"], c["content"], i, None, xxhash.xxh3_128_digest(b" ".join(part[i : i + window])))
                                 for i in range(c["windows"])]
                    else:
                        rows.append((doc_id, c["anchor"], c["content"], 0, b" ".join(part), None))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64()] * 4 + [pa.binary()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "anchor", "content", "at", "words", "digest"])

    return texts.select("doc_id", "text", "cuts").mapInArrow(
        run, "doc_id long, anchor long, content long, at long, words binary, digest binary")


def known_spans(passages_of_anchor: Iterable[tuple[int, bytes]], window: int) -> Iterator[tuple[int, int, int]]:
    """``(passage number, from, to)`` of the maximal spans whose windows all occur in passages of smaller documents.

    Takes ``(doc_id, words)`` of one shard in order of ``doc_id``. Each document's passages are streamed through the
    automaton of all earlier documents, and only then added to it.
    """
    automaton = SuffixAutomaton()
    current, waiting = None, []
    for number, (doc_id, text) in enumerate(passages_of_anchor):
        if doc_id != current:
            for words in waiting:
                automaton.add(words)
            current, waiting = doc_id, []
        words = text.split()
        waiting.append(words)
        span = None
        for end, length in enumerate(automaton.matching_lengths(words), 1):
            if length >= window:
                if span and end - window <= span[1]:
                    span[1] = end
                else:
                    if span:
                        yield number, *span
                    span = [end - window, end]
        if span:
            yield number, *span


def match_shards(references: DataFrame, window: int) -> DataFrame:
    """``anchor, content, from, to``: spans of passages, in words, that smaller documents have too."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["anchor"], 5000):
            starts = group_starts(table, ["anchor"])
            ids, words = table.column("doc_id").to_pylist(), table.column("words").to_pylist()
            spans = [(low + number, begin, end) for low, high in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)])
                     for number, begin, end in known_spans(zip(ids[low:high], words[low:high]), window)]
            rows, begins, ends = np.array(spans, dtype=np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(table.column(c).to_numpy()[rows]) for c in ("anchor", "content")] + [pa.array(begins), pa.array(ends)],
                ["anchor", "content", "from", "to"])

    shards = references.where("words is not null").select("anchor", "content", "doc_id", "words")
    matched = shards.repartition("anchor").sortWithinPartitions("anchor", "doc_id").mapInArrow(
        run, "anchor long, content long, from long, to long")
    windows = references.where("words is null")
    first = windows.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    single = windows.join(first, "digest").where("first_id < doc_id")
    return matched.union(single.select("anchor", "content", F.col("at").alias("from"), (F.col("at") + window).alias("to")))


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS, shard_passages: int = SHARD_PASSAGES) -> DataFrame:
    """``doc_id, from, to``: word spans of documents that are covered by windows found in a smaller ``doc_id``.

    Equal passages are represented by their first document; a passage that is wholly equal to that one is repeated
    as a whole. The representatives of an anchor are matched with one another in its shard.
    """
    workspace = Workspace(docs.sparkSession, "substring-dedup")
    cut = workspace.store(passages(docs, window))
    shared = (
        cut.groupBy("anchor")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), (F.min("content") != F.max("content")).alias("mixed"))
        .where("low < high").select("anchor", "mixed")
    )
    repeated = workspace.store(cut.join(shared, "anchor"))
    first = workspace.store(
        repeated.groupBy("anchor", "content")
        .agg(F.min(F.struct("doc_id", "start", "windows")).alias("first"), F.first("mixed").alias("mixed"))
        .select("anchor", "content", "first.*", "mixed")
    )
    mixed = first.where("mixed")
    crowds = mixed.groupBy("anchor").agg((F.count("*") > shard_passages).alias("crowded"))
    references = workspace.store(reference_words(docs, mixed.join(crowds, "anchor"), window))
    partly = match_shards(references, window)
    whole = repeated.join(first.select("anchor", "content", F.col("doc_id").alias("first_id")), ["anchor", "content"])
    later = whole.where("doc_id > first_id").select(
        "doc_id", F.col("start").alias("from"), (F.col("start") + F.col("windows") + window - 1).alias("to"))
    earliest = whole.where("doc_id = first_id and mixed").join(partly, ["anchor", "content"]).select(
        "doc_id", (F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))
    return later.union(earliest)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256, kept_text`` of every document.

    Every word goes that lies in a window of ``window`` words which also starts in a document with a smaller
    ``doc_id``; windows are judged on the texts as given. Words are parted by spaces, tabs and line breaks and the
    kept ones joined by single spaces. Null and empty texts have no words. Rows that repeat a ``doc_id`` count as one
    document and must have the same text; rows without ``doc_id`` stay whole. Other columns are ignored; an empty
    table gives an empty result.
    """
    spans = repeated_spans(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("spans"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).join(spans, "doc_id", "left")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                words = (text.as_py() or b"").split()
                gone = np.zeros(len(words) + 1, dtype=np.int64)
                for span in spans.as_py() or ():
                    gone[span["from"]] += 1
                    gone[span["to"]] -= 1
                kept = np.flatnonzero(np.cumsum(gone[:-1]) == 0)
                counts.append(len(words))
                removed.append(len(words) - len(kept))
                texts.append(b" ".join(words if len(kept) == len(words) else [words[i] for i in kept.tolist()]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return texts.select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all ``documents`` of a dataset folder without repeated passages, as counts and digests."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).drop("kept_text")
