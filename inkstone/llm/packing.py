"""Pack tokenised documents into training sequences of fixed length, by best fit in decreasing order."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from inkstone.session import ship_package
from inkstone.sources.tables import read_table

WINDOW = 2048
END_OF_DOCUMENT = 1
#: Tokens that are packed together; a task holds no more than these at a time.
BLOCK_TOKENS = 12_000_000
#: Words whose ids a Python worker remembers, twice at most.
REMEMBERED_WORDS = 500_000
#: Free places in a sequence above which it is topped up by cutting a piece of an emptier one.
TOLERATED_PADDING = 16
_LATIN = re.compile("[a-zß-öø-ÿ]+")
#: Punctuation between a Latin letter and white space. The tokenizer parts it from the word, and so does a space.
_MARKS = re.compile(rb"(?:(?<=[a-z])|(?<=\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]))([!-&(-/:-@\[-`{-~]+)(?=\s)")
#: Bytes of text that are encoded together; one longer text is encoded alone.
ENCODED_BYTES = 4_000_000


class WordEncoder:
    """Token ids of texts, remembered by word.

    Holds for tokenizers that lower-case, drop white space and never join words: the ids of a text are then those
    of its words, one after another. Words of Latin letters go straight to the tokenizer's model; all others pass
    through all its steps.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        # Byte-level vocabularies write each byte as a printable character: itself, or the next free one from 256 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in shown]
        self.letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Ids of UTF-8 texts as little-endian unsigned 32-bit numbers, each with the end-of-document id.

        The words that are new in all of the texts are learned together.
        """
        split = []
        for text in texts:
            text = text or b""
            if b"<|" not in text:  # names of special tokens keep their case
                text = _MARKS.sub(rb" \1", text.lower())
            split.append(text.split())
        new = set().union(*split).difference(self.known)
        if new:
            if len(self.known) > REMEMBERED_WORDS:
                self.known, self.older = {}, self.known
                new = set().union(*split)
            self.learn(new)
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        return [b"".join([*map(self.known.__getitem__, words), end]) for words in split]

    def learn(self, words: Iterable[bytes]) -> None:
        rest = []
        for word in words:
            if (ids := self.older.get(word)) is not None:
                self.known[word] = ids
            elif _LATIN.fullmatch(letters := word.decode()):
                tokens = self.tokenizer.model.tokenize("".join([self.letters[b] for b in word]))
                self.known[word] = b"".join([t.id.to_bytes(4, "little") for t in tokens])
            else:
                rest.append((word, letters))
        for (word, _), found in zip(rest, self.tokenizer.encode_batch([t for _, t in rest], add_special_tokens=False)):
            self.known[word] = np.array(found.ids, dtype="<u4").tobytes()


class OpenWindows:
    """Open windows by free places, with a segment tree that finds the tightest one that still holds a piece."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.tree = [0] * (2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, free: int, number: int) -> None:
        self.windows[free].append(number)
        self._count(free, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return ``(free, number)`` of the window with the least free places of at least ``length``."""
        node = self.size + length
        if not self.tree[node]:
            while node > 1 and (node & 1 or not self.tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.tree[2 * node] else 2 * node + 1
        free = node - self.size
        self._count(free, -1)
        return free, self.windows[free].pop()

    def _count(self, free: int, change: int) -> None:
        node = self.size + free
        while node:
            self.tree[node] += change
            node >>= 1


def pack(lengths: np.ndarray, window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that place every token of every document.

    Documents longer than a window are first cut into full windows; the rests are placed longest first, each in
    the open window it fills best. Windows left with more than ``TOLERATED_PADDING`` free places are then topped
    up from the emptiest ones, whose pieces are cut for it.
    """
    pieces, rests, sequences = [], [], 0
    for document, length in enumerate(lengths.tolist()):
        full = length // window
        pieces += [(document, i * window, window, sequences + i, 0) for i in range(full)]
        sequences += full
        if length % window:
            rests.append((length % window, document, full * window))
    rests.sort(key=lambda r: (-r[0], r[1]))
    open_windows = OpenWindows(window)
    content: list[list[tuple[int, int, int]]] = []
    for length, document, start in rests:
        free, number = open_windows.take(length) or (window, len(content))
        if number == len(content):
            content.append([])
        content[number].append((document, start, length))
        if free > length:
            open_windows.add(free - length, number)
    content = top_up(content, window)
    for number, held in enumerate(content, sequences):
        offset = 0
        for document, start, length in held:
            pieces.append((document, start, length, number, offset))
            offset += length
    return pieces


def top_up(content: list[list[tuple[int, int, int]]], window: int) -> list[list[tuple[int, int, int]]]:
    """Fill the gaps of fuller windows with tokens of the emptiest, until at most one is left with a large gap."""
    filled = sorted(([sum(p[2] for p in held), held] for held in content), key=lambda w: w[0])
    low, high = 0, len(filled) - 1
    while low < high:
        gap = window - filled[high][0]
        if gap <= TOLERATED_PADDING:
            high -= 1
            continue
        document, start, length = filled[low][1].pop()
        moved = min(gap, length)
        if moved < length:
            filled[low][1].append((document, start, length - moved))
        filled[high][1].append((document, start + length - moved, moved))
        filled[high][0] += moved
        filled[low][0] -= moved
        low += not filled[low][1]
    return [held for _, held in filled if held]


SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    Each task packs its documents in blocks of bounded size, so nothing is shuffled and no task depends on
    another; ``sequence_id`` is unique over all tasks. Null and empty texts are one end-of-document token. Every row
    counts as a document of its own, also if a ``doc_id`` repeats. Other columns are ignored; an empty table gives
    an empty result. The tokenizer file is sent to the executors.
    """
    spark = docs.sparkSession
    ship_package(docs.sparkSession)
    with open(tokenizer_path, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared)
        sequence = TaskContext.get().partitionId() << 40
        names, tokens, held = [], [], 0
        for some_names, some_texts in bounded(batches, ENCODED_BYTES):
            for name, ids in zip(some_names, encoder.encode(some_texts)):
                names.append(name)
                tokens.append(ids)
                held += len(ids) // 4
                if held >= BLOCK_TOKENS:
                    result, sequence = packed_rows(names, tokens, sequence, window)
                    yield result
                    names, tokens, held = [], [], 0
        if names:
            yield packed_rows(names, tokens, sequence, window)[0]

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, SCHEMA)


def bounded(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[list, list]]:
    """Names and texts of the batches in lists that hold ``size`` bytes of text at most, or one text."""
    for batch in batches:
        names, texts, held = [], [], 0
        for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or b""
            if texts and held + len(text) > size:
                yield names, texts
                names, texts, held = [], [], 0
            names.append(name)
            texts.append(text)
            held += len(text)
        if texts:
            yield names, texts


_ENCODERS: dict[int, WordEncoder] = {}


def worker_encoder(shared) -> WordEncoder:
    """The encoder of this Python worker, kept with its remembered words from task to task."""
    key = zlib.crc32(shared.value)
    if key not in _ENCODERS:
        import tempfile

        with tempfile.NamedTemporaryFile(suffix=".json") as file:
            file.write(shared.value)
            file.flush()
            _ENCODERS.clear()
            _ENCODERS[key] = WordEncoder(file.name)
    return _ENCODERS[key]


def packed_rows(names: list, tokens: list[bytes], first: int, window: int) -> tuple[pa.RecordBatch, int]:
    """The pieces of one block as rows, and the next free sequence number."""
    lengths = np.array([len(t) // 4 for t in tokens])
    pieces = pack(lengths, window)
    document, start, length, sequence, offset = map(np.array, zip(*pieces))
    sums = [zlib.crc32(memoryview(tokens[d])[4 * s : 4 * (s + n)]) for d, s, n, _, _ in pieces]
    columns = [pa.array([names[d] for d in document], pa.int64()), start, length, pa.array(sums, pa.int64()),
               lengths[document], sequence + first, offset]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in SCHEMA.split(", ")])
    return batch, first + int(sequence.max()) + 1


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` of a dataset folder in sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), path)
