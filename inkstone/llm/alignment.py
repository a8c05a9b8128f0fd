"""Align the tokens of two tokenizers, and count which tokens end together over a whole corpus.

A text is first tokenised whole by both. Where a token with a leading space starts in both at the same byte, both had
ended there: these anchors cut the text into windows of about a word. The same windows come back all the time, so each
is aligned once and remembered by its token ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from inkstone.llm.storage import Workspace
from inkstone.session import ship_package
from inkstone.sources.tables import read_table

#: How byte-level vocabularies of this kind split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters of a text above which the slower of two equal encoders is used, whose memory does not grow with runs of spaces.
LONG_TEXT = 100_000
#: Windows that a Python worker remembers, and tokens of the longest one. Common windows come early, so the first are kept.
REMEMBERED_WINDOWS, REMEMBERED_TOKENS = 250_000, 40
#: Stands between the ids of both sides of a window.
NO_TOKEN = 0xFFFFFFFF
BETWEEN = NO_TOKEN.to_bytes(4, "little")
NOTHING = (0, 0, b"", b"")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself, or the next free from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class ByteTokens:
    """Encoder of a byte-level tokenizer file, with the bytes of each id.

    Merging by rank gives the file's own ids if every vocabulary entry encodes to itself, which is checked here.
    """

    def __init__(self, file: bytes):
        self.tokenizer = Tokenizer.from_buffer(file)
        self.tokenizer.encode_special_tokens = True  # their names in a text are plain text
        vocabulary = json.loads(file)["model"]["vocab"]
        if any([t.id for t in self.tokenizer.model.tokenize(word)] != [i] for word, i in vocabulary.items()):
            raise ValueError("an entry of the vocabulary does not encode to itself")
        octets = {ord(letter): octet for octet, letter in byte_letters().items()}
        ranks = {bytes([octets[ord(c)] for c in word]): i for word, i in vocabulary.items()}
        self.quick = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for content, i in ranks.items():
            self.bytes[i] = content

    def encode(self, text: str) -> np.ndarray:
        if len(text) > LONG_TEXT:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return self.quick.encode_to_numpy(text, disallowed_special=())


class PieceTokens:
    """Encoder of a sentence-piece model, which puts a space before the text, with the bytes of each id."""

    def __init__(self, file: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(pieces)]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text, num_threads=1), dtype=np.uint32)


class Aligner:
    """Aligns texts between a byte-level tokenizer and a sentence-piece model, given as the contents of their files."""

    def __init__(self, byte_file: bytes, piece_file: bytes):
        self.a, self.b = ByteTokens(byte_file), PieceTokens(piece_file)
        self.lengths = [np.array([len(x) for x in side.bytes]) for side in (self.a, self.b)]
        self.spaced = [np.array([x.startswith(b" ") for x in side.bytes]) for side in (self.a, self.b)]
        self.numbers = [str(i) for i in range(max(len(self.a.bytes), len(self.b.bytes)))]
        self.known: dict[bytes, tuple[bytes, bytes, bytes]] = {}

    def align(self, text: bytes | None) -> tuple[int, int, bytes, bytes]:
        """Tokens on either side, groups written as ``a1,a2|b1;a3|b2,b3``, and the linked pair of each group.

        A pair is coded as ``a * (size of b's vocabulary) + b``, in 64 bits. Texts that are empty or that either
        tokenizer does not give back byte for byte have no tokens.
        """
        if not text:
            return NOTHING
        readable = text.decode("utf-8", "replace")
        a, b = self.a.encode(" " + readable), self.b.encode(readable)
        size = 1 + len(text)
        if self.lengths[0][a].sum() != size or self.lengths[1][b].sum() != size:
            return NOTHING
        cuts_a, cuts_b = self.anchors(a, b, size)
        ids_a, ids_b = a.tobytes(), b.tobytes()
        keys = [ids_a[i:j] + BETWEEN + ids_b[k:m] for i, j, k, m in zip(
            cuts_a, [*cuts_a[1:], len(ids_a)], cuts_b, [*cuts_b[1:], len(ids_b)])]
        windows = [self.known.get(key) or self.describe(key) for key in keys]
        if b"".join([w[2] for w in windows]) != b" " + text:
            return NOTHING
        return len(a), len(b), b";".join([w[0] for w in windows]), b"".join([w[1] for w in windows])

    def anchors(self, a: np.ndarray, b: np.ndarray, size: int) -> tuple[list[int], list[int]]:
        """Where the tokens with a leading space that start at the same byte lie in the 32-bit ids of either side."""
        places = []
        for ids, lengths, spaced in zip((a, b), self.lengths, self.spaced):
            numbers = np.flatnonzero(spaced[ids])
            ends = np.cumsum(lengths[ids])
            places.append((numbers, ends[numbers] - lengths[ids[numbers]]))
        (numbers_a, starts_a), (numbers_b, starts_b) = places
        token_of_b = np.full(size, -1)
        token_of_b[starts_b] = numbers_b
        matches = token_of_b[starts_a]
        shared = matches >= 0
        return (numbers_a[shared] * 4).tolist(), (matches[shared] * 4).tolist()

    def describe(self, key: bytes) -> tuple[bytes, bytes, bytes]:
        """Groups, links and bytes of one window, given as the ids of both sides; the bytes are empty if the sides differ."""
        ids = array("I", key).tolist()
        cut = ids.index(NO_TOKEN)
        bytes_a, bytes_b, numbers, pieces = self.a.bytes, self.b.bytes, self.numbers, len(self.b.bytes)
        groups, links, group_a, group_b = [], array("q"), [], []
        rest, ahead = iter(ids[cut + 1 :]), 0
        for a in ids[:cut]:
            group_a.append(numbers[a])
            ahead += len(bytes_a[a])
            while ahead > 0:
                b = next(rest)
                group_b.append(numbers[b])
                ahead -= len(bytes_b[b])
            if not ahead:
                groups.append(f"{','.join(group_a)}|{','.join(group_b)}")
                links.append(a * pieces + b)
                group_a, group_b = [], []
        content = b"".join([bytes_a[i] for i in ids[:cut]])
        same = content == b"".join([bytes_b[i] for i in ids[cut + 1 :]])
        found = ";".join(groups).encode(), links.tobytes(), content if same else b""
        if len(ids) <= REMEMBERED_TOKENS and len(self.known) < REMEMBERED_WINDOWS:
            self.known[key] = found
        return found


_ALIGNERS: dict[int, Aligner] = {}


def worker_aligner(files: tuple[bytes, bytes]) -> Aligner:
    """The aligner of this Python worker, kept with the windows it remembers from task to task."""
    key = zlib.crc32(files[1], zlib.crc32(files[0]))
    if key not in _ALIGNERS:
        _ALIGNERS.clear()
        _ALIGNERS[key] = Aligner(*files)
    return _ALIGNERS[key]


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>"


def aligned_documents(docs: DataFrame, byte_file: bytes, piece_file: bytes) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, groups_sha256, links``: every document's alignment, with the linked pair of each group."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((byte_file, piece_file))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(shared.value)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                rows = [aligner.align(text.as_py()) for text in part.column(1)]
                offsets = np.cumsum([0, *(len(r[3]) // 8 for r in rows)], dtype=np.int32)
                links = np.frombuffer(b"".join([r[3] for r in rows]), dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                     pa.array(np.diff(offsets).astype(np.int64)),
                     pa.array([hashlib.sha256(r[2]).hexdigest() if r[2] else "" for r in rows], pa.string()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(links))],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, ALIGNED)


def link_counts(aligned: DataFrame, pieces: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every linked pair of the corpus in order, how often it is linked, and whether its second id has no more frequent link.

    Tokens that end together are each other's endings, so there are at most as many pairs as tokens have endings that
    are tokens too: a few hundred thousand for vocabularies of 50,000, however large the corpus is.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("count")).orderBy("link").toArrow()
    links, count = counts.column("link").to_numpy(), counts.column("count").to_numpy()
    highest = np.zeros(pieces, dtype=np.int64)
    np.maximum.at(highest, links % pieces, count)
    return links, count, count == highest[links % pieces]


def align_tokenizers(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` of every document.

    A is the byte-level tokenizer file, given a space before the text, and B the sentence-piece model, which puts it
    there itself. Groups are the smallest runs of tokens that cover the same bytes; the last tokens of a group are
    linked. A link's count is how often the corpus links its two ids; ``n_best`` is the number of links that no other
    link of their B id beats, and ``count_sum`` the sum of the counts. Names of special tokens are plain text. Texts
    that are null, empty, or not given back whole by both tokenizers have zeros and an empty ``groups_sha256``. Each
    row gives one row, also if a ``doc_id`` repeats; other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    files = []
    for path in (byte_tokenizer, piece_model):
        with open(path, "rb") as file:
            files.append(file.read())
    pieces = sentencepiece.SentencePieceProcessor(model_proto=files[1]).get_piece_size()
    aligned = Workspace(spark, "token-alignment").store(aligned_documents(docs, *files))
    shared = spark.sparkContext.broadcast(link_counts(aligned, pieces))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts, best = shared.value
        for batch in batches:
            column = batch.column("links")
            offsets = column.offsets.to_numpy()
            found = np.searchsorted(links, column.values.to_numpy()[offsets[0] : offsets[-1]])
            totals = [np.diff(np.concatenate(([0], np.cumsum(x[found], dtype=np.int64)))[offsets - offsets[0]]) for x in (best, counts)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_groups")), *map(pa.array, totals),
                 batch.column("groups_sha256")],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return aligned.mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of two public tokenizers, found under ``TOKENIZER_DIR``, over all ``documents`` of a dataset folder."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_table(spark, data_dir, "documents"),
                            os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
