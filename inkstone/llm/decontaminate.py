"""Find benchmark items in documents, also with small edits, by exact pieces and bit-parallel edit distance."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.session import ship_package
from inkstone.sources.tables import read_table

#: Edits allowed per character of an item.
EDIT_RATE = 0.06
#: Items are searched for in blocks of this many characters at most (or one item), so that a block's automaton
#: stays small on every executor however large the benchmark is.
BLOCK_CHARACTERS = 2_000_000
_BETWEEN_WORDS = re.compile(r"[\W_]+")


def plain(text: str | None) -> str:
    """Words in lower case with one space between them, without punctuation."""
    return _BETWEEN_WORDS.sub(" ", (text or "").lower()).strip()


def closest_end(item: str, text: str, budget: int) -> tuple[int, int] | None:
    """Least edit distance between ``item`` and any part of ``text``, with the end of that part; None above ``budget``.

    Myers' bit-parallel algorithm: one column of the distance table is held as two bit vectors, of the rows where
    the distance grows and where it falls.
    """
    m = len(item)
    positions: dict[str, int] = defaultdict(int)
    for i, character in enumerate(item):
        positions[character] |= 1 << i
    every, last = (1 << m) - 1, 1 << (m - 1)
    up, down, distance = every, 0, m
    best = (budget + 1, 0)
    for end, character in enumerate(text, 1):
        equal = positions.get(character, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rises = down | ~(diagonal | up) & every
        falls = up & diagonal
        distance += bool(rises & last) - bool(falls & last)
        rises = rises << 1 & every
        falls = falls << 1 & every
        up = falls | ~(diagonal | rises) & every
        down = rises & diagonal
        if distance < best[0]:
            best = (distance, end)
            if not distance:
                break
    return best if best[0] <= budget else None


class BenchmarkSearch:
    """Searches texts for a block of benchmark items."""

    def __init__(self, items: Iterable[tuple[int, str]], edit_rate: float = EDIT_RATE):
        """An item of n characters may differ by ``n * edit_rate`` edits. Cut into one piece more than that, at
        least one piece of it is found unchanged wherever the item is, so exact hits of pieces lead to every match."""
        # With a space on either side an item is only found as whole words: "ten" is not in "often".
        self.items = [(item_id, f" {text} ", int(len(text) * edit_rate)) for item_id, text in items if text]
        places = defaultdict(list)
        for number, (_, text, budget) in enumerate(self.items):
            edges = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(edges, edges[1:]):
                places[text[start:end]].append((number, start))
        self.pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self.pieces.add_word(piece, (len(piece), found))
        self.pieces.make_automaton()

    def search(self, text: str | None) -> list[tuple[int, int, int]]:
        """``(item_id, distance, end)`` of the closest match of every item the text holds."""
        text = plain(text)
        if not text or not self.items:
            return []
        size, text = len(text), f" {text} "
        begins = defaultdict(set)
        for end, (length, places) in self.pieces.iter(text):
            for number, start in places:
                begins[number].add(end + 1 - length - start)
        found = []
        for number, starts in begins.items():
            item_id, item, budget = self.items[number]
            best = None
            for low, high in merged(starts, 2 * budget):
                low = max(0, low - budget)
                match = closest_end(item, text[low : high + len(item) + budget], budget)
                if match and (best is None or match[0] < best[0]):
                    best = (match[0], low + match[1])
            if best:
                found.append((item_id, best[0], min(size, max(0, best[1] - 2))))
        return found


def merged(starts: set[int], gap: int) -> list[tuple[int, int]]:
    """Ranges that cover the starts, joined where they lie at most ``gap`` apart."""
    ranges: list[list[int]] = []
    for start in sorted(starts):
        if ranges and start - ranges[-1][1] <= gap:
            ranges[-1][1] = start
        else:
            ranges.append([start, start])
    return [tuple(r) for r in ranges]


def benchmark_blocks(benchmark: DataFrame, block_characters: int = BLOCK_CHARACTERS) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of bounded size, one block on the driver at a time."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").orderBy("item_id", "text").toLocalIterator():
        text = plain(row["text"])
        if block and size + len(text) > block_characters:
            yield block
            block, size = [], 0
        block.append((row["item_id"], text))
        size += len(text)
    if block:
        yield block


SCHEMA = "doc_id long, item_id long, distance int, match_end long"


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """``doc_id, item_id, distance, match_end`` for every benchmark item that a document holds.

    Texts are compared as lower-case words without punctuation. An item is held if some part of the document is at
    most ``edit_rate`` edits per character away from it, counting the spaces around its words; items too short for one
    edit must occur as they are.
    ``match_end`` counts characters of the document's words so written. Null, empty and wordless texts match
    nothing; repeated rows and items each give their own rows; other columns are ignored. Documents are only read,
    never shuffled, once per block of items.
    """
    ship_package(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = docs.sparkSession.createDataFrame([], SCHEMA)
    for number, block in enumerate(benchmark_blocks(benchmark)):
        shared = context.broadcast(block)

        def run(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            search = BenchmarkSearch(shared.value, edit_rate).search
            for batch in batches:
                rows = [(doc_id, *match) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                        for match in search(text.as_py())]
                columns = list(zip(*rows)) or [(), (), (), ()]
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["doc_id", "item_id", "distance", "match_end"])

        matches = texts.mapInArrow(run, SCHEMA)
        found = matches if number == 0 else found.union(matches)
    return found


def document_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of a dataset folder's ``benchmark`` held by its ``documents``."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
