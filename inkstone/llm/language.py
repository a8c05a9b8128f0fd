"""The language of a document: the one whose dictionary compresses its text best."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.llm.compression import compressed_length
from inkstone.llm.samples import fold, sample_per_class
from inkstone.session import ship_package
from inkstone.sources.tables import read_table

UNDETERMINED = "und"
#: Documents of each language that its dictionary is made of at most, and characters of each.
SAMPLE_DOCUMENTS = 300
SAMPLE_CHARACTERS = 4000
DICTIONARY_BYTES = 50_000
#: Bytes compressed at a time; in longer pieces a text would serve as its own dictionary.
PIECE = 800
MIN_MATCH = 5
#: Bytes saved per byte of text below which the two best languages count as too close to tell apart.
MARGIN = 0.01
HELD_OUT_FOLDS, HELD_OUT = 4, 2
_OTHER = re.compile(r"[\W\d_]+")


def letters_only(text: str) -> bytes:
    """Runs of letters in lower case, with single spaces around them."""
    return f" {_OTHER.sub(' ', text.lower()).strip()} ".encode()


def language_dictionaries(sample: Iterable[tuple[str, str]]) -> dict[str, bytes]:
    """Raw-content dictionaries of one size at most, of running text without repeats, from ``(language, text)`` pairs."""
    texts: dict[str, dict[bytes, None]] = defaultdict(dict)
    for language, text in sample:
        texts[language][letters_only(text)] = None
    return {language: b"".join(texts[language])[:DICTIONARY_BYTES] for language in sorted(texts)}


def language_scorer(dictionaries: dict[str, bytes]):
    """A function from a text to ``(language, score, margin)``."""
    names = list(dictionaries)
    lengths = [compressed_length(d, MIN_MATCH) for d in dictionaries.values()]

    def score(text: str | None) -> tuple[str, float, float]:
        if not names or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        content = letters_only(text)
        pieces = [content[i : i + PIECE] for i in range(0, len(content), PIECE)]
        total = np.array([sum(map(length, pieces)) for length in lengths], dtype=float)
        best = int(total.argmin())
        rest = np.delete(total, best)
        margin = (rest.min() - total[best]) / len(content) if len(rest) else 1.0
        # A byte saved is worth eight bits of evidence; damped, since neighbouring bytes are not independent.
        weight = np.exp(-np.clip((total - total[best]) * 0.5, 0, 50))
        return names[best], float(1 / weight.sum()), float(margin)

    return score


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``doc_id, lang_pred, score, margin`` of every document, from its whole text alone."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = language_scorer(shared.value)
        for batch in batches:
            rows = [scorer(t.as_py()) for t in batch.column(1)]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "lang_pred", "score", "margin"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, margin double")


def classify_language(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, margin, rejected`` of every document.

    Dictionaries are made from a bounded sample of the documents with a language outside the held-out fold. A
    text that is null or has no letter is ``und`` with score 0. ``rejected`` marks predictions whose margin over
    the second language is below ``MARGIN`` bytes per byte of text, and all ``und``; the nearest language is
    named all the same. Ties go to the first language by name. Other columns are ignored; an empty table gives an
    empty result.
    """
    held_out = F.coalesce(fold(F.col("doc_id"), HELD_OUT_FOLDS) == HELD_OUT, F.lit(False))
    known = docs.where("lang is not null").where(~held_out).select("doc_id", "lang")
    model = language_dictionaries(sample_per_class(known, "lang", docs, SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS))
    found = identify_language(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin",
                        ((F.col("lang_pred") == UNDETERMINED) | (F.col("margin") < MARGIN)).alias("rejected"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all ``documents`` of a dataset folder."""
    return classify_language(read_table(spark, data_dir, "documents"))
