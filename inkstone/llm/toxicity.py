"""Toxic documents, found by how much better their passages compress with a toxic than with an ordinary dictionary."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.llm.compression import compressed_length
from inkstone.llm.samples import fold, sample_per_class
from inkstone.session import ship_package
from inkstone.sources.tables import read_table

WINDOW_WORDS = 6
MIN_MATCH = 3
#: Documents of each class that the model is fitted on at most, and characters of each.
SAMPLE_DOCUMENTS = 3000
SAMPLE_CHARACTERS = 10_000
ORDINARY_WORDS = 2000
#: Different words before it that a word of the toxic dictionary needs, and how much more often toxic texts use it.
TELLING_USES, TELLING_RATIO = 5, 60
HELD_OUT_FOLDS = 5
_MARKS = bytes(set(range(33, 127)) - set(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ'"))


def plain_words(text: bytes) -> list[bytes]:
    """Words in lower case without punctuation."""
    return text.lower().translate(None, _MARKS).split()


@dataclass
class ToxicityModel:
    """Two dictionaries and the calibrated weights that turn compression gains into a probability."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    def features(self) -> Callable[[bytes | None], list[float]]:
        """A function from a UTF-8 text to its largest compression gains and its length.

        The gain of a window is its compressed length with the ordinary dictionary less that with the toxic
        one. Windows start with a phrase that both dictionaries hold: zstandard stores a short input as it is
        unless something in it compresses well, and would hide small gains.
        """
        ordinary = compressed_length(self.ordinary, MIN_MATCH)
        toxic = compressed_length(self.toxic, MIN_MATCH)
        opening = self.ordinary[-40:]

        def measure(text: bytes | None) -> list[float]:
            words = plain_words(text or b"")
            gains = [0, 0, 0]
            for i in range(0, len(words), WINDOW_WORDS):
                window = opening + b" ".join(words[i : i + WINDOW_WORDS]) + b" "
                gain = ordinary(window) - toxic(window)
                if gain > 1:
                    gains.append(gain)
            return [1.0, *sorted(gains, reverse=True)[:3], float(np.log1p(len(words)))]

        return measure


def learn_toxicity(sample: Iterable[tuple[int, str]], toxic_share: float = 0.5) -> ToxicityModel:
    """Fit on ``(label, text)`` pairs, label 1 being toxic; ``toxic_share`` is their share where the model is used.

    Half of the texts make the dictionaries. The toxic one holds, after all of the ordinary one, the words that
    toxic texts use far more often; a word counts once for each different word before it, so copies of a text do
    not weigh. The other half calibrates the weights. A sample without toxic texts gives scores near zero.
    """
    texts = [(int(label), text.encode()) for label, text in dict.fromkeys((l, t) for l, t in sample)]
    before = {0: defaultdict(set), 1: defaultdict(set)}
    for label, text in texts[::2]:
        words = plain_words(text)
        for previous, word in zip([b"", *words], words):
            before[label][word].add(previous)
    seen = {label: Counter({w: len(p) for w, p in words.items()}) for label, words in before.items()}
    total = {label: max(1, sum(counts.values())) for label, counts in seen.items()}
    telling = [(n, w) for w, n in seen[1].items()
               if n >= TELLING_USES and n / total[1] > TELLING_RATIO * (seen[0][w] + 0.5) / total[0]]
    common = sorted((n, w) for w, n in seen[0].most_common(ORDINARY_WORDS))
    ordinary = b" " + b" ".join(w for _, w in common) + b" "
    toxic = ordinary + b" ".join(w for _, w in sorted(telling)) + b" "
    model = ToxicityModel(toxic, ordinary, np.zeros(5))
    measure = model.features()
    rows = texts[1::2] or [(0, b"")]
    labels = np.array([label for label, _ in rows], dtype=float)
    model.weights = fit_logistic(np.array([measure(text) for _, text in rows]), labels)
    odds = lambda share: np.log(np.clip(share, 0.001, 0.999) / (1 - np.clip(share, 0.001, 0.999)))
    model.weights[0] += odds(toxic_share) - odds(labels.mean())
    return model


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression with a small ridge penalty, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - ridge * w
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge * np.eye(len(w)), slope)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score``: the probability, from the whole text alone, that each document is toxic."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure, weights = shared.value.features(), shared.value.weights
        for batch in batches:
            gains = np.array([measure(t.as_py()) for t in batch.column(1)]).reshape(-1, len(weights))
            score = 1 / (1 + np.exp(-np.clip(gains @ weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, score double")


def train_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents outside the held-out fold, and on the share of toxic ones."""
    known = labels.where(F.col("toxic").isin(0, 1) & (fold(F.col("doc_id"), HELD_OUT_FOLDS) != 0)).dropDuplicates(["doc_id"])
    share = known.agg(F.avg("toxic")).first()[0]
    return learn_toxicity(sample_per_class(known, "toxic", docs, SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS), share or 0.0)


def classify_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document.

    ``held_out`` marks the fold whose labels the model never saw. Null and empty texts get the score of a text
    without any sign of toxicity. Labels other than 0 and 1 and labels without a document are passed over. Each
    row of ``docs`` gives one row; other columns are ignored; an empty table gives an empty result.
    """
    scored = score_toxicity(docs, train_on_labels(docs, labels))
    return scored.select("doc_id", F.coalesce(fold(F.col("doc_id"), HELD_OUT_FOLDS) == 0, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents`` of a dataset folder, learned from its ``labels``."""
    return classify_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
