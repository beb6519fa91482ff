"""Toxicity scores from two class-conditional Kneser-Ney language models over the letters of words.

One model is fitted on toxic and one on ordinary labelled documents. Both back off to the same distribution, counted over
the whole corpus, so an expression that labelled documents hardly show has nearly the same likelihood under both. A word's
evidence is the difference of its two log-likelihoods. One insult makes a long document toxic, so a document is judged by
its strongest word as well as by the mean over all its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incrementum.llm.arrays import blocks, text_bytes
from incrementum.llm.labelled import Labelled, fold, labelled_rows

ORDER = 5  # a letter is predicted from the four before it in its word
BITS = 5
DISCOUNT = 2.0
# Letters without case, digits, and the bytes of other letters in four groups; all else ends a word. With 32 symbols there
# are 2**25 sequences at most, which bounds every table below.
SYMBOL = np.zeros(256, dtype=np.int32)
SYMBOL[65:91] = SYMBOL[97:123] = np.arange(1, 27)
SYMBOL[48:58] = 27
SYMBOL[128:] = 28 + np.arange(128) % 4
#: Weights (constant, strongest word, mean) that calibration starts from and, with few labels, stays near.
PRIOR = np.array([-6.0, 1.0, 0.0])


@dataclass(frozen=True)
class Model:
    """Letter sequences in ascending order, the log-likelihood ratio of their last letter, and the calibration weights."""

    grams: np.ndarray
    ratio: np.ndarray
    weights: np.ndarray

    def find(self, grams: np.ndarray) -> np.ndarray:
        """The ratio of each sequence; 0 between words and for sequences that the corpus didn't show."""
        if not len(self.grams):
            return np.zeros(len(grams), np.float32)
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        return np.where((self.grams[at] == grams) & (grams != 0), self.ratio[at], np.float32(0))


def letter_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each byte's sequence of up to ORDER symbols in its word, the ends of the words, and the offsets between texts."""
    flat, bounds = text_bytes(pc.binary_join_element_wise(pc.fill_null(column, ""), "", " "))
    symbol = SYMBOL[flat]
    grams, before = symbol.copy(), symbol
    inside = np.concatenate((np.zeros(1, np.int32), symbol[:-1] != 0), dtype=np.int32)[: len(symbol)]
    for k in range(1, ORDER):
        before = np.concatenate((np.zeros(1, np.int32), before[:-1]))[: len(symbol)] * inside
        grams += before << (BITS * k)
    ends = symbol == 0
    ends[1:] &= symbol[:-1] != 0
    if len(ends):
        ends[0] = False
    return grams, np.flatnonzero(ends) + 1, bounds


def _count_rows(labelled: Broadcast) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1):
            grams, _, bounds = letter_grams(batch.column(1))
            label, part = labelled.value.find(pc.fill_null(batch.column(0), -1).to_numpy())
            label = np.where(part > 1, label, -1)
            found, every = np.unique(grams, return_counts=True)
            columns = [pa.array(found), pa.array(every)]
            for kind in (1, 0):
                own = [grams[bounds[i] : bounds[i + 1]] for i in np.flatnonzero(label == kind)]
                own, n = np.unique(np.concatenate(own), return_counts=True) if own else (found[:0], every[:0])
                count = np.zeros(len(found), np.int64)
                count[np.searchsorted(found, own)] = n
                columns.append(pa.array(count))
            yield pa.RecordBatch.from_arrays(columns, ["gram", "every", "toxic", "ordinary"])

    return run


def _smoothed(count: np.ndarray, context: np.ndarray, backoff: np.ndarray) -> np.ndarray:
    """Discounted relative frequency of each sequence after its context; what is taken off goes to `backoff`."""
    total = np.bincount(context, count)[context]
    free = np.bincount(context, np.minimum(count, DISCOUNT))[context]
    return np.where(total > 0, (np.maximum(count - DISCOUNT, 0) + free * backoff) / np.maximum(total, 1), backoff)


def log_ratios(grams: np.ndarray, every: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """log P(last symbol | the ones before, toxic) - log P(last symbol | the ones before, ordinary) for each sequence."""
    context = np.unique(grams >> BITS, return_inverse=True)[1]
    # The lowest level is Kneser-Ney's continuation count: in how many different contexts does the shorter sequence occur?
    short, at = np.unique(grams & ((1 << BITS * (ORDER - 1)) - 1), return_inverse=True)
    contexts = np.bincount(at).astype(float)
    start = np.unique(short >> BITS, return_inverse=True)[1]
    continued = contexts / np.bincount(start, contexts)[start]
    shared = _smoothed(every.astype(float), context, continued[at])
    return np.log(_smoothed(toxic.astype(float), context, shared) / _smoothed(ordinary.astype(float), context, shared))


def evidence(column: pa.Array, model: Model) -> np.ndarray:
    """Two columns: the strongest word's evidence and the mean over all words; zeros for a text without words."""
    grams, ends, bounds = letter_grams(column)
    sums = np.concatenate(([0.0], np.cumsum(model.find(grams), dtype=np.float64)))
    words = np.diff(sums[ends], prepend=0.0)
    first = np.searchsorted(ends, bounds, side="right")
    out = np.zeros((len(column), 2))
    full = np.flatnonzero(first[1:] > first[:-1])
    if len(full):
        starts = first[:-1][full]
        out[full, 0] = np.maximum.reduceat(words, starts)
        out[full, 1] = np.add.reduceat(words, starts) / (first[1:] - first[:-1])[full]
    return out


def probability(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + found @ weights[1:], -500, 500)))


def calibrate(found: np.ndarray, label: np.ndarray, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton steps with a penalty for leaving PRIOR."""
    x = np.column_stack([np.ones(len(found)), found])
    w = PRIOR.copy()
    for _ in range(steps):
        p = probability(found, w)
        slope = x.T @ (p - label) + 0.1 * (w - PRIOR)
        move = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
        w -= move / max(1.0, np.abs(move).max())
    return w


def _evidence_rows(model: Broadcast, labelled: Broadcast) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1):
            label, _ = labelled.value.find(pc.fill_null(batch.column(0), -1).to_numpy())
            known = np.flatnonzero(label >= 0)
            found = evidence(batch.column(1).take(pa.array(known)), model.value)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1]), pa.array(label[known])], ["top", "mean", "label"])

    return run


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", doc_id: str = "doc_id", text: str = "text") -> Model:
    """Fit both language models and the calibration.

    Labels come from a bounded sample of labelled rows (`labelled.MAX_LABELLED`), never from fold 0; the shared backoff
    counts cover every document.
    """
    send = docs.sparkSession.sparkContext.broadcast
    labelled: Labelled = labelled_rows(labels, label, doc_id)
    known = send(labelled)
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    counts = rows.mapInArrow(_count_rows(known), "gram int, every long, toxic long, ordinary long")
    counts = counts.groupBy("gram").agg(*[F.sum(c).alias(c) for c in ("every", "toxic", "ordinary")]).toArrow().sort_by("gram")
    every = [counts.column(c).to_numpy() for c in ("gram", "every", "toxic", "ordinary")]
    model = Model(every[0], log_ratios(*every).astype(np.float32), PRIOR)
    found = rows.where(fold("id") == 1).mapInArrow(_evidence_rows(send(model), known), "top double, mean double, label long").toArrow()
    x = np.column_stack([found.column(c).to_numpy() for c in ("top", "mean")])
    return Model(model.grams, model.ratio, calibrate(x, found.column("label").to_numpy()))


def toxicity_scores(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score) for every row, score between 0 and 1. Null and empty texts get the score of a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1):
            score = probability(evidence(batch.column(1), shared.value), shared.value.weights)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: Model, text: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows of `docs` that score below `limit`, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, at):
            score = probability(evidence(batch.column(at), shared.value), shared.value.weights)
            yield batch.filter(pa.array(score < limit))

    return docs.mapInArrow(run, docs.schema)
