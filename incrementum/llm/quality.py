"""Quality scores: random-indexing word vectors, pooled per document, and a small neural network on top.

Random indexing gives every token a fixed random position and sign; a token's vector is the sum of those of its
neighbours over the whole corpus, so tokens used alike get like vectors without any matrix factorisation. Tokens are runs
of letters and digits or of other signs. They share TOKENS rows by hash, which fixes the size of the vector table.
A document is pooled into its mean vector and the mean likeness of tokens near each other, which shows repetition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incrementum.llm.arrays import BYTE_VALUE, IS_SPACE, blocks, text_bytes, word_hashes
from incrementum.llm.labelled import labelled_rows
from incrementum.llm.storage import stored

TOKENS = 1 << 13
SIZE = 32
REACH = 2
INPUTS = SIZE + REACH
HIDDEN = 16
KIND = np.full(256, 2, dtype=np.uint8)
KIND[48:58] = KIND[65:91] = KIND[97:123] = KIND[128:] = 1
KIND[IS_SPACE] = 0


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all tokens in order, and the offsets between texts."""
    flat, bounds = text_bytes(column)
    kind = KIND[flat]
    edge = np.ones(len(flat) + 1, dtype=bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[bounds] = True
    edge = np.flatnonzero(edge)
    starts, ends = edge[:-1], edge[1:]
    full = kind[starts] > 0
    starts, ends = starts[full], ends[full]
    return word_hashes(flat, starts, ends, BYTE_VALUE), np.searchsorted(starts, bounds)


def _neighbour_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of neighbours' random vectors over one task's texts, as (cell, value)."""
    table = np.zeros(TOKENS * SIZE)
    for batch in blocks(batches, 0):
        hashes, bounds = tokens(batch.column(0))
        row = (hashes % np.uint64(TOKENS)).astype(np.int64) * SIZE
        place = (hashes >> np.uint64(40)).astype(np.int64) % SIZE
        sign = np.where(hashes >> np.uint64(63), 1.0, -1.0)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        for k in range(1, REACH + 1):
            same = text[k:] == text[:-k]
            table += np.bincount((row[k:] + place[:-k])[same], sign[:-k][same], minlength=len(table))
            table += np.bincount((row[:-k] + place[k:])[same], sign[k:][same], minlength=len(table))
    cells = np.flatnonzero(table)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(table[cells].astype(np.int64))], ["cell", "value"])


def word_vectors(rows: DataFrame) -> np.ndarray:
    """TOKENS vectors of unit length from all texts; a row that no token uses is zero."""
    sums = rows.select("text").mapInArrow(_neighbour_rows, "cell long, value long").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    table = np.zeros(TOKENS * SIZE)
    table[sums.column("cell").to_numpy()] = sums.column("value").to_numpy()
    table = table.reshape(TOKENS, SIZE)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _pooled_rows(vectors: Broadcast, labelled: Broadcast) -> Callable:
    """Each document's pooled vector with its label (-1 for none) and fold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1):
            hashes, bounds = tokens(batch.column(1))
            found = vectors.value[(hashes % np.uint64(TOKENS)).astype(np.int64)]
            full = np.flatnonzero(np.diff(bounds))
            pooled = np.zeros((batch.num_rows, INPUTS), np.float32)
            if len(full):
                pooled[full, :SIZE] = np.add.reduceat(found, bounds[:-1][full], axis=0) / np.diff(bounds)[full][:, None]
            text = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            for k in range(1, REACH + 1):
                alike = np.einsum("ij,ij->i", found[k:], found[:-k]) * (text[k:] == text[:-k])
                pooled[:, SIZE + k - 1] = np.bincount(text[k:], alike, minlength=batch.num_rows) / np.maximum(np.diff(bounds) - k, 1)
            label, part = labelled.value.find(pc.fill_null(batch.column(0), -1).to_numpy())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(np.arange(0, pooled.size + 1, INPUTS), pa.int32()), pa.array(pooled.ravel())),
                 pa.array(label), pa.array(part)], ["doc_id", "vector", "label", "fold"])

    return run


class Network:
    """Standardised inputs, one hidden layer, one probability; fitted by Adam on minibatches and calibrated by temperature."""

    def __init__(self, x: np.ndarray, label: np.ndarray, steps: int = 4000, batch: int = 256, rate: float = 0.01):
        rng = np.random.default_rng(7)
        self.mean, self.scale, self.temperature = x.mean(axis=0), x.std(axis=0) + 1e-6, 1.0
        share = np.clip(label.mean(), 1e-3, 1 - 1e-3)
        self.weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.log(share / (1 - share))]
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        x = (x - self.mean) / self.scale
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), min(batch, len(x)))
            w, b, v, _ = self.weights
            hidden = np.tanh(x[rows] @ w + b)
            miss = (1 / (1 + np.exp(-(hidden @ v + self.weights[3]))) - label[rows]) / len(rows)
            back = np.outer(miss, v) * (1 - hidden**2)
            slopes = [x[rows].T @ back + 1e-4 * w, back.sum(axis=0), hidden.T @ miss + 1e-4 * v, miss.sum()]
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                move = first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
                self.weights[i] = self.weights[i] - rate * (1 - step / (steps + 1)) * move

    def logits(self, x: np.ndarray) -> np.ndarray:
        w, b, v, c = self.weights
        return np.tanh((x - self.mean) / self.scale @ w + b) @ v + c

    def calibrate(self, x: np.ndarray, label: np.ndarray) -> None:
        """Choose the temperature with the least log loss on rows that were not trained on."""
        if len(x):
            z, grid = self.logits(x), np.geomspace(0.25, 8, 61)
            self.temperature = float(min(grid, key=lambda t: np.logaddexp(0, np.where(label == 1, -z, z) / t).mean()))

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -500, 500)))


def quality_scores(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score) for every row, score between 0 and 1.

    Word vectors come from every document. The network learns from a bounded sample of labelled rows
    (`labelled.MAX_LABELLED`) outside fold 0 and is calibrated on fold 1; without any such row every score is 0.5.
    A null or empty text is scored by a vector of zeros.
    """
    spark = docs.sparkSession
    send = spark.sparkContext.broadcast
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    pool = _pooled_rows(send(word_vectors(rows)), send(labelled_rows(labels, label, doc_id)))
    pooled = stored(rows.mapInArrow(pool, "doc_id long, vector array<float>, label long, fold long"), "pooled")
    known = pooled.where("label >= 0").select("vector", "label", "fold").toArrow()
    x = known.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, INPUTS)
    y, part = known.column("label").to_numpy(), known.column("fold").to_numpy()
    if not (part > 1).any():
        return pooled.select("doc_id", F.lit(0.5).alias("score"))
    network = Network(x[part > 1], y[part > 1])
    network.calibrate(x[part == 1], y[part == 1])
    fitted = send(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(1).flatten().to_numpy().reshape(-1, INPUTS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fitted.value.probability(found))], ["doc_id", "score"])

    return pooled.select("doc_id", "vector").mapInArrow(run, "doc_id long, score double")
