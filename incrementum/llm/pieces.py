"""SentencePiece encoding and decoding through tables of distinct marked words.

No piece of the vocabularies meant here has a white-space marker after another character, so segmentation never
crosses the start of a marked word. Every distinct marked word of a run of texts is segmented once, and the ids of
a text are put together by position.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incrementum.llm.arrays import BYTE_VALUE, blocks, text_bytes, word_hashes

MARK = "▁"
TABLE_WORDS = 100_000
ENCODED_BYTES = 1 << 20  # working arrays take many times the text that is encoded at once


class WordTable:
    """Ids and decoded text of marked words, each segmented once; emptied when it holds TABLE_WORDS."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        if crossing := [p for p in pieces if re.search(f"[^{MARK}]{MARK}", p)]:
            raise ValueError(f"pieces cross white-space markers, for example {crossing[0]!r}")
        probe = " a  b\u00a0\ufb01 "
        if self.processor.decode(self.processor.encode(probe)) != probe or self.processor.encode("a", out_type=str)[0][0] != MARK:
            raise ValueError("the model must keep texts as they are and put a marker before each")
        self._empty()

    def _empty(self) -> None:
        self.row: dict[int, int] = {}
        self.ids, self.id_ends = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.text, self.text_ends = np.zeros(0, np.uint8), np.zeros(1, np.int64)

    def _add(self, words: list[str]) -> None:
        ids = self.processor.encode(words, num_threads=1)
        # A word is given without its first marker, since the library adds one; a lone marker is left with nothing.
        ids = [i or [self.processor.piece_to_id(MARK)] for i in ids]
        text = [b" " + t.encode() for t in self.processor.decode(ids, num_threads=1)]
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.int32)])
        self.id_ends = np.concatenate([self.id_ends, self.id_ends[-1] + np.cumsum([*map(len, ids)])])
        self.text = np.concatenate([self.text, np.frombuffer(b"".join(text), np.uint8)])
        self.text_ends = np.concatenate([self.text_ends, self.text_ends[-1] + np.cumsum([*map(len, text)])])

    def rows(self, flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The table row of each word; new words are segmented first."""
        keys, first, inverse = np.unique(word_hashes(flat, starts, ends, BYTE_VALUE), return_index=True, return_inverse=True)
        if len(self.row) > TABLE_WORDS:
            self._empty()
        keys = keys.tolist()
        if new := [i for i, k in enumerate(keys) if k not in self.row]:
            at = first[new]
            self._add([flat[a:b].tobytes().decode() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
            self.row.update(zip([keys[i] for i in new], range(len(self.row), len(self.row) + len(new)), strict=True))
        return np.array([self.row[k] for k in keys], dtype=np.int64)[inverse]

    def encode(self, column: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Ids with the end id, and decoded texts."""
        flat, bounds = text_bytes(pc.replace_substring(column, MARK, " "))
        space = flat == 32
        start = space.copy()
        start[1:] &= ~space[:-1]
        heads = bounds[:-1][np.diff(bounds) > 0]
        start[heads] = True
        starts = np.flatnonzero(start)
        ends = np.append(starts[1:], len(flat))[: len(starts)]
        marked = np.ones(len(starts), dtype=np.int64)
        marked[np.searchsorted(starts, heads)] = 0  # a text's first word gets its marker from the library
        rows = self.rows(flat, starts + marked, ends) if len(starts) else starts
        word = np.searchsorted(starts, bounds)
        ids, at = gather(self.ids, self.id_ends, rows)
        ids = np.insert(ids, at[word[1:]], self.processor.eos_id()).astype(np.int32)
        id_bounds = at[word] + np.arange(len(bounds))
        text, at = gather(self.text, self.text_ends, rows)
        text = np.delete(text, at[np.searchsorted(starts, heads)])
        text_bounds = at[word] - np.concatenate(([0], np.cumsum(np.diff(bounds) > 0)))
        return (
            pa.ListArray.from_arrays(pa.array(id_bounds, pa.int32()), pa.array(ids)),
            pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(text_bounds), pa.py_buffer(text)).cast(pa.string()),
        )


def gather(values: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all `rows` of a ragged table in order, and the offsets between them."""
    sizes = ends[rows + 1] - ends[rows]
    at = np.concatenate(([0], np.cumsum(sizes)))
    return values[np.repeat(ends[rows] - at[:-1], sizes) + np.arange(at[-1])], at


def _encoder(model: Broadcast) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model.value)  # one per task, so that reused workers don't keep it
        for batch in blocks(batches, 1, ENCODED_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column(0), *table.encode(batch.column(1))], ["doc_id", "ids", "decoded"])

    return run


def encode_pieces(docs: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text with an end id and decode it again: doc_id, ids (array of int) and decoded.

    `model_path` names a SentencePiece model that the Spark driver can read. One row comes out per input row, repeated
    ones too. A null or empty text has the end id alone and decodes to an empty text.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(_encoder(model), "doc_id long, ids array<int>, decoded string")
