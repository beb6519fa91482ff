"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists the pieces that end at each character of a marked word; dynamic programming carries the
best score up to there and its number of pieces. Among equal scores the longest last piece wins, and sums are rounded to
single precision, as SentencePiece's unigram model does it. No piece may cross the start of a marked word, so each distinct
word of a run of texts is segmented once, with scores counted from its own start.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incrementum.llm.arrays import BYTE_VALUE, blocks, text_bytes, word_hashes

MARK = "▁"
TABLE_WORDS = 1_000_000
UNKNOWN_PENALTY = 10.0


class PieceCounter:
    """Numbers of pieces of marked words; the table of known words is emptied when it holds TABLE_WORDS."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        if not any(map(vocabulary.is_byte, ids)):
            raise ValueError("the vocabulary must spell unknown characters as bytes")
        normal = [i for i in ids if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i))]
        score = {vocabulary.id_to_piece(i): vocabulary.get_score(i) for i in normal}
        if crossing := next((p for p in score if re.search(f"[^{MARK}]{MARK}", p)), None):
            raise ValueError(f"pieces cross white-space markers, for example {crossing!r}")
        self.pieces = ahocorasick.Automaton()
        for piece, value in score.items():
            self.pieces.add_word(piece, (len(piece), value))
        self.pieces.make_automaton()
        self.single = {p for p in score if len(p) == 1}
        self.unknown = min(score.values()) - UNKNOWN_PENALTY
        self.known: dict[int, int] = {}

    def count(self, word: str) -> int:
        """Pieces of the best segmentation; a character that no piece covers counts its UTF-8 bytes."""
        best, pieces = [0.0] + [None] * len(word), [0] * (len(word) + 1)
        matches = self.pieces.iter(word)
        following = next(matches, None)
        for end in range(1, len(word) + 1):
            top, n = None, 0
            while following and following[0] == end - 1:  # the longest piece comes first
                size, value = following[1]
                total = float(np.float32(best[end - size] + value))
                if top is None or total > top:
                    top, n = total, pieces[end - size] + 1
                following = next(matches, None)
            if word[end - 1] not in self.single:
                total = float(np.float32(best[end - 1] + self.unknown))
                if top is None or total > top:
                    top, n = total, pieces[end - 1] + len(word[end - 1].encode())
            best[end], pieces[end] = top, n
        return pieces[-1]

    def counts(self, column: pa.Array) -> np.ndarray:
        """The number of pieces of each text."""
        text = pc.replace_substring(pc.fill_null(column, ""), MARK, " ")
        text = pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise("", text, " "))
        flat, bounds = text_bytes(text)
        space = flat == 32
        start = space.copy()
        start[1:] &= ~space[:-1]
        start[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(start)
        ends = np.append(starts[1:], len(flat))[: len(starts)]
        keys, first, inverse = np.unique(word_hashes(flat, starts, ends, BYTE_VALUE), return_index=True, return_inverse=True)
        if len(self.known) > TABLE_WORDS:
            self.known.clear()
        found = np.zeros(len(keys), np.int64)
        for i, key in enumerate(keys.tolist()):
            if (n := self.known.get(key)) is None:
                word = flat[starts[first[i]] : ends[first[i]]].tobytes().decode().replace(" ", MARK)
                n = self.known[key] = self.count(word)
            found[i] = n
        sums = np.concatenate(([0], np.cumsum(found[inverse])))
        return np.diff(sums[np.searchsorted(starts, bounds)])


@lru_cache(maxsize=1)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def _count_rows(model: Broadcast) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model.value)
        for batch in blocks(batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counter.counts(batch.column(1)))], ["doc_id", "n_tokens"])

    return run


def token_counts(docs: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_tokens) for every row, without special tokens; a null or empty text has none.

    `model_path` names a SentencePiece model that the Spark driver can read. Its pieces and scores are taken as a unigram
    vocabulary, whatever algorithm it was trained for.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(_count_rows(model), "doc_id long, n_tokens long")
