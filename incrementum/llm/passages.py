"""Passages that stand in several places, wherever they begin and end in their lines.

Pieces of PIECE words are named by hashes. Of each SPREAD neighbouring pieces the one with the least hash is looked up, so the
choice depends on the words alone, and any PIECE + SPREAD - 1 = 25 words that stand in two places share a looked-up piece.
Two passages of 50 words or more with a Jaccard similarity of 0.8 on five-word shingles have so few changes that 25
words in a row are the same in both, so near copies are found too, as the stretches between their changes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incrementum.llm.arrays import FOLD, blocks, mix, shingles, text_bytes, word_hashes, word_spans
from incrementum.llm.paragraphs import repeated_paragraphs
from incrementum.llm.repeated_bytes import FILTER_BITS, _bitmap
from incrementum.llm.storage import stored

PIECE = 20
SPREAD = 6
STEP = 5


def chosen_pieces(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """First word and name of each piece to look up, then the hash, text and first byte of every word."""
    starts, ends = word_spans(flat, bounds)
    words = word_hashes(flat, starts, ends)
    text = np.searchsorted(bounds, starts, side="right") - 1
    n = len(words) - PIECE + 1
    if n < SPREAD:
        return np.zeros(0, np.int64), words[:0], words, text, starts
    runs = shingles(words, STEP)[-1]
    names = runs[:n]
    for k in range(STEP, PIECE, STEP):
        names = mix(names * FOLD + runs[k : k + n])
    at = np.lib.stride_tricks.sliding_window_view(names, SPREAD).argmin(axis=1) + np.arange(n - SPREAD + 1)
    at = at[text[: len(at)] == text[PIECE + SPREAD - 2 :]]
    at = at[np.diff(at, prepend=-1) > 0]
    return at, names[at], words, text, starts


def _name_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, 0):
        names = chosen_pieces(*text_bytes(batch.column(0)))[1]
        yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64))], ["part"])


def _piece_rows(again: Broadcast) -> Callable:
    """Pieces that may occur again, with the SPREAD - 1 words on either side and the lines
    of the piece's end and of these words, nearest first; null beyond the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 2):
            flat, bounds = text_bytes(batch.column(2))
            at, names, words, text, starts = chosen_pieces(flat, bounds)
            bit = names % np.uint64(FILTER_BITS)
            kept = again.value[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0
            at, names = at[kept], names[kept]
            own = text[at]
            breaks = np.concatenate(([0], np.cumsum(flat == 10)))
            line = lambda word, of: (breaks[starts[word]] - breaks[bounds[of]]).astype(np.int32)
            sides, lines = [], []
            for end, way in ((at, -1), (at + PIECE - 1, 1)):
                near = end[:, None] + way * np.arange(SPREAD)
                inside = (near >= 0) & (near < len(words))
                near = np.where(inside, near, end[:, None])
                inside &= text[near] == own[:, None]
                ends = pa.array(np.arange(len(at) + 1) * (SPREAD - 1), pa.int32())
                sides.append(pa.ListArray.from_arrays(ends, pa.array(words[near[:, 1:]].view(np.int64).ravel(), mask=~inside[:, 1:].ravel())))
                ends = pa.array(np.arange(len(at) + 1) * SPREAD, pa.int32())
                lines.append(pa.ListArray.from_arrays(ends, pa.array(line(near, own[:, None]).ravel(), mask=~inside.ravel())))
            place = at - np.searchsorted(starts, bounds)[own]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names.view(np.int64)), batch.column(0).take(pa.array(own)), batch.column(1).take(pa.array(own)),
                 pa.array(place.astype(np.int32)), *lines, *sides],
                ["part", "doc_id", "key", "place", "first_lines", "last_lines", "before", "after"])

    return run


def _agreeing(side: str) -> Column:
    """How many words next to a piece are the same as next to the copy that stays."""
    other = F.array_position(F.zip_with(side, f"keep.{side}", lambda a, b: F.coalesce(a == b, F.lit(False))), False)
    return F.when(other > 0, other - 1).otherwise(SPREAD - 1).cast("int")


def repeated_stretches(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Stretches of words that stand in several places, in the same text or another, across line breaks as well.

    Returns doc_id, paragraph and last (its first and last line), first_word (counted from 0 in the
    document), n_words, keep_doc_id, keep_paragraph and keep_first_word (where the beginning stays), n_copies and removed.
    Stretches of 25 words or more are always found, those of 20 to 24 sometimes. A removed one reaches as far as it
    equals the copy that stays; of that copy's own row, up to five words may be missing at each end.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    parts = rows.select("text").mapInArrow(_name_rows, "part long").groupBy("part").agg(F.count("*").alias("n")).where("n > 1")
    again = rows.sparkSession.sparkContext.broadcast(_bitmap(parts.select("part")))
    found = stored(rows.mapInArrow(
        _piece_rows(again), "part long, doc_id long, key long, place int, first_lines array<int>, last_lines array<int>, before array<long>, after array<long>"),
        "pieces")
    first = F.min(F.struct("doc_id", "place", "first_lines", "before", "after"))
    groups = stored(found.groupBy("part").agg(first.alias("keep"), F.count("*").alias("n")).where("n > 1"), "piece-groups")
    removed = ~F.struct("doc_id", "place").eqNullSafe(F.struct("keep.doc_id", "keep.place"))
    copies = found.join(groups, "part").withColumn("removed", removed)
    for side in ("before", "after"):
        copies = copies.withColumn(f"more_{side}", F.when(F.col("removed"), _agreeing(side)).otherwise(0))
    copies = copies.select(
        "doc_id", "key", "n", "removed", (F.col("place") - F.col("more_before")).alias("start"), F.get("first_lines", "more_before").alias("paragraph"),
        (F.col("place") + PIECE + F.col("more_after")).alias("stop"), F.get("last_lines", "more_after").alias("last"),
        F.struct("keep.doc_id", F.get("keep.first_lines", "more_before").alias("paragraph"), (F.col("keep.place") - F.col("more_before")).alias("start")).alias("keep"))

    # Pieces that touch and stay in the same document form one stretch.
    text_order = Window.partitionBy("doc_id", "key", "removed", "keep.doc_id").orderBy("start")
    reached = F.max("stop").over(text_order.rowsBetween(Window.unboundedPreceding, -1))
    copies = copies.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    copies = copies.withColumn("stretch", F.sum("new").over(text_order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = copies.groupBy("doc_id", "key", "removed", F.col("keep.doc_id").alias("keep_doc_id"), "stretch")
    merged = merged.agg(
        F.min("paragraph").alias("paragraph"), F.max("last").alias("last"), F.min("start").alias("first_word"),
        (F.max("stop") - F.min("start")).alias("n_words"), F.min(F.struct("start", "keep")).alias("head"), F.max("n").alias("n_copies"))
    return merged.select(
        "doc_id", "paragraph", "last", "first_word", "n_words", "keep_doc_id", F.col("head.keep.paragraph").alias("keep_paragraph"),
        F.col("head.keep.start").alias("keep_first_word"), "n_copies", "removed")


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Repeated paragraphs, and the repeated stretches that they leave over.

    The columns are those of `repeated_paragraphs` with first_word, n_words and keep_first_word of `repeated_stretches`,
    which are null for whole paragraphs. A stretch inside a paragraph that is removed anyway has no row.
    """
    whole = stored(repeated_paragraphs(docs, doc_id, text), "repeated-paragraphs")
    lines = whole.groupBy(F.col("doc_id").alias("_id"), F.col("paragraph").alias("_line")).agg(F.max("removed").alias("_gone"))
    left = repeated_stretches(docs, doc_id, text)
    inside = (F.col("doc_id") == F.col("_id")) & (F.col("paragraph") == F.col("_line")) & (F.col("last") == F.col("_line"))
    left = left.join(lines, inside & (F.col("_gone") | ~F.col("removed")), "left_anti").drop("last")
    return whole.unionByName(left, allowMissingColumns=True)
