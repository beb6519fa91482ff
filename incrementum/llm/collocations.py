"""Phrases whose words stand together more often than their parts explain, ranked per language.

Every word starts one window of up to four words of its piece of text. Only these longest windows are counted, padded
where the piece ends; a ROLLUP sums them into the counts of all their beginnings, which are all phrases of one to four
words.

A phrase that occurs often enough contains no rarer phrase. Bitmaps of fixed size, filled from counts of all words, then
pairs, then triples, tell which of them are surely rare; windows end before those. The bitmaps only spare work: counts
and results are exact whatever they let through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incrementum.llm.arrays import BYTE_VALUE, FOLD, blocks, mix, text_bytes, word_hashes
from incrementum.llm.storage import stored
from incrementum.session import shuffles_removed

BITMAP_BITS = 27
PART_BITS = 16
PLACES_AT_ONCE = 1 << 22
WORDS = ("w1", "w2", "w3", "w4")

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
ENDS_PIECE = np.zeros(256, dtype=bool)
ENDS_PIECE[[10, 11, 12, 13, *b".,;:!?"]] = True
BETWEEN = ENDS_PIECE.copy()
BETWEEN[[9, 32]] = True


class Words:
    """The words of a run of texts as codes of their distinct forms, with language codes and piece borders."""

    def __init__(self, batch: pa.RecordBatch):
        flat, bounds = text_bytes(batch.column(1))
        inside = ~BETWEEN[flat]
        edge = np.zeros(len(flat) + 1, dtype=bool)
        edge[bounds] = True
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | edge[1:-1]
        last[:-1] &= ~inside[1:] | edge[1:-1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
        forms = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(LOWER[flat[inside]])).dictionary_encode()
        self.code = forms.indices.to_numpy().astype(np.int64)
        self.form = forms.dictionary
        at, ends_at = text_bytes(self.form)
        self.hash = word_hashes(at, ends_at[:-1], ends_at[1:], BYTE_VALUE)
        lang = batch.column(0).dictionary_encode()
        self.lang_form = lang.dictionary
        of_text = np.searchsorted(bounds, starts, side="right") - 1
        self.lang = lang.indices.to_numpy().astype(np.int64)[of_text]
        at, ends_at = text_bytes(self.lang_form)
        self.lang_hash = word_hashes(at, ends_at[:-1], ends_at[1:], BYTE_VALUE)
        piece = np.cumsum(ENDS_PIECE[flat], dtype=np.int32)[starts]
        self.runs_on = np.zeros(len(starts), dtype=bool)
        self.runs_on[:-1] = (piece[1:] == piece[:-1]) & (of_text[1:] == of_text[:-1])

    def frequent_runs(self, maps: list[np.ndarray], size: int) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
        """For 1 to `size` words: where runs begin that may be frequent by the maps, and the bitmap places of all runs.

        A run is ruled out with any run inside it, and by the map of its own size if there is one.
        """
        runs, start = self.hash[self.code] ^ self.lang_hash[self.lang], np.ones(len(self.code), dtype=bool)
        for k in range(size):
            if k:
                runs = mix(runs[:-1] * FOLD + self.hash[self.code[k:]])
                start = start[:-1] & start[1:] & self.runs_on[: len(runs)]
            bucket = _bucket(mix(runs))
            if k < len(maps):
                start = start & _marked(maps[k], bucket)
            yield start, bucket


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def _marked(bitmap: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    return (bitmap[bucket >> 6] >> (bucket & 63).astype(np.uint64)) & np.uint64(1) == 1


def _packed_places(found: list[np.ndarray], least: int) -> pa.RecordBatch:
    """Bitmap places as rows of one part of the bitmap each, two bytes a place.

    A place stands there as often as it was found, but at most `least` times, which is all that a bitmap asks.
    """
    places = np.sort(np.concatenate(found))
    if len(places) > least:
        places = places[np.append(np.ones(least, dtype=bool), places[least:] != places[:-least])]
    part = places >> PART_BITS
    first = np.flatnonzero(np.diff(part, prepend=-1))
    offsets = 2 * np.append(first, len(places)).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(places.astype(np.uint16))])
    return pa.RecordBatch.from_arrays([pa.array(part[first], pa.int32()), packed], ["part", "places"])


def _place_rows(maps: list[Broadcast], least: int) -> Callable:
    """The bitmap places of the runs one word longer than the last map's."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = [], 0
        for batch in blocks(batches, 1):
            *_, (start, bucket) = Words(batch).frequent_runs([m.value for m in maps], len(maps) + 1)
            found.append(bucket[start].astype(np.int32))
            n += len(found[-1])
            if n >= PLACES_AT_ONCE:
                yield _packed_places(found, least)
                found, n = [], 0
        if n:
            yield _packed_places(found, least)

    return run


def _part_bits(least: int) -> Callable:
    """One part of the bitmap: a bit for each place found `least` times or more."""

    def run(rows: pa.Table) -> pa.Table:
        n = np.zeros(1 << PART_BITS, dtype=np.int64)
        for places in rows.column("places"):
            n += np.bincount(np.frombuffer(places.as_buffer(), np.uint16), minlength=len(n))
        return pa.table({"part": rows.column("part")[:1], "bits": pa.array([np.packbits(n >= least, bitorder="little").tobytes()])})

    return run


def _bitmap(texts: DataFrame, least: int, maps: list[Broadcast]) -> Broadcast:
    """A bitmap of the places found `least` times or more: 2**BITMAP_BITS bits at any size of the corpus."""
    places = texts.mapInArrow(_place_rows(maps, least), "part int, places binary")
    with shuffles_removed(texts.sparkSession):
        found = places.groupBy("part").applyInArrow(_part_bits(least), "part int, bits binary").toArrow()
    bitmap = np.zeros((1 << (BITMAP_BITS - PART_BITS), 1 << (PART_BITS - 6)), dtype=np.uint64)
    for part, bits in zip(found.column("part").to_pylist(), found.column("bits"), strict=True):
        bitmap[part] = np.frombuffer(bits.as_buffer(), np.uint64)
    return texts.sparkSession.sparkContext.broadcast(bitmap.ravel())


def _windows(maps: list[Broadcast]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1):
            words = Words(batch)
            if not len(words.code):
                continue
            # Code 0 pads a window; the form of code c is the one before it.
            key, columns, size = words.lang, [], len(words.form) + 1
            for k, (start, _) in enumerate(words.frequent_runs([m.value for m in maps], len(WORDS))):
                column = np.zeros(len(words.code), dtype=np.int64)
                column[: len(start)] = np.where(start, words.code[k:] + 1, 0)
                key, distinct = pd.factorize(key * size + column)
                columns = [c[distinct // size] for c in columns] if k else [distinct // size]
                columns.append(distinct % size)
            forms = pa.concat_arrays([pa.array([""]), words.form])
            n = np.bincount(key, minlength=len(columns[0]))
            yield pa.RecordBatch.from_arrays(
                [words.lang_form.take(pa.array(columns[0])), *(forms.take(pa.array(c)) for c in columns[1:]), pa.array(n)],
                ["lang", *WORDS, "n"],
            )

    return run


def phrase_counts(docs: DataFrame, least: int, lang: str = "lang", text: str = "text") -> DataFrame:
    """How often every phrase of one to four words occurs, if at least `least` times: lang, size, w1 to w4, phrase, f.

    Each language also has one row of size 0 with the number of all its words. Letters A to Z count as lower case.
    Words are separated by spaces and tabs; a phrase doesn't cross a line end or one of `.,;:!?`. A null language
    counts as `und`, and null or empty texts have no words.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    maps: list[Broadcast] = []
    for _ in WORDS[:-1]:
        maps.append(_bitmap(texts, least, maps[:]))
    windows = texts.mapInArrow(_windows(maps), "lang string, w1 string, w2 string, w3 string, w4 string, n long")
    # Tasks share most windows, so these are summed before each becomes five prefixes.
    windows = windows.groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))
    sums = windows.rollup("lang", *WORDS).agg(F.sum("n").alias("f"), F.grouping_id().alias("_left_out"))
    sized = sums.where("lang IS NOT NULL").withColumn("size", sum(F.col(w).isNotNull().cast("int") for w in WORDS))
    padded = F.exists(F.array(*WORDS), lambda w: w == "")
    kept = sized.where((F.col("size") == 0) | (~F.coalesce(padded, F.lit(False)) & (F.col("f") >= least)))
    return kept.select("lang", "size", *WORDS, F.concat_ws(" ", *WORDS).alias("phrase"), "f")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80, lang: str = "lang", text: str = "text") -> DataFrame:
    """The `top` phrases of two to four words of each language by how firmly their parts stick together.

    A phrase that occurs `a` times is cut after each of its words but the last; with `l` and `r` occurrences of the two
    parts, the cut scores 2,000,000 * a / (l + r), rounded down. The lowest score counts, the earliest cut among equals.
    A phrase is left out when a longer one that contains it occurs at least `covered` percent as often. Phrases are
    ranked by score, then count, then text; counting rules are those of `phrase_counts`. Repeated rows count each time;
    a table without words gives no rows.
    """
    counts = stored(phrase_counts(docs, least, lang, text), "phrase-counts")
    phrases = counts.where("size >= 2")
    words = F.array(*WORDS)
    cuts = phrases.select("lang", "phrase", "size", F.col("f").alias("a"), words.alias("words"), F.explode(F.expr("sequence(1, size - 1)")).alias("cut"))
    parts = cuts.select(
        "lang", "phrase", "size", "a", "cut",
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.col("size") - F.col("cut")), " ").alias("right"),
    )
    known = counts.where("size BETWEEN 1 AND 3")
    lefts = known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    rights = known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    exact = "CAST(2000000 * CAST(a AS DECIMAL(19, 0)) DIV (CAST(l AS DECIMAL(19, 0)) + r) AS BIGINT)"
    scored = parts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).withColumn("score", F.expr(exact))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))

    inner = F.expr(
        "filter(flatten(transform(sequence(1, size - 1), i -> transform(sequence(2, size - 1),"
        " n -> IF(i + n <= size + 1, array_join(slice(words, i, n), ' '), NULL)))), p -> p IS NOT NULL)"
    )
    longer = phrases.where("size >= 3").withColumn("words", words).select("lang", "f", F.explode(inner).alias("phrase"))
    longest = longer.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    free = weakest.join(longest, ["lang", "phrase"], "left").where(
        F.expr(f"longer IS NULL OR 100 * CAST(longer AS DECIMAL(19, 0)) < {int(covered)} * CAST(a AS DECIMAL(19, 0))")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase"))
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return (
        free.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )
