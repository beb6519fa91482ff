"""Removal of byte strings that occur more than once anywhere in the corpus, by prefix doubling on names.

As in suffix-array construction, the name of the string of 2k bytes at a position follows from the names of the two strings
of k bytes in it. Names are 64-bit hashes, so tasks double them on their own, and Spark groups names only to tell which
strings are unique. Grouping the name of every position would move the text many times over. Therefore neighbouring
positions form a run if their strings have their least part in the same place, a part being a string four fifths as long. Runs whose part
occurs nowhere else are finished. Runs whose whole stretch occurs again are finished too. Only what is left, mostly around
the ends of repeated passages, is judged position by position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incrementum.llm.arrays import BASE, BYTE_VALUE, FOLD, blocks, mix, text_bytes
from incrementum.llm.storage import stored

LENGTH = 200
PART = 0.8
FILTER_BITS = 1 << 26


def names(flat: np.ndarray, lengths: list[int]) -> list[np.ndarray]:
    """For each length, the names of all strings of so many bytes, by doubling; a length between two powers of two is
    named by the two overlapping strings that cover it."""
    out, now, size = {}, BYTE_VALUE[flat], 1
    while len(out) < len(lengths):
        for n in lengths:
            if size <= n < 2 * size:
                over = n - size
                out[n] = mix(now[: max(len(now) - over, 0)] * FOLD + now[over:])
        now = now[:-size] * np.uint64(pow(BASE, size, 1 << 64)) + now[size:] if len(now) > size else now[:0]
        size *= 2
    return [out[n] for n in lengths]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:]) if len(values) > size else values[:0]
        size *= 2
    over = width - size
    return np.minimum(values[: max(len(values) - over, 0)], values[over:])


def runs(flat: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First and last position, part and name of each run, and the name of the string at every position.

    A run has at most as many positions as a string has places for a part, so the strings at its two ends cover it, and all
    its strings differ.
    """
    size = int(length * PART)
    whole, parts = names(flat, [length, size])
    least = _least(parts, length - size + 1)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = text[: len(whole)] == text[length - 1 :]
    first = parts[length - size :] == least  # the last part is the least one: a new place, even if its name is the old one
    first[1:] |= (least[1:] != least[:-1]) | ~inside[:-1]
    first[:1] = True
    starts = np.flatnonzero(first & inside)
    last = ~inside
    last[:-1] = first[1:] | ~inside[1:]
    last[-1:] = True
    stops = np.flatnonzero(last & inside)
    return starts, stops, least[starts], mix(whole[starts] * FOLD + whole[stops] + (stops - starts).astype(np.uint64)), whole


def _part_rows(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 0):
            _, _, part, name, _ = runs(*text_bytes(batch.column(0)), length)
            yield pa.RecordBatch.from_arrays([pa.array(part.view(np.int64)), pa.array(name.view(np.int64))], ["part", "name"])

    return run


def _run_rows(length: int, filters: Broadcast) -> Callable:
    """Runs whose part may occur again; `whole` has the name of the string at each position where runs with it differ."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again, mixed = filters.value
        for batch in blocks(batches, 1):
            flat, bounds = text_bytes(batch.column(1))
            starts, stops, part, name, whole = runs(flat, bounds, length)
            bit = part % np.uint64(FILTER_BITS)
            at, place = (bit >> np.uint64(3)).astype(np.int64), (bit & np.uint64(7)).astype(np.uint8)
            kept = np.flatnonzero(again[at] >> place & 1)
            starts, stops, name = starts[kept], stops[kept], name[kept]
            sizes = np.where(mixed[at[kept]] >> place[kept] & 1, stops - starts + 1, 0)
            ends = np.cumsum(sizes)
            single = np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())
            text = np.searchsorted(bounds, starts, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(name.view(np.int64)), batch.column(0).take(pa.array(text)),
                 pa.array((starts - bounds[text]).astype(np.int32)), pa.array((stops - bounds[text]).astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(whole[single].view(np.int64)))],
                ["name", "key", "start", "stop", "whole"])

    return run


def _bitmap(parts: DataFrame) -> np.ndarray:
    """One bit for each value of `part` modulo FILTER_BITS, eight to a byte."""
    bit = F.col("part").bitwiseAND(FILTER_BITS - 1) + 1
    maps = parts.groupBy(F.bitmap_bucket_number(bit).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in maps.toLocalIterator():
        own = np.frombuffer(r["bits"], np.uint8)
        out[(r["at"] - 1) * len(own) :][: len(own)] = own
    return out


def repeated_ranges(rows: DataFrame, length: int) -> DataFrame:
    """(key, ranges): first and last start of the strings in each text that occur again. `rows` has key and text."""
    parts = rows.select("text").mapInArrow(_part_rows(length), "part long, name long")
    parts = parts.groupBy("part").agg(F.count("*").alias("n"), (F.min("name") != F.max("name")).alias("mixed")).where("n > 1")
    parts = stored(parts.select("part", "mixed"), "parts")
    filters = rows.sparkSession.sparkContext.broadcast((_bitmap(parts), _bitmap(parts.where("mixed"))))
    found = stored(
        rows.select("key", "text").mapInArrow(_run_rows(length, filters), "name long, key long, start int, stop int, whole array<long>"), "runs")
    # Equal stretches are looked into once, at their first place.
    groups = found.groupBy("name").agg(F.count("*").alias("n"), F.min(F.struct("key", "start")).alias("first"), F.max(F.size("whole")).alias("open"))
    groups = stored(groups.where("n > 1 OR open > 0"), "run-groups")
    again = found.join(groups.where("n > 1").select("name"), "name", "left_semi").select("key", "start", "stop")
    first = groups.where("open > 0").select("name", "n", "first.*")
    single = found.where("size(whole) > 0").join(first, ["name", "key", "start"])
    single = stored(single.select("n", "key", "start", F.posexplode("whole").alias("i", "string")), "positions")
    strings = single.groupBy("string").agg(F.sum("n").alias("n")).where("n > 1").select("string")
    place = F.col("start") + F.col("i")
    more = single.where("n = 1").join(strings, "string", "left_semi").select("key", place.alias("start"), place.alias("stop"))
    return stored(again.unionByName(more).groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("ranges")), "ranges")


def _kept_rows(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1):
            out = []
            for text, ranges in zip(batch.column(1), batch.column(2), strict=True):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                gone = np.zeros(len(data) + 1, np.int32)
                if ranges.is_valid:
                    own = ranges.values
                    np.add.at(gone, own.field("start").to_numpy(), 1)
                    np.add.at(gone, own.field("stop").to_numpy() + length, -1)
                gone = np.cumsum(gone[:-1]) > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                out.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([o[i] for o in out], pa.int64()) for i in range(3)), pa.array([o[3] for o in out], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def remove_repeated(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Remove each byte covered by a string of `length` bytes that also starts anywhere else, in the same text or another.

    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (maximal removed stretches) and kept, the remaining
    UTF-8 bytes. Strings never run across texts. A null text counts as empty; texts shorter than `length` stay whole.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("key"))
    joined = rows.join(repeated_ranges(rows, length), "key", "left").select("doc_id", "text", "ranges")
    return joined.mapInArrow(_kept_rows(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
