"""Exact Jaccard self-join of documents on word shingles, with the groups that its links form.

Every document's distinct shingles are put in one order for the whole table, rare ones first. Two sets that are
similar enough then share a shingle near the start of both (prefix filter), so only those few shingles are joined.
Length, position and a coarse profile of the rest rule out most pairs that meet; what is left is compared in full,
once per pair. Copies with equal shingle sets are one class throughout, and pairs whose documents other links have
joined already are not compared, so most members of a large group of near copies meet a few leaders only.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incrementum.llm.arrays import blocks, mix, shingle_sets
from incrementum.llm.components import components
from incrementum.llm.storage import stored

COMMON_SHINGLES = 1 << 18
COMMON_IN_BATCH = 3
COUNTED_BYTES = 32 << 20
PROFILE_LONGS = 4
PARTS = np.arange(8 * PROFILE_LONGS, dtype=np.uint64) << np.uint64(59)
PAIRS_PER_ROW = 2
LEADERS = 2
WANTED_BITS = 1 << 24


def _common_counts(width: int) -> Callable:
    """Shingles that several documents of a stretch of input hold, with that number."""

    def run(batches):
        for batch in blocks(batches, 0, COUNTED_BYTES):
            sets = [s for part in blocks([batch], 0) for s in shingle_sets(part.column(0), width)]
            found = np.sort(np.concatenate(sets)) if sets else np.zeros(0, np.uint64)
            first = np.flatnonzero(np.diff(found, prepend=~found[:1]))
            count = np.diff(np.append(first, len(found)))
            many = count >= COMMON_IN_BATCH
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[first[many]].view(np.int64)), pa.array(count[many], pa.int64())], ["shingle", "documents"])

    return run


def common_shingles(rows: DataFrame, width: int) -> np.ndarray:
    """The most widespread shingles, most frequent first: at most COMMON_SHINGLES of them, 8 bytes each.

    They only decide in which order shingles are tried. Any order gives the same links; one that leaves widespread
    shingles to the end lets fewer unrelated documents meet.
    """
    counts = rows.select("text").mapInArrow(_common_counts(width), "shingle long, documents long")
    counts = stored(counts.groupBy("shingle").agg(F.sum("documents").alias("n")), "common")
    # The least number of documents that at most COMMON_SHINGLES shingles reach.
    least, taken = None, 0
    for r in counts.groupBy("n").agg(F.count("*").alias("shingles")).orderBy(F.desc("n")).toLocalIterator():
        taken += r["shingles"]
        if taken > COMMON_SHINGLES:
            break
        least = r["n"]
    top = counts.where(F.col("n") >= F.lit(least)).toArrow()
    shingle, n = top["shingle"].to_numpy(), top["n"].to_numpy()
    return shingle[np.lexsort((shingle, -n))].view(np.uint64)


def class_of(found: np.ndarray) -> int:
    """A 64-bit name for a set of shingles."""
    if not len(found):
        return 0
    return int(mix(np.array([np.add.reduce(mix(found)) + np.uint64(len(found))]))[0].view(np.int64)) or 1


def _needed(n: int, percent: int) -> int:
    """The least size of a partner of a set of n; also its least overlap with any partner."""
    return -(-n * percent // 100)


def part_counts(found: np.ndarray) -> bytes:
    """How many of a set's shingles lie in each of 2, 4, 8, ... equal parts of the hash range, about a dozen in each."""
    bits = max(1, len(found).bit_length() - 4)
    return np.bincount((found >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype(np.uint16).tobytes()


def _near_rows(percent: int) -> Callable:
    """The pairs whose part counts leave room for a link: counts that differ stand for shingles that only one set has."""

    def run(batches):
        for batch in batches:
            near = []
            for pair in zip(batch.column(2), batch.column(3), strict=True):
                one, other = sorted((np.frombuffer(p.as_py(), np.uint16).astype(np.int64) for p in pair), key=len)
                other = other.reshape(len(one), -1).sum(axis=1)
                total = int(one.sum() + other.sum())
                shared = (total - int(np.abs(one - other).sum())) // 2
                near.append(100 * shared >= percent * (total - shared))
            yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))

    return run


def _prefix_rows(width: int, percent: int, common: Broadcast) -> Callable:
    """(class, size, shingle, position, profile, parts) for each document's prefix; position -1 stands for the document."""

    def run(batches):
        order = np.argsort(common.value)
        known = common.value[order]
        for batch in blocks(batches, 1):
            names, sizes, kept, places, counts, profiles, parts = [], [], [], [], [], [], []
            for found in shingle_sets(batch.column(1), width):
                n = len(found)
                names.append(class_of(found))
                sizes.append(n)
                length = n - _needed(n, percent) + 1 if n else 0
                first = np.arange(n)
                if len(known) and n:
                    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                    rank = np.where(known[at] == found, len(known) - order[at], 0)
                    first = np.flatnonzero(rank == 0)
                    if len(first) < length:
                        first = np.lexsort((found, rank))
                first = first[:length]
                kept.append(found[first])
                places.append(np.arange(length))
                counts.append(length)
                profiles.append(np.minimum(np.diff(np.searchsorted(found, PARTS), append=n), 255).astype(np.uint8).view(np.int64))
                parts.append(part_counts(found))
            counts = np.array(counts)
            names, sizes = np.array(names, dtype=np.int64), np.array(sizes)
            entries = pa.RecordBatch.from_arrays(
                [pa.nulls(int(counts.sum()), pa.int64()), pa.array(np.repeat(names, counts)), pa.array(np.repeat(sizes, counts), pa.int32()),
                 pa.array(np.concatenate(kept).view(np.int64)), pa.array(np.concatenate(places), pa.int32()), pa.nulls(int(counts.sum()), pa.list_(pa.int64())),
                 pa.nulls(int(counts.sum()), pa.binary())],
                names=ROW_NAMES)
            documents = pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names), pa.array(sizes, pa.int32()), pa.nulls(len(names), pa.int64()),
                 pa.array(np.full(len(names), -1), pa.int32()), pa.array(profiles, pa.list_(pa.int64())), pa.array(parts, pa.binary())],
                names=ROW_NAMES)
            yield documents
            yield entries

    return run


ROW_NAMES = ["doc_id", "class", "size", "shingle", "place", "profile", "parts"]
ROW_TYPES = "doc_id long, class long, size int, shingle long, place int, profile array<long>, parts binary"


def _set_rows(width: int, wanted: Broadcast) -> Callable:
    """The shingle sets of the classes that `wanted` has a bit for, and of the few that share one of its bits."""

    def run(batches):
        seen = set()
        for batch in blocks(batches, 0):
            if len(seen) > COMMON_SHINGLES:
                seen.clear()
            rows = {}
            for found in shingle_sets(batch.column(0), width):
                name = class_of(found)
                if name not in seen and wanted.value[name % WANTED_BITS]:
                    rows[name] = found.tobytes()
            seen.update(rows)
            yield pa.RecordBatch.from_arrays([pa.array(rows.keys(), pa.int64()), pa.array(rows.values(), pa.binary())], ["class", "shingles"])

    return run


def _sets(rows: DataFrame, classes: DataFrame, width: int) -> DataFrame:
    """The shingles of each of `classes`, taken again from the texts.

    A bitmap of the classes (one byte a bit, WANTED_BITS bytes) keeps most other documents out of the shuffle.
    """
    bit = F.pmod("class", F.lit(WANTED_BITS)) + 1
    maps = classes.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    wanted = np.zeros(WANTED_BITS, dtype=bool)
    for r in maps.toLocalIterator():
        part = np.unpackbits(np.frombuffer(r["bits"], np.uint8), bitorder="little")
        wanted[(r["part"] - 1) * len(part) :][: len(part)] = part
    found = rows.select("text").mapInArrow(_set_rows(width, rows.sparkSession.sparkContext.broadcast(wanted)), "class long, shingles binary")
    return found.join(classes, "class", "left_semi").dropDuplicates(["class"])


def _verify_rows(percent: int) -> Callable:
    def run(batches):
        for batch in batches:
            links = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                both = np.sort(np.frombuffer(a.as_py() + b.as_py(), np.uint64))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                links.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(links, pa.bool_())], ["a", "b", "linked"])

    return run


def _may_link(percent: int) -> Column:
    """Length, position and profile filters for the rows x and y that share a shingle."""
    x, y = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))
    total = x("size") + y("size")
    overlap = F.ceil(total * percent / F.lit(100 + percent) - F.lit(1e-9))
    by_length = (F.least(x("size"), y("size")) * 100 >= F.greatest(x("size"), y("size")) * percent)
    by_place = F.least(x("size") - x("place"), y("size") - y("place")) >= overlap
    part = lambda c, i, j: F.shiftright(c[i], 8 * j).bitwiseAND(255)
    apart = sum((F.abs(part(x("profile"), i, j) - part(y("profile"), i, j)) for i in range(PROFILE_LONGS) for j in range(8)), F.lit(0))
    return by_length & by_place & (apart <= total - 2 * overlap)


def linked_classes(
    rows: DataFrame, meeting: DataFrame, width: int, percent: int, may_link: Column, parts: DataFrame | None = None
) -> DataFrame:
    """Components (class, component) of the shingle sets whose similarity is at least `percent` / 100.

    `meeting` has a row for each class and each key (column `shingle`) under which it may meet others. Two classes that
    share a key and pass `may_link`, a condition on the rows x and y, are compared in full unless links have joined them.
    With the `part_counts` of each class (class, parts), most pairs that can't link are found without their whole sets.
    """
    spark = rows.sparkSession
    groups = spark.createDataFrame([], "class long, component long")
    before, turn = float("inf"), 0
    checked = spark.createDataFrame([], "a long, b long, linked boolean")
    state = meeting.withColumn("label", F.col("class"))
    while True:
        draws = {f"least_{i}": F.xxhash64("class", F.lit(turn), F.lit(i)) for i in range(LEADERS)}
        labels = state.groupBy("shingle", "label").agg(F.count("*").alias("n"), *[F.min(drawn).alias(least) for least, drawn in draws.items()])
        apart = labels.groupBy("shingle").agg(
            F.sum("n").alias("n"), *[F.min(least).alias(least) for least in draws],
            ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs")).where("pairs > 0")
        apart = stored(apart, "apart")
        pairs = apart.agg(F.sum("pairs")).first()[0]
        if not pairs:
            break
        every = pairs > 0.8 * before
        # Where a shingle has many pairs, LEADERS of its members, drawn by hash, are compared with all others first.
        whole = F.lit(every) | (F.col("pairs") <= PAIRS_PER_ROW * F.col("n"))
        apart = apart.select("shingle", *draws, whole.alias("whole"))
        left = state.join(apart, "shingle")
        leads = left.where(reduce(or_, (drawn == F.col(least) for least, drawn in draws.items()), F.col("whole")))
        before, turn = pairs, turn + 1
        meet = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.label") != F.col("y.label"))
        meet &= (F.col("x.class") < F.col("y.class")) | ~F.col("x.whole")
        pairs = left.alias("x").join(leads.alias("y"), meet & may_link)
        pairs = pairs.select(F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b")).distinct()
        pairs = pairs.join(checked, ["a", "b"], "left_anti")
        if parts is not None:
            pairs = pairs.join(parts.select(F.col("class").alias("a"), F.col("parts").alias("left")), "a")
            pairs = pairs.join(parts.select(F.col("class").alias("b"), F.col("parts").alias("right")), "b").select("a", "b", "left", "right")
            pairs = pairs.mapInArrow(_near_rows(percent), "a long, b long")
        pairs = stored(pairs, "pairs")
        sets = _sets(rows, stored(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct(), "wanted"), width)
        first = pairs.join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("left")), "a")
        full = first.join(sets.select(F.col("class").alias("b"), F.col("shingles").alias("right")), "b").select("a", "b", "left", "right")
        new = stored(full.mapInArrow(_verify_rows(percent), "a long, b long, linked boolean"), "verified")
        checked = checked.unionByName(new)
        groups = components(checked.where("linked"), "a", "b").select(F.col("node").alias("class"), "component")
        groups = stored(groups, "groups")
        if every:
            break
        open_rows = state.join(apart.where(~F.col("whole")), "shingle", "left_semi").drop("label")
        state = stored(open_rows.join(groups, "class", "left").select("*", F.coalesce("component", "class").alias("label")).drop("component"), "state")
    return groups


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 4, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least `percent` / 100.

    Returns one row per input row: doc_id, n_shingles and component_id, the smallest id that links lead to. ASCII
    letters count without case; a text of fewer than `width` words is one shingle; a text without words, null or
    empty, has no shingles and stays alone. Rows that repeat a document are linked like any copies. Rows with a null
    id take part, but name a group only if all its ids are null.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    common = spark.sparkContext.broadcast(common_shingles(rows, width))
    found = stored(rows.mapInArrow(_prefix_rows(width, percent, common), ROW_TYPES), "prefixes")
    members = found.where("place = -1").select("doc_id", "class", "size", "profile", "parts")
    entries = found.where("place >= 0").select("class", "size", "shingle", "place")

    # Only shingles that two classes hold can link anything.
    shared = entries.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    meeting = stored(entries.join(stored(shared.select("shingle"), "shared"), "shingle").distinct(), "meeting")
    profiles = members.join(meeting.select("class").distinct(), "class", "left_semi").groupBy("class").agg(F.first("profile").alias("profile"), F.first("parts").alias("parts"))
    profiles = stored(profiles, "profiles")
    meeting = stored(meeting.join(profiles.select("class", "profile"), "class"), "meeting")

    groups = linked_classes(rows, meeting, width, percent, _may_link(percent), profiles.select("class", "parts"))
    named = members.groupBy("class").agg(F.min("doc_id").alias("least")).join(groups, "class", "left")
    named = stored(named.select("class", "least", F.coalesce("component", "class").alias("component")), "named")
    roots = named.groupBy("component").agg(F.min("least").alias("component_id"))
    names = stored(named.join(roots, "component").select("class", "component_id"), "names")
    return members.join(names, "class").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def drop_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs` that stay when one document of each similar group does: the one that names the group."""
    groups = similar_groups(docs, doc_id, text, width, percent)
    gone = stored(groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_id")), "gone")
    return docs.join(gone, docs[doc_id].cast("long") == gone["_id"], "left_anti")
