"""Exact de-duplication of documents through content-defined chunk recipes.

Each text is cut where a hash of its last few bytes has a set form, so equal stretches are cut alike wherever they
stand. A chunk gets a 64-bit identifier that is checked against the SHA-256 of all chunks sharing it; a document is
then its ordered list of identifiers, about a hundredth of its length, and only these lists are shuffled and compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incrementum.llm.arrays import BYTE_VALUE, blocks, text_bytes
from incrementum.llm.storage import stored

WINDOW = 8
MEAN_CHUNK = 1024
MAX_CHUNK = 16 * MEAN_CHUNK
CUT_VALUE = (BYTE_VALUE >> np.uint64(30)).astype(np.uint32)


def chunk_ends(flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Offsets at which chunks end: content-defined cuts, ends of texts, and every MAX_CHUNK bytes without either."""
    hashes = CUT_VALUE[flat]
    span = 1
    while span < WINDOW:  # the hash of twice as many bytes from two neighbouring ones
        hashes[span:] += hashes[:-span] * np.uint32(0x9E3779B1 + 2 * span)
        span *= 2
    cuts = np.flatnonzero(hashes < (1 << 32) // MEAN_CHUNK) + 1
    text = np.searchsorted(bounds, cuts - 1, side="right") - 1
    cuts = cuts[cuts - bounds[text] >= WINDOW]  # earlier ones would depend on the text before
    ends = np.union1d(cuts, bounds)
    gaps = np.diff(ends)
    far = np.flatnonzero(gaps > MAX_CHUNK)
    extra = [np.arange(ends[i] + MAX_CHUNK, ends[i + 1], MAX_CHUNK) for i in far]
    return np.union1d(ends, np.concatenate(extra)) if extra else ends


def _chunks(column: pa.Array, id_bits: int) -> Iterator[tuple[bytes, list[tuple[int, bytes]]]]:
    """Per text: its bytes, and the identifier and SHA-256 of each chunk in order."""
    flat, bounds = text_bytes(column)
    ends = chunk_ends(flat, bounds)
    data = flat.tobytes()
    at = np.searchsorted(ends, bounds)
    for i in range(len(bounds) - 1):
        edges = ends[at[i] : at[i + 1] + 1].tolist()
        found = []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            digest = hashlib.sha256(data[a:b]).digest()
            found.append((int.from_bytes(digest[:8], "little", signed=True) >> (64 - id_bits), digest))
        yield data[bounds[i] : bounds[i + 1]], found


def _chunk_rows(id_bits: int) -> Callable:
    def run(batches):
        for batch in blocks(batches, 1):
            found = {c for _, chunks in _chunks(batch.column(1), id_bits) for c in chunks}
            yield pa.RecordBatch.from_arrays(
                [pa.array([c[0] for c in found], pa.int64()), pa.array([c[1] for c in found], pa.binary())], ["chunk", "digest"])

    return run


def _recipe_rows(id_bits: int, variants: dict[tuple[int, bytes], int]) -> Callable:
    def run(batches):
        clashing = {chunk for chunk, _ in variants}
        for batch in blocks(batches, 1):
            recipes, digests = [], []
            for data, chunks in _chunks(batch.column(1), id_bits):
                ids = [c for c, _ in chunks]
                if clashing and not clashing.isdisjoint(ids):
                    ids += [variants.get(c, 0) for c in chunks]
                recipes.append(np.array(ids, dtype=np.int64).tobytes())
                digests.append(hashlib.sha256(data).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(recipes, pa.binary()), pa.array(digests, pa.string())],
                ["doc_id", "recipe", "text_sha256"])

    return run


def recipes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", id_bits: int = 64) -> DataFrame:
    """One row per input row: doc_id, recipe (ordered chunk identifiers) and text_sha256.

    Equal recipes mean equal texts. Identifiers that stand for more than one content are listed with the number of
    each content and the recipes that use them carry those numbers too. With 64 bits that list stays small: about
    300 entries are expected for 100 billion chunks.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    chunks = rows.mapInArrow(_chunk_rows(id_bits), "chunk long, digest binary").distinct()
    chunks = stored(chunks, "chunks")
    clashes = chunks.groupBy("chunk").count().where("count > 1").select("chunk")
    variants: dict[tuple[int, bytes], int] = {}
    for i, r in enumerate(chunks.join(clashes, "chunk").collect()):
        variants[r["chunk"], bytes(r["digest"])] = i + 1
    return rows.mapInArrow(_recipe_rows(id_bits, variants), "doc_id long, recipe binary, text_sha256 string")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", id_bits: int = 64) -> DataFrame:
    """Group documents with identical text; of each group the row with the largest id stays.

    Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256. Null texts count as empty, and
    all empty texts form one group. Null ids are smaller than any other. Rows that repeat both id and text get the
    same answer; `drop_exact_duplicates` leaves one of them. An empty table gives an empty result.
    """
    found = stored(recipes(docs, doc_id, text, id_bits), "recipes")
    groups = stored(
        found.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "recipe-groups")
    return found.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of `docs` that stay, with all their columns."""
    keep = stored(
        exact_duplicates(docs, doc_id, text).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_text"))
        .distinct(), "kept")
    keyed = docs.withColumns({"_id": F.col(doc_id).cast("long"), "_text": F.sha2(F.coalesce(F.col(text), F.lit("")), 256)})
    same = keyed["_id"].eqNullSafe(keep["_id"]) & (keyed["_text"] == keep["_text"])
    return keyed.join(keep, same, "left_semi").dropDuplicates(["_id", "_text"]).drop("_id", "_text")
