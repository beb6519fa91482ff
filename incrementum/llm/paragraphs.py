"""Repeated paragraphs across documents: MinHash banding, exact verification and removal by connected components.

A paragraph is a line of at least MIN_WORDS words; shorter ones are headings and ordinary phrases. Its signature has BANDS
bands of ROWS minima. Two paragraphs with a Jaccard similarity of 0.8 share a band with a chance of 99.8 %, equal ones
always. Paragraphs that share one are compared on their full shingle sets, and of each component the first one stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incrementum.llm.arrays import blocks, mix, shingle_sets
from incrementum.llm.shingle_join import class_of, linked_classes
from incrementum.llm.storage import stored

WIDTH = 5
PERCENT = 80
MIN_WORDS = 20
BANDS = 12
ROWS = 4
FACTORS = np.random.default_rng(11).integers(0, 2**63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, paragraph, class, size, bands) of every paragraph; `class` names its shingle set."""
    for batch in blocks(batches, 2):
        sets = shingle_sets(batch.column(2), WIDTH)
        full = np.array([i for i, s in enumerate(sets) if len(s)], dtype=np.int64)
        sets = [sets[i] for i in full]
        sizes = np.array([*map(len, sets)], dtype=np.int64)
        bands = np.zeros((len(sets), BANDS), np.uint64)
        if len(sets):
            values, starts = np.concatenate(sets), np.cumsum(sizes) - sizes
            for b in range(BANDS):
                for factor in FACTORS[b]:
                    bands[:, b] = mix(bands[:, b] * factor + np.minimum.reduceat(values * factor, starts) + np.uint64(b))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(full)), batch.column(1).take(pa.array(full)), pa.array([class_of(s) for s in sets], pa.int64()),
             pa.array(sizes, pa.int32()), pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, BANDS), pa.int32()), pa.array(bands.ravel().view(np.int64)))],
            ["doc_id", "paragraph", "class", "size", "bands"])


def repeated_paragraphs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every paragraph that has a near copy anywhere, the same document included.

    Returns doc_id, paragraph (its line's number from 0), keep_doc_id and keep_paragraph (the copy that stays: the one with
    the smallest id and number), n_copies (members of its group) and removed. Documents without repeated paragraphs have no
    row. Null and empty texts have no paragraphs; rows with a null id come first.
    """
    lines = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("paragraph", "text"))
    lines = lines.where(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) >= MIN_WORDS)
    found = stored(lines.mapInArrow(_signature_rows, "doc_id long, paragraph int, class long, size int, bands array<long>"), "paragraphs")
    classes = found.groupBy("class").agg(F.first("size").alias("size"), F.first("bands").alias("bands"))
    keys = stored(classes.select("class", "size", F.explode("bands").alias("shingle")), "bands")
    shared = keys.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    meeting = stored(keys.join(shared.select("shingle"), "shingle", "left_semi"), "meeting")
    by_length = F.least("x.size", "y.size") * 100 >= F.greatest("x.size", "y.size") * PERCENT
    groups = linked_classes(lines, meeting, WIDTH, PERCENT, by_length)

    members = found.groupBy("class").agg(F.min(F.struct("doc_id", "paragraph")).alias("first"), F.count("*").alias("n"))
    members = stored(members.join(groups, "class", "left").withColumn("component", F.coalesce("component", "class")), "members")
    kept = members.groupBy("component").agg(F.min("first").alias("keep"), F.sum("n").alias("n_copies")).where("n_copies > 1")
    kept = stored(members.join(kept, "component").select("class", "keep", "n_copies"), "kept-paragraphs")
    return found.select("doc_id", "paragraph", "class").join(kept, "class").select(
        "doc_id", "paragraph", F.col("keep.doc_id").alias("keep_doc_id"), F.col("keep.paragraph").alias("keep_paragraph"), "n_copies",
        (~F.struct("doc_id", "paragraph").eqNullSafe(F.col("keep"))).alias("removed"))
