"""Alignment of the tokens that two tokenizers cut a text into, by skipping along one-to-one stretches.

The first tokenizer is a byte-level BPE, the second a SentencePiece model that puts a marker before each text. Neither
has a token that reaches over a single space in front of a word, so texts are handled as chunks that begin there. Each
distinct chunk of a run of texts is tokenized and aligned once, and a text is put together from its chunks.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incrementum.llm.arrays import blocks, text_bytes
from incrementum.llm.storage import stored

MARK = "▁"
TABLE_CHUNKS = 250_000
BLOCK = 2 << 20
KNOWN_PAIRS = 1 << 22

# How a byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# First bytes of characters of which none is white space: a space before one of them begins a chunk.
STARTS_WORD = np.zeros(256, dtype=bool)
STARTS_WORD[0x21:0x7F] = True
STARTS_WORD[0xC3:0xE1] = True
STARTS_WORD[0xE4:0xF5] = True


def aligned_links(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of tokens whose byte ranges overlap, in order, from the tokens' end offsets.

    Returns the position of the first token, that of the second, and whether both end together, which closes a group.
    Both arrays must end at the same offset. While tokens pair one to one, the two positions keep their distance, so
    equal stretches are found by comparing slices of doubling length at that distance and are taken whole. Between
    two stretches the positions advance one by one until both end together, which sets the next distance.
    """
    a, b = ends_a.tolist(), ends_b.tolist()
    first, second, length, closes = [], [], [], []
    i = j = 0
    while i < len(a):
        run, step = 0, 1
        while i + run < len(a) and a[i + run : i + run + step] == b[j + run : j + run + step]:
            run, step = run + step, step * 2
        run = min(run, len(a) - i)
        while step > 1:
            step //= 2
            if i + run + step <= len(a) and a[i + run : i + run + step] == b[j + run : j + run + step]:
                run += step
        if run:
            first.append(i), second.append(j), length.append(run), closes.append(True)
            i, j = i + run, j + run
        if i < len(a):
            end_a, end_b = a[i], b[j]
            while end_a != end_b:
                first.append(i), second.append(j), length.append(1), closes.append(False)
                if end_a < end_b:
                    i += 1
                    end_a = a[i]
                else:
                    j += 1
                    end_b = b[j]
            first.append(i), second.append(j), length.append(1), closes.append(True)
            i, j = i + 1, j + 1
    length = np.array(length, dtype=np.int64)
    ahead = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    return np.repeat(np.array(first, np.int64), length) + ahead, np.repeat(np.array(second, np.int64), length) + ahead, np.repeat(np.array(closes, bool), length)


def bpe_ranks(bpe: str) -> dict[bytes, int]:
    """The tokens of a byte-level BPE file as bytes, with their ids, which are also the order of its merges."""
    model = json.loads(bpe)["model"]
    # Printable bytes stand for themselves, the others for the characters from U+0100 on, in order.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    value = {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    merged = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
    ids = [model["vocab"][m.replace(" ", "")] for m in merged]
    if ids != [*range(256, 256 + len(ids))]:
        raise ValueError("token ids must follow the order of the merges")
    return {bytes(value[c] for c in token): i for token, i in model["vocab"].items() if i < 256 + len(ids)}


class Tokenizers:
    """Both tokenizers with the byte length of every token."""

    def __init__(self, bpe: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        ranks = bpe_ranks(bpe)
        self.a = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=model)
        self.size_a = np.array([len(t) for t, _ in sorted(ranks.items(), key=lambda t: t[1])])
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if crossing := [p for p in pieces if re.search(f"[^{MARK}]{MARK}", p)]:
            raise ValueError(f"pieces cross white-space markers, for example {crossing[0]!r}")
        self.size_b = np.array([1 if self.b.is_byte(i) else len(p.replace(MARK, " ").encode()) for i, p in enumerate(pieces)])

    def align(self, chunks: pa.Array) -> tuple:
        """Ids of both tokenizers over all chunks, token counts per chunk, and the links between them."""
        texts = chunks.to_pylist()
        ids = [*map(self.a.encode_ordinary, texts)]
        pieces = self.b.encode([t[1:] for t in texts], num_threads=1)
        n_a, n_b = np.array([*map(len, ids)]), np.array([*map(len, pieces)])
        a, b = (np.fromiter(chain.from_iterable(i), np.int64) for i in (ids, pieces))
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        ends = np.cumsum(pc.binary_length(chunks).to_numpy())
        if not (np.array_equal(ends_a[np.cumsum(n_a) - 1], ends) and np.array_equal(ends_b[np.cumsum(n_b) - 1], ends)):
            raise ValueError("both tokenizers must keep texts as they are")
        return a, b, n_a, n_b, aligned_links(ends_a, ends_b)

    def pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return b * len(self.size_a) + a


def chunk_codes(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct chunks of a column of texts, the code of each chunk in order, and the texts' bounds among them.

    A space is put before every text. Null and empty texts have no chunks.
    """
    column = pc.if_else(pc.greater(pc.fill_null(pc.binary_length(column), 0), 0), pc.binary_join_element_wise(" ", column, ""), "")
    flat, bounds = text_bytes(column)
    start = np.zeros(len(flat), dtype=bool)
    start[1:-1] = (flat[1:-1] == 32) & (flat[:-2] != 32) & STARTS_WORD[flat[2:]]
    start[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(start)
    offsets = np.append(starts, len(flat)).astype(np.int32)
    chunks = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(flat))).dictionary_encode()
    return chunks.dictionary, chunks.indices.to_numpy(), np.searchsorted(starts, bounds)


@lru_cache(maxsize=1)
def _tokenizers(bpe: str, model: bytes) -> Tokenizers:
    return Tokenizers(bpe, model)


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(n, first)


def _chunk_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, 0, BLOCK):
        chunks, codes, _ = chunk_codes(batch.column(0))
        yield pa.RecordBatch.from_arrays([chunks, pa.array(np.bincount(codes, minlength=len(chunks)))], ["chunk", "n"])


def _pair_counts(files: Broadcast) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(*files.value)
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b, n_a, _, (first, second, _) = both.align(batch.column(0))
            n = np.repeat(batch.column(1).to_numpy(), n_a)[first]
            yield pa.RecordBatch.from_arrays([*map(pa.array, _summed(both.pair(a[first], b[second]), n))], ["pair", "n"])

    return run


class ChunkTable:
    """Counts and group text of chunks, each aligned once; emptied when it holds TABLE_CHUNKS."""

    def __init__(self, both: Tokenizers, pairs: tuple[np.ndarray, np.ndarray, np.ndarray]):
        self.both, self.pairs = both, pairs
        self._empty()

    def _empty(self) -> None:
        self.row: dict[str, int] = {}
        self.groups: list[str] = []
        self.rest: dict[int, list[int]] = {}
        self.counts = np.zeros((0, 6), dtype=np.int64)

    def _add(self, chunks: pa.Array) -> None:
        a, b, n_a, n_b, (first, second, closes) = self.both.align(chunks)
        known, times, best = self.pairs
        pair = self.both.pair(a[first], b[second])
        at = np.minimum(np.searchsorted(known, pair), len(known) - 1)
        found = known[at] == pair
        chunk_of = np.repeat(np.arange(len(chunks)), n_a)[first]
        bounds = np.searchsorted(chunk_of, np.arange(len(chunks) + 1))
        per_link = np.stack([closes, np.ones_like(closes), best[at] & found, np.where(found, times[at], 0)], axis=1).astype(np.int64)
        sums = np.concatenate((np.zeros((1, 4), np.int64), np.cumsum(per_link, axis=0)))
        self.counts = np.concatenate((self.counts, np.column_stack((n_a, n_b, sums[bounds[1:]] - sums[bounds[:-1]]))))
        for i in np.flatnonzero(~found).tolist():
            self.rest.setdefault(len(self.groups) + int(chunk_of[i]), []).append(int(pair[i]))

        ends_a, ends_b = (first[closes] + 1).tolist(), (second[closes] + 1).tolist()
        ids_a, ids_b = [*map(str, a.tolist())], [*map(str, b.tolist())]
        from_a = from_b = 0
        groups = []
        for to_a, to_b in zip(ends_a, ends_b, strict=True):
            groups.append(f"{','.join(ids_a[from_a:to_a])}|{','.join(ids_b[from_b:to_b])}")
            from_a, from_b = to_a, to_b
        at = 0
        for n in (sums[bounds[1:], 0] - sums[bounds[:-1], 0]).tolist():
            self.groups.append(";".join(groups[at : at + n]))
            at += n

    def rows(self, chunks: pa.Array) -> np.ndarray:
        if len(self.row) > TABLE_CHUNKS:
            self._empty()
        texts = chunks.to_pylist()
        if new := [i for i, t in enumerate(texts) if t not in self.row]:
            self._add(chunks.take(pa.array(new)))
            self.row.update((texts[i], k) for k, i in enumerate(new, len(self.row)))
        return np.array([self.row[t] for t in texts], dtype=np.int64)


def _alignment(files: Broadcast, pairs: Broadcast) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(_tokenizers(*files.value), pairs.value)
        for batch in blocks(batches, 1, BLOCK):
            chunks, codes, bounds = chunk_codes(batch.column(1))
            rows = table.rows(chunks)[codes] if len(codes) else codes
            sums = np.concatenate((np.zeros((1, 6), np.int64), np.cumsum(table.counts[rows], axis=0)))
            totals = sums[bounds[1:]] - sums[bounds[:-1]]
            of = rows.tolist()
            spans = [*zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            groups = [";".join([table.groups[r] for r in of[i:j]]) for i, j in spans]
            rest = [[p for r in of[i:j] if r in table.rest for p in table.rest[r]] for i, j in spans] if table.rest else [[]] * len(spans)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, totals.T), pa.array(groups, pa.string()), pa.array(rest, pa.list_(pa.int64()))],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "rest"],
            )

    return run


def link_counts(texts: DataFrame, files: Broadcast) -> DataFrame:
    """How often each pair of token ids is linked in the column `text`: pair, n, and whether n is the second id's highest.

    `pair` is the second id times the size of the first vocabulary, plus the first id.
    """
    size = len(_tokenizers(*files.value).size_a)
    chunks = texts.select("text").mapInArrow(_chunk_counts, "chunk string, n long").groupBy("chunk").agg(F.sum("n").alias("n"))
    pairs = chunks.mapInArrow(_pair_counts(files), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = stored(pairs.withColumn("second", F.expr(f"pair DIV {size}")), "token-pairs")
    highest = pairs.groupBy("second").agg(F.max("n").alias("highest"))
    return pairs.join(highest, "second").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def aligned_tokens(
    docs: DataFrame, bpe_path: str, model_path: str, doc_id: str = "doc_id", text: str = "text", known_pairs: int = KNOWN_PAIRS
) -> DataFrame:
    """Align the tokens of every text under a byte-level BPE (a JSON file) and a SentencePiece model.

    Both tokenize a space followed by the text, without special tokens. Returns one row per input row: doc_id, n_a and
    n_b tokens, n_groups cut where tokens of both end together, and n_links between tokens that share bytes. n_best
    counts the links whose pair of ids is the most frequent one in the whole table for its SentencePiece id, ties
    included, and count_sum adds up how often the pairs of all links occur there. `groups` lists the ids of each group
    as `a1,a2|b1;a3|b2,b3`. Null and empty texts, and texts with the character U+2581, which the model reads as a
    space, have no tokens: all counts are 0 and `groups` is empty.

    Every task holds the `known_pairs` most frequent pairs. Links of other pairs are looked up by a join.
    """
    spark = docs.sparkSession
    with open(bpe_path, encoding="utf-8") as a, open(model_path, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))
    plain = F.when(~F.contains(F.col(text), F.lit(MARK)), F.col(text))
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), plain.alias("text"))
    counts = stored(link_counts(texts, files), "token-pair-counts")
    top = counts.orderBy(F.desc("n"), "pair").limit(known_pairs).toArrow().sort_by("pair")
    known = tuple(top.column(c).to_numpy() for c in ("pair", "n", "best")) if top.num_rows else (np.array([-1]), np.array([0]), np.array([False]))
    aligned = texts.mapInArrow(
        _alignment(files, spark.sparkContext.broadcast(known)),
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string, rest array<long>",
    )
    if top.num_rows < known_pairs:  # every pair is known
        return aligned.drop("rest")
    # Equal groups have equal sums, so a digest of them finds the rows again.
    aligned = aligned.withColumn("_key", F.sha2("groups", 256))
    links = aligned.where(F.size("rest") > 0).dropDuplicates(["_key"]).select("_key", F.explode("rest").alias("pair"))
    more = links.join(counts, "pair").groupBy("_key").agg(F.sum("n").alias("_n"), F.count_if("best").alias("_best"))
    return aligned.join(more, "_key", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("_n", F.lit(0))).alias("count_sum"),
        "groups",
    )
