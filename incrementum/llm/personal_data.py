"""Personal data in texts: fixed formats, and further spans found by weak supervision.

E-mail addresses, IP addresses, card numbers and international phone numbers are always reported. Other strings that look
like identifiers (long numbers, long mixes of letters and digits) are candidates. Three labelers vote on each candidate:
its format, a gazetteer of words that announce identifiers, and its immediate context. Expectation-maximisation estimates
from the votes alone how reliable each labeler is; its posteriors train a span classifier, which decides.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incrementum.llm.arrays import blocks
from incrementum.llm.storage import stored

KINDS = ["email", "ip", "card", "phone", "secret", "number"]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SECRET = re.compile(r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9])(?=[0-9_+/-]*[A-Za-z])[A-Za-z0-9_+/-]{16,}")
HEX = re.compile(r"[0-9a-f]{32,}|[0-9A-F]{32,}")
ANNOUNCING = re.compile(
    r"\b(?:token|key|secret|password|passwd|pwd|api|auth|account|iban|card|visa|phone|tel|mobile|fax|passport|ssn|id|no|nr|konto|carte|compte|tarjeta|cuenta|clave)\b",
    re.IGNORECASE)
BEFORE = 24
SAMPLE = 100_000


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: the longest local part before an @ and the domain after it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def fixed_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """(start, kind, end) of everything in a fixed format, and the numbers that failed as cards."""
    found = [(a, 0, b) for a, b in emails(text)]
    failed = []
    if re.search("[0-9]", text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = re.sub("[ -]", "", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
            elif 9 <= len(digits) <= 34:
                failed.append(m.span())
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found), failed


def candidates(text: str, fixed: list[tuple[int, int, int]], failed: list[tuple[int, int]]) -> list[tuple]:
    """(start, kind, end, votes, shape) of identifier-like strings that overlap no fixed span.

    Each bit of `votes` is one labeler's yes; `shape` holds two numbers that describe the string itself.
    """
    spans = [(m.start(), 4, m.end()) for m in SECRET.finditer(text)] if re.search("[0-9]", text) else []
    spans = sorted(spans + [(a, 5, b) for a, b in failed])
    out, last, i = [], 0, 0
    for a, kind, b in spans:
        while i < len(fixed) and fixed[i][2] <= a:
            i += 1
        if a < last or any(x < b and y > a for x, _, y in fixed[i : i + 4]):
            continue
        last, own, before = b, text[a:b], text[max(0, a - BEFORE) : a]
        well_formed = bool(HEX.fullmatch(own)) if kind == 4 else 14 <= sum(map(str.isdigit, own)) <= 19
        votes = well_formed + 2 * bool(ANNOUNCING.search(before)) + 4 * bool(re.search(r"[=:#][ ]?[\"']?$", before))
        out.append((a, kind, b, votes, math.log(b - a), len(set(own)) / min(b - a, 36)))
    return out


def _span_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, 1):
        fixed, wide = [], []
        for text in batch.column(1).to_pylist():
            own, failed = fixed_spans(text or "")
            fixed.append([x for span in own for x in span])
            wide.append([float(x) for span in candidates(text or "", own, failed) for x in span])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(fixed, pa.list_(pa.int64())), pa.array(wide, pa.list_(pa.float64()))], ["doc_id", "fixed", "wide"])


def reliabilities(votes: np.ndarray, count: np.ndarray, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """EM for independent labelers: P(yes | identifier) and P(yes | not) of each, and each vote pattern's posterior."""
    share, yes, no = 0.5, np.full(votes.shape[1], 0.8), np.full(votes.shape[1], 0.2)
    for _ in range(steps):
        like = lambda p: np.prod(np.where(votes == 1, p, 1 - p), axis=1)
        posterior = share * like(yes) / (share * like(yes) + (1 - share) * like(no))
        mine, rest = posterior * count, (1 - posterior) * count
        # One imagined vote each way keeps the estimates off 0 and 1, and the labelers better than chance.
        yes = np.clip((mine @ votes + 0.8) / (mine.sum() + 1), 0.5, 0.999)
        no = np.clip((rest @ votes + 0.2) / (rest.sum() + 1), 0.001, 0.5)
        share = (mine.sum() + 1) / (count.sum() + 2)
    return np.stack([yes, no]), posterior


def _inputs(spans: np.ndarray) -> np.ndarray:
    """Constant, three votes, length, variety and kind of each candidate."""
    votes = spans[:, 3].astype(int)
    return np.column_stack([np.ones(len(spans)), votes & 1, votes >> 1 & 1, votes >> 2 & 1, spans[:, 4] - 3, spans[:, 5], spans[:, 1] == 4]).astype(float)


def fit_classifier(spans: DataFrame) -> np.ndarray:
    """Weights of a logistic classifier trained on the posteriors of at most SAMPLE candidates.

    Reliabilities are estimated from the votes on all candidates, counted by pattern: at most eight rows.
    """
    found = spans.selectExpr("doc_id", "explode(sequence(0, size(wide) - 6, 6)) AS i", "wide").where("size(wide) > 0")
    found = stored(found.selectExpr("doc_id", "slice(wide, i + 1, 6) AS span"), "candidates")
    patterns = found.groupBy(F.col("span")[3].cast("int").alias("votes")).count().toPandas()
    if patterns.empty:
        return np.zeros(7)
    bits = patterns["votes"].to_numpy()[:, None] >> np.arange(3) & 1
    posterior = dict(zip(patterns["votes"], reliabilities(bits, patterns["count"].to_numpy())[1], strict=True))
    sample = np.array([r["span"] for r in found.orderBy(F.xxhash64("doc_id", "span")).limit(SAMPLE).select("span").collect()])
    x, want, w = _inputs(sample), np.array([posterior[int(v)] for v in sample[:, 3]]), np.zeros(7)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(7), x.T @ (p - want) + w)
    return w


def _result_rows(weights: Broadcast) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = lambda spans: ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)
        for batch in batches:
            counts, digests, every = [], [], []
            for fixed, wide in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                spans = list(zip(fixed[::3], fixed[1::3], fixed[2::3], strict=True))
                counts.append([sum(k == kind for _, k, _ in spans) for kind in range(4)])
                digests.append(hashlib.sha256(text(spans).encode()).hexdigest())
                if wide:
                    more = np.array(wide).reshape(-1, 6)
                    spans = sorted(spans + [tuple(map(int, s[:3])) for s in more[_inputs(more) @ weights.value > 0]])
                every.append(text(spans))
            columns = np.array(counts, dtype=np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns), pa.array(digests, pa.string()), pa.array(every, pa.string())],
                ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return run


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_email, n_ip, n_card, n_phone, base_sha256 and spans.

    `spans` lists kind:start:end, comma-joined, by start; offsets count code points and the end is exclusive.
    `base_sha256` digests the list of fixed-format spans alone. A null or empty text has no spans.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    spans = stored(rows.mapInArrow(_span_rows, "doc_id long, fixed array<long>, wide array<double>"), "spans")
    weights = docs.sparkSession.sparkContext.broadcast(fit_classifier(spans))
    return spans.mapInArrow(
        _result_rows(weights), "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
