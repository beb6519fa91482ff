import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from incrementum.llm.collocations import BITMAP_BITS, PART_BITS, _packed_places, collocations


def by_hand(rows, least, top, covered):
    """The same ranking from plain counts of all phrases."""
    f = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                f[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, n_of in f.items():
        total = sum(n for p, n in n_of.items() if len(p) == 1)
        often = {p: a for p, a in n_of.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in often.items():
            if any(len(q) > len(p) and 100 * b >= covered * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in often.items()):
                continue
            score, _, left, right = min((2000000 * a // (n_of[p[:k]] + n_of[p[k:]]), k, n_of[p[:k]], n_of[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(out)


def test_equals_plain_counts(spark):
    rng = random.Random(5)
    words = ["New", "york", "new", "city", "é", "über", "a", "the", "…", "x-1", "ÄB"]
    text = lambda: "".join(rng.choice(words) + rng.choice([" "] * 12 + ["\t", "  ", ". ", "\n", "!", "\x0b"]) for _ in range(rng.randint(0, 60)))
    rows = [(text(), rng.choice(["en", "de", None, "und"])) for _ in range(300)]
    rows += [(None, "en"), ("", "fr"), (" . ", "fr"), ("New York city hall", "en"), ("a " * 500, "de"), (rows[0][0], rows[0][1])]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, f int, phrase int")
    for least, top, covered in ((3, 40, 80), (12, 1000, 30)):
        got = [tuple(r) for r in collocations(docs, least, top, covered).collect()]
        assert sorted(got) == by_hand(rows, least, top, covered)


def test_without_words(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert collocations(spark.createDataFrame([(None, None), ("...", "en")], "text string, lang string")).count() == 0


def test_packed_places_take_two_bytes_each():
    rng = np.random.default_rng(1)
    found = [rng.integers(0, 1 << BITMAP_BITS, 400_000).astype(np.int32), np.repeat(np.int32([7, 70_000]), [50, 3])]
    rows = _packed_places(found, 5)
    assert rows.nbytes < 2.2 * 400_000
    places = [(part << PART_BITS) + int(p) for part, packed in zip(*map(pa.Array.to_pylist, rows.columns), strict=True) for p in np.frombuffer(packed, np.uint16)]
    every = Counter(np.concatenate(found).tolist())
    assert Counter(places) == {place: min(n, 5) for place, n in every.items()}
