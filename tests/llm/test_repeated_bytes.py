import random
from collections import Counter

import pytest

from incrementum.llm.repeated_bytes import remove_repeated


@pytest.mark.parametrize("length", [20, 200])
def test_equals_brute_force(spark, length):
    r = random.Random(length)
    word = lambda: "".join(r.choices("abcdefghié", k=r.randrange(2, 9)))
    shared = [" ".join(word() for _ in range(n)) for n in (5, 30, 60, 200)]
    texts = [None, "", "a" * (length - 1), "b" * length, "c" * (length + 1), "xyz" * 300, "the " * 400, "the " * 50 + "end"]
    for _ in range(90):
        parts = [" ".join(word() for _ in range(r.randrange(1, 60))) for _ in range(r.randrange(1, 5))]
        for s in shared:
            if r.random() < 0.3:
                a = r.randrange(len(s) // 2)
                s = s[a:] if r.random() < 0.5 else s[: len(s) - a]
                at = r.randrange(len(s))
                parts.append(s if r.random() < 0.6 else s[:at] + "#" + s[at + 1 :])
        r.shuffle(parts)
        texts.append(" ".join(parts))
    texts += texts[20:24]
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    want = {}
    for n, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        want[n] = (len(d), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), bytes(b for b, g in zip(d, gone, strict=True) if not g))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, key int")
    got = {x.doc_id: (x.n_bytes, x.n_removed, x.n_spans, bytes(x.kept)) for x in remove_repeated(docs, length=length).collect()}
    assert got == want
    assert remove_repeated(docs.limit(0)).count() == 0
