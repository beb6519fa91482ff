import hashlib
import random
import re

from incrementum.llm.personal_data import luhn, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def expected(text):
    """The fixed formats by plain regular expressions."""
    out = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "email" or kind == "ip" and max(map(int, m[0].split("."))) < 256 \
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15:
                out.append((m.start(), k, f"{kind}:{m.start()}:{m.end()}"))
    return [s for *_, s in sorted(out)]


def test_fixed_spans_equal_regular_expressions_and_announced_tokens_are_found(spark):
    r = random.Random(4)
    # All addresses, numbers and tokens here are made up.
    parts = ["a.b@c.de", "x@@y.z", "@", "é", "4111 1111 1111 1111", "4111111111111112", "1.2.3.4", "1.2.3.4.5.6.7.8", "256.1.1.1", "0001.2.3.4",
             "+1 (555) 010-9999", "+49", "-", " ", "7", ".", "a@b", "n@m.o-p@q.r", "00000000000000"]
    texts = [None, "", "9" * 3000, "a" * 3000 + "@", *("".join(r.choices(parts, k=r.randrange(1, 14))) for _ in range(800))]
    secrets = {}
    for i in range(60):
        secrets[len(texts)] = secret = "".join(r.choices("0123456789abcdef", k=40))
        texts.append(f'ß some words token = "{secret}" and more')
        texts.append("order-" + "x1-" * 8 + " and more words")
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {row.doc_id: row for row in personal_data(docs).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        want = expected(t)
        assert got[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), t
        assert [got[i][f"n_{k}"] for k in PATTERNS] == [sum(s.startswith(k) for s in want) for k in PATTERNS]
        assert set(want) <= set(got[i].spans.split(",")) | {""}
    assert all(got[i].spans.split(",")[-1] == f"secret:{texts[i].index(s)}:{texts[i].index(s) + 40}" for i, s in secrets.items())
    assert all(not got[i + 1].spans for i in secrets)
    assert personal_data(docs.limit(0)).count() == 0
