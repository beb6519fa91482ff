import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from incrementum.llm import shingle_join
from incrementum.llm.shingle_join import drop_similar, part_counts, similar_groups
from incrementum.llm.storage import stored


def brute_force(rows, width, percent):
    """Union-find over all pairs, on sets of word tuples."""
    sets = []
    for _, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                root[find(i)] = find(j)
    low = {}
    for i, (d, _) in enumerate(rows):
        low[find(i)] = min(d, low.get(find(i), d))
    return {d: (len(sets[i]), low[find(i)]) for i, (d, _) in enumerate(rows)}


def edited(r, words, n):
    words = list(words)
    for _ in range(n):
        words[r.randrange(len(words))] = f"new{r.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(5)
    texts = [None, "", " \n", "one", "One", "one two", "one two three", "ONE two\tthree", "É two three four", "é two three four", "a " * 500, "a " * 499]
    for n in (8, 30, 100, 400):
        for _ in range(4):
            base = [f"w{int(r.paretovariate(0.4)) % 3000}" for _ in range(n)]
            texts += [edited(r, base, r.randrange(1 + n // 20)) for _ in range(9)]
    shared = [f"s{i}" for i in range(60)]  # one large group of near copies, and one passage in unrelated texts
    texts += [edited(r, shared, 1) for _ in range(60)]
    texts += [" ".join(shared[:20]) + " " + edited(r, shared[:15], 15) for _ in range(40)]
    texts.append(" ".join(f"x{i}" for i in range(30_000)))
    r.shuffle(texts)
    return [(1000 - i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("width", "percent", "pairs_per_row"), [(4, 85, 8), (5, 80, 0), (2, 50, 2)])
def test_groups_equal_brute_force(spark, rows, monkeypatch, width, percent, pairs_per_row):
    monkeypatch.setattr(shingle_join, "PAIRS_PER_ROW", pairs_per_row)
    monkeypatch.setattr(shingle_join, "LEADERS", 3)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, class string, size int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, width=width, percent=percent).collect()}
    assert got == brute_force(rows, width, percent)


def test_one_document_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows[:150]], "doc_id long, text string, _id string")
    left = drop_similar(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {low for _, low in brute_force(rows[:150], 5, 80).values()}
    assert similar_groups(docs.limit(0)).count() == 0


def test_sets_are_compared_on_whole_hashes(monkeypatch):
    high = np.arange(1, 101, dtype=np.uint64) << np.uint64(24)
    monkeypatch.setattr(shingle_join, "shingle_sets", lambda column, width: [high + np.uint64(1), high + np.uint64(2)])
    wanted = SimpleNamespace(value=np.ones(shingle_join.WANTED_BITS, dtype=bool))
    [sets] = shingle_join._set_rows(5, wanted)(iter([pa.RecordBatch.from_pydict({"text": ["a", "b"]})]))
    one, other = sets.column(1).to_pylist()
    for right, linked in ((one, True), (other, False)):
        pair = pa.RecordBatch.from_pydict({"a": [1], "b": [2], "left": [one], "right": [right]})
        [found] = shingle_join._verify_rows(80)(iter([pair]))
        assert found.column(2).to_pylist() == [linked]


def test_long_sets_that_differ_are_told_apart_by_part_counts():
    r = np.random.default_rng(3)
    base = np.sort(r.integers(0, 2**63, 5000, dtype=np.uint64) * np.uint64(2))
    near = np.sort(np.concatenate((base[350:], r.integers(0, 2**63, 300, dtype=np.uint64))))
    half = np.sort(np.concatenate((base[::2], r.integers(0, 2**63, 2500, dtype=np.uint64) * np.uint64(2))))
    shorter = base[base % np.uint64(11) > 0]  # 4,545 and 5,000 shingles: the same number of bits or one less
    cut = base[:4090]  # half as many parts as the next one
    sets = [(base, near), (base, half), (base, shorter), (cut, base[:4700]), (cut[:1], cut[:1])]
    pairs = pa.RecordBatch.from_pydict(
        {"a": [*range(5)], "b": [*range(5)], "left": [part_counts(x) for x, _ in sets], "right": [part_counts(y) for _, y in sets]})
    [kept] = shingle_join._near_rows(85)(iter([pairs]))
    assert kept.column(0).to_pylist() == [0, 2, 3, 4]


def test_near_copies_meet_few_others(spark, monkeypatch):
    rng = random.Random(3)
    base, compared = [f"w{i}" for i in range(200)], []
    # Made-up copies of one text, each with another word changed.
    texts = [" ".join([*base[:at], f"new{i}", *base[at + 1 :]]) for i in range(400) for at in [rng.randrange(200)]]

    def counted(df, name):
        table = stored(df, name)
        if name == "pairs":
            compared.append(table.count())
        return table

    monkeypatch.setattr(shingle_join, "stored", counted)
    found = shingle_join.similar_groups(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == {0}
    assert sum(compared) <= 5 * len(texts)
