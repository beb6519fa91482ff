import random

from test_shingle_join import edited

from incrementum.llm.paragraphs import repeated_paragraphs


def test_groups_equal_brute_force(spark):
    r = random.Random(8)
    word = lambda: f"w{r.randrange(5000)}"
    shared = [[word() for _ in range(n)] for n in (25, 60, 60, 200)]
    rows = [(-1, None), (-2, ""), (-3, "\n\n"), (-4, "the same short line"), (-5, "the same short line"), (-6, "x " * 50_000)]
    for i in range(120):
        lines = [" ".join(word() for _ in range(r.randrange(1, 60))) for _ in range(r.randrange(5))]
        lines += [edited(r, s, r.choice([0, 0, 1, len(s) // 20])) for s in shared if r.random() < 0.2]
        r.shuffle(lines)
        rows.append((i, "\n".join(lines)))
    parts = {(d, i): p.split() for d, t in rows for i, p in enumerate((t or "").split("\n")) if len(p.split()) >= 20}
    sets = {k: {tuple(p[i : i + 5]) for i in range(len(p) - 4)} for k, p in parts.items()}
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b]) if a < b else 0
            if both and both >= 0.8 * (len(sets[a]) + len(sets[b]) - both) - 1e-9 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    sizes = [*group.values()]
    want = {(*k, *g, sizes.count(g), k != g) for k, g in group.items() if sizes.count(g) > 1}
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, paragraph int")
    assert {tuple(row) for row in repeated_paragraphs(docs).collect()} == want and len(want) > 50
    assert repeated_paragraphs(docs.limit(0)).count() == 0
