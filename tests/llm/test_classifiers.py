import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from incrementum.llm import quality, toxicity

TABLE = "doc_id long, text string, label string, score double"


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents of invented words; some hold one of three marker words, others are noisy. Plus odd rows."""
    r = random.Random(2)
    parts = ["ta", "lo", "mir", "en", "sa", "du", "ke", "vor"]
    rows, labels = [], []
    for i in range(1500):
        words = ["".join(r.choices(parts, k=r.randrange(1, 4))) for _ in range(r.randrange(5, 120))]
        bad, good = r.random() < 0.2, r.random() < 0.8
        if bad:
            words[r.randrange(len(words))] = r.choice(["grumpf", "zwackel", "Quibbix"])
        text = " ".join(words) if good else "### ".join(words) if i % 2 else " ".join(words[:1] * 50)
        rows.append((i, text if good or i % 2 else text + " " + " ".join(w for w in words if w[0] in "gzQ"), "x", 0.0))
        labels.append((i, int(good), int(bad)))
    rows += [(9001, None, "x", 0.0), (9002, "", None, None), (9003, "word " * 200_000, "x", 1.0), (None, "ta lo", "x", 1.0), (1, rows[1][1], "x", 0.0)]
    labels += [(None, 1, 1), (9001, None, None), (3, None, None), (77_777, 1, 0)]
    return spark.createDataFrame(rows, TABLE), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), labels[:1500]


def held_out_accuracy(scores, want):
    got = {r.doc_id: r.score for r in scores}
    held = [i for i, *_ in want if zlib.crc32(str(i).encode()) % 5 == 0]
    return np.mean([(got[i] >= 0.5) == bool(y) for i, y in want if i in set(held)])


def test_toxicity_finds_single_words_in_held_out_documents(corpus):
    docs, labels, known = corpus
    model = toxicity.fit(docs, labels)
    scores = toxicity.toxicity_scores(docs, model).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    assert held_out_accuracy(scores, [(i, bad) for i, _, bad in known]) > 0.97
    left = toxicity.drop_toxic(docs, model)
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted(str(r.doc_id) for r in scores if r.score < 0.5)


def test_quality_of_held_out_documents(corpus):
    docs, labels, known = corpus
    scores = quality.quality_scores(docs, labels).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    assert held_out_accuracy(scores, [(i, good) for i, good, _ in known]) > 0.97


def test_without_documents_or_labels(corpus):
    docs, labels, _ = corpus
    few, none = docs.limit(20), labels.limit(0)
    for d, n in ((docs.limit(0), 0), (few, 20)):
        assert toxicity.toxicity_scores(d, toxicity.fit(d, none)).count() == n
        assert quality.quality_scores(d, none).count() == n


def test_letter_sequences_stay_within_their_word():
    grams, ends, bounds = toxicity.letter_grams(pa.array(["ab  c", None, "ABCDEF"]))
    code = lambda word: sum((ord(c) - 96) << 5 * k for k, c in enumerate(reversed(word)))
    assert grams[:3].tolist() == [code("a"), code("ab"), code("ab") << 5]
    assert grams[4] == code("c") and grams[bounds[2] + 5] == code("bcdef")
    assert ends.tolist() == [3, 6, bounds[3]]
