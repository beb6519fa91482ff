import os
import random
from collections import Counter

import numpy as np
import pytest

from incrementum.llm.token_alignment import aligned_links, aligned_tokens


def overlapping(ends_a, ends_b):
    """Every pair of tokens that share a byte, found by comparing all with all."""
    a, b = [0, *ends_a], [0, *ends_b]
    return [(i, j) for i in range(len(ends_a)) for j in range(len(ends_b)) if a[i] < b[j + 1] and b[j] < a[i + 1]]


def test_links_equal_all_overlaps():
    rng = random.Random(3)
    for _ in range(500):
        n = rng.randint(1, 60)
        share = rng.choice([0.2, 0.8, 1])
        ends = [sorted({n} | {x for x in range(1, n) if rng.random() < share}) for _ in range(2)]
        first, second, closes = aligned_links(np.array(ends[0]), np.array(ends[1]))
        assert [*zip(first.tolist(), second.tolist())] == overlapping(*ends)
        assert [ends[0][i] for i in first[closes]] == sorted({*ends[0]} & {*ends[1]})


def by_hand(texts):
    """Counts and groups of each text from whole-text tokenization and plain loops."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    bpe = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    bpe.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    size_of_piece = lambda i: 1 if model.is_byte(i) else len(model.id_to_piece(i).replace("▁", " ").encode())
    rows, pairs = [], Counter()
    for text in texts:
        if not text or "▁" in text:
            rows.append(None)
            continue
        a, b = bpe.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
        ends_a = np.cumsum([len(bpe.id_to_token(i)) for i in a]).tolist()
        ends_b = np.cumsum([size_of_piece(i) for i in b]).tolist()
        links = [(a[i], b[j]) for i, j in overlapping(ends_a, ends_b)]
        pairs.update(links)
        common = sorted({*ends_a} & {*ends_b})
        groups = []
        for low, high in zip([0, *common], common):
            inside = lambda ids, ends: ",".join(str(i) for i, e in zip(ids, ends) if low < e <= high)
            groups.append(f"{inside(a, ends_a)}|{inside(b, ends_b)}")
        rows.append((len(a), len(b), len(groups), links, ";".join(groups)))
    best = Counter()
    for (_, b), n in pairs.items():
        best[b] = max(best[b], n)
    out = []
    for row in rows:
        if row is None:
            out.append((0, 0, 0, 0, 0, 0, ""))
        else:
            n_a, n_b, n_groups, links, groups = row
            out.append((n_a, n_b, n_groups, len(links), sum(pairs[p] == best[p[1]] for p in links), sum(pairs[p] for p in links), groups))
    return out


@pytest.mark.parametrize("known_pairs", [1 << 22, 5])
def test_equals_whole_texts(spark, known_pairs):
    rng = random.Random(11)
    parts = [" ", "  ", "\n", " \n ", "\t", "the", " the", "'s", " thanedble", "Größe", " 12.5", "!", "　", " 　x", " é", " ", "  a", "中文", " 中", "<s>", " <|endoftext|>", "😀", "\0", "</s>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    texts += [None, "", " ", "  ", "a", "a ", "marked▁word", texts[0], "the thing " * 300]
    docs = spark.createDataFrame([(None if i == 3 else i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    folder = os.environ["TOKENIZER_DIR"]
    got = aligned_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"), known_pairs=known_pairs)
    want = [(None if i == 3 else i, *row) for i, row in enumerate(by_hand(texts))]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert aligned_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")).count() == 0
