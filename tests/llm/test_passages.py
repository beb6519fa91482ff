import random

from incrementum.llm.passages import repeated_passages, repeated_stretches


def test_passages_inside_longer_and_wrapped_lines(spark):
    r = random.Random(5)
    words = lambda n: [f"w{r.randrange(10**6)}" for _ in range(n)]
    short, passage = words(25), words(69)
    edited = [*passage[:30], "other", *passage[31:]]
    wrapped = "\n".join(" ".join(passage[i : i + 8]) for i in range(0, 69, 8))
    texts = [
        " ".join([*words(90), *passage, *words(70)]), " ".join(words(15)) + "\n" + wrapped + "\n" + " ".join(words(9)),
        " ".join([*words(40), *edited, *words(80)]), " ".join([*words(100), *short]), " ".join([*short, *words(200)]),
        " ".join(words(300)), "", None, "same " * 3000]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    rows = repeated_passages(docs).collect()
    gone = {(x.doc_id, x.first_word, x.n_words, x.keep_doc_id, x.keep_first_word) for x in rows if x.removed and x.doc_id != 8}
    assert gone == {(1, 15, 69, 0, 90), (2, 71, 38, 0, 121), (4, 0, 25, 3, 100)} | {g for g in gone if g[:2] == (2, 40)}
    assert {g[2] for g in gone if g[:2] == (2, 40)} == {30}
    assert next(x.paragraph for x in rows if x.doc_id == 1) == 1
    assert {x.doc_id for x in rows if not x.removed} == {0, 3, 8} and sum(x.doc_id == 8 for x in rows) == 2
    assert repeated_stretches(docs.limit(0)).count() == 0
