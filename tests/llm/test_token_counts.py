import os

import sentencepiece
from test_pieces import TEXTS

from incrementum.llm import token_counts


def test_counts_equal_the_library_with_a_unigram_model(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "TABLE_WORDS", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        model = f.read()
    # The same pieces and scores with the model type (field 3 of the training settings) set to unigram.
    at = model.rindex(b"\x18\x02\x20")
    unigram = sentencepiece.SentencePieceProcessor(model_proto=model[:at] + b"\x18\x01" + model[at + 2 :])
    assert unigram.encode("internationalisation") != sentencepiece.SentencePieceProcessor(model_file=path).encode("internationalisation")
    # Sums over long texts exceed what single precision holds exactly, so those are compared word by word.
    texts = [t for t in TEXTS if len(t or "") < 3000] + ["strawberries Überraschung aaaa bbbb", "x" * 50, "ouédation tionlyre"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, path).collect()}
    assert got == {i: len(unigram.encode(t or "")) for i, t in enumerate(texts)}
    long = [t for t in TEXTS if len(t or "") > 9000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(long)], "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, path).collect()}
    assert got == {i: sum(len(unigram.encode(w)) for w in t.split(" ")) for i, t in enumerate(long)}
    assert token_counts.token_counts(docs.limit(0), path).count() == 0
