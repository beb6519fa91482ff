import os
import tracemalloc
from types import SimpleNamespace

import pyarrow as pa
import sentencepiece

from incrementum.llm import pieces

TEXTS = [None, "", " ", "  ", "a", "a ", " a", "a  b", "  a\n b  ", "▁x y", "x▁▁y ▁", "日本\x00é\tz", "ﬁ Ⅷ x", "</s> <s> <0x41>", "🙂🙂 é́", "\n\n", "a" * 5000,
         " ".join(f"Word{i % 300}, {i}" for i in range(20_000)), "a b", "a b"]


def test_ids_and_decoded_text_equal_the_library(spark, monkeypatch):
    monkeypatch.setattr(pieces, "TABLE_WORDS", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    whole = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in pieces.encode_pieces(docs, path).collect()}
    for i, t in enumerate(TEXTS):
        ids = whole.encode(t or "", add_eos=True)
        assert got[i].ids == ids, t
        assert got[i].decoded == whole.decode(ids)
    assert pieces.encode_pieces(docs.limit(0), path).count() == 0


def test_working_memory_does_not_grow_with_the_batch():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        run = pieces._encoder(SimpleNamespace(value=f.read()))

    def peak(texts):
        batch = pa.RecordBatch.from_pydict({"doc_id": range(texts), "text": ["some words " * 1000] * texts})
        tracemalloc.start()
        assert sum(out.num_rows for out in run([batch])) == texts
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(360) < 1.3 * peak(90)
