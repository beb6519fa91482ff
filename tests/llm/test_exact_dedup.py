import hashlib

import pytest

from incrementum.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

LONG = " ".join(f"word{i % 977}" for i in range(30_000))
ROWS = [(1, "same"), (2, "same"), (3, None), (4, ""), (5, LONG), (6, LONG + "."), (7, LONG), (None, "same"), (8, "ünï"), (9, "a" * 40_000),
        (10, "a" * 40_001), (11, "Same"), (12, "same "), (13, "a" * 40_000)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, t, i) for i, t in ROWS], "doc_id long, text string, recipe string, keep_id long")


@pytest.mark.parametrize("id_bits", [64, 3])
def test_groups_equal_texts_even_when_identifiers_clash(docs, id_bits):
    got = {(r.doc_id, r.text_sha256): r for r in exact_duplicates(docs, id_bits=id_bits).collect()}
    assert len(got) == len(ROWS)
    for i, t in ROWS:
        same = [j for j, u in ROWS if (u or "") == (t or "")]
        r = got[i, hashlib.sha256((t or "").encode()).hexdigest()]
        keep = max(j for j in same if j is not None)
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(same), i == keep)


def test_dropping_keeps_columns_and_one_row_of_repeated_rows(docs):
    left = drop_exact_duplicates(docs.unionByName(docs))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 4, 6, 7, 8, 10, 11, 12, 13]


def test_empty_table(docs):
    assert exact_duplicates(docs.limit(0)).count() == 0
