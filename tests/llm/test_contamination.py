import random
import re

from incrementum.llm.contamination import contained_items, drop_contaminated


def words_of(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(text, width=5):
    w = words_of(text)
    return {tuple(w[i : i + width]) for i in range(len(w) - width + 1)}


def contains(text, item):
    width = min(5, len(words_of(item)))
    own = shingles(item, width) if width else set()
    return bool(own) and len(shingles(text, width) & own) >= 0.8 * len(own) - 1e-9


def test_pairs_equal_brute_force_and_clean_documents_stay(spark):
    r = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(r.choices(words, k=r.choice([3, 5, 9, 30, 60])))) for i in range(40)] + [(40, None), (41, ""), (42, "one two")]
    docs = []
    for d in range(150):
        text = r.choices(words, k=r.choice([0, 4, 50, 3000]))
        if d % 3 == 0:
            part = r.choice(items[:40])[1].split()
            for _ in range(r.randrange(3)):
                part[r.randrange(len(part))] = "changed"
            at = r.randrange(len(text) + 1)
            text[at:at] = part
        docs.append((d, (", " if d % 2 else " ").join(text).upper(), "x"))
    docs += [(150, None, "x"), (151, items[3][1] + ".", "x"), (151, items[3][1], "x"), (None, "a b", "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    listed = spark.createDataFrame(items, "item_id long, text string")
    want = {(d, i) for d, t, _ in docs for i, u in items if contains(t, u)}
    assert {(r.doc_id, r.item_id) for r in contained_items(frame, listed).collect()} == want and want
    left = drop_contaminated(frame, listed)
    assert left.columns == frame.columns
    gone = {d for d, _ in want}
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted(str(d) for d, *_ in docs if d not in gone)
    assert contained_items(frame, listed.limit(0)).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    items = [(1, "Speed of light?"), (2, "中国的首都是哪里"), (3, "水の沸点"), (4, "เมืองหลวงของไทย"), (5, "Eureka")]
    docs = [
        (1, "the speed of light is"), (2, "the speed of the light"), (3, "请问中国的首都是哪里？北京。"), (4, "中国的河流是哪里的"),
        (5, "1気圧での水の沸点は"), (6, "水と沸点"), (7, "กรุงเทพเป็นเมืองหลวงของไทยครับ"), (8, "eureka!"), (9, "")]
    found = contained_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (3, 2), (5, 3), (7, 4), (8, 5)}
