"""Finding benchmark items inside documents: containment search with min-wise samples of each item's shingles.

An item is contained when a document holds at least the share `share` of its distinct five-word shingles. Documents
are far longer than items, so comparing whole signatures would say nothing; instead each item is represented by the
shingles with the smallest hashes. Items are partitioned by size: one with n shingles can miss at most (1 - share) n of
them, so a sample one larger than that always has a shingle in every document that contains the item. Only documents
that hit a sample are compared with the item's full shingle list. An item of fewer than five words is one shingle as
long as itself, and documents are searched for runs of that length too. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incrementum.llm.storage import stored

WIDTH = 5


#: Scripts written without spaces between words; each character counts as a word, with the marks that follow it.
UNSPACED = "".join(rf"\p{{Is{name}}}" for name in (
    "Han", "Hiragana", "Katakana", "Bopomofo", "Yi", "Thai", "Lao", "Khmer", "Myanmar", "Tai_Le", "New_Tai_Lue", "Tai_Tham", "Tai_Viet"))


def _words(text: str) -> Column:
    """Lower-case runs of letters and digits, and single characters of scripts without spaces."""
    apart = F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), rf"([{UNSPACED}]\p{{M}}*)", " $1 ")
    return F.filter(F.split(apart, r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def _shingles(words: Column, width: int) -> Column:
    """The distinct hashes of all runs of `width` words."""
    last = F.size(words) - width
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]))
    return F.when(last >= 0, F.array_distinct(runs)).otherwise(F.array().cast("array<long>"))


def contained_items(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
    item_text: str = "text", share: float = 0.8,
) -> DataFrame:
    """Pairs (doc_id, item_id, containment) of documents and the items they contain.

    Case and punctuation don't count. An item of fewer than five words is contained where all its words follow each other.
    Null and empty texts match nothing. Rows that repeat an id are taken together, so each pair comes once.
    """
    listed = items.select(F.col(item_id).alias("item_id"), _words(item_text).alias("words"))
    listed = listed.withColumn("width", F.least(F.size("words"), F.lit(WIDTH))).where("width > 0")
    widths = [r["width"] for r in listed.select("width").distinct().collect()] or [WIDTH]
    own = F.coalesce(*[F.when(F.col("width") == k, _shingles(F.col("words"), k)) for k in widths])
    listed = listed.select("item_id", F.explode(own).alias("shingle")).distinct()
    sizes = listed.groupBy("item_id").agg(F.sort_array(F.collect_set("shingle")).alias("shingles"))
    sizes = stored(sizes.withColumn("n", F.size("shingles")), "items")
    # Hashes are uniform, so the smallest ones are a min-wise sample; its size follows from the item's size class.
    sample = F.slice("shingles", 1, F.floor(F.col("n") * F.lit(1 - share) + F.lit(1e-9)).cast("int") + 1)
    samples = stored(sizes.select("item_id", F.explode(sample).alias("shingle")), "samples")
    full = stored(sizes.select("item_id", "n", F.explode("shingles").alias("shingle")), "item-shingles")

    texts = docs.select(F.col(doc_id).alias("doc_id"), _words(text).alias("words"))
    found = texts.select("doc_id", F.explode(F.concat(*[_shingles(F.col("words"), k) for k in widths])).alias("shingle"))
    hits = stored(found.join(full.select("shingle").distinct(), "shingle", "left_semi"), "hits")
    candidates = hits.join(samples, "shingle").select("doc_id", "item_id").distinct()
    shared = hits.join(full, "shingle").select("doc_id", "item_id", "n", "shingle")
    shared = shared.join(stored(candidates, "candidates"), ["doc_id", "item_id"], "left_semi")
    return (
        shared.groupBy("doc_id", "item_id").agg((F.count_distinct("shingle") / F.first("n")).alias("containment"))
        .where(F.col("containment") >= share - 1e-9)
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", share: float = 0.8) -> DataFrame:
    """The rows of `docs` that contain none of the items; rows with a null id stay."""
    found = contained_items(docs, items, doc_id, text, share=share)
    gone = stored(found.select(F.col("doc_id").alias("_contaminated")).distinct(), "contaminated")
    return docs.join(gone, docs[doc_id] == gone["_contaminated"], "left_anti")
