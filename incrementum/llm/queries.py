"""The text operators applied to whole tables under a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incrementum.llm import collocations, contamination, exact_dedup, main_text, passages, personal_data, pieces, quality, repeated_bytes, shingle_join, token_alignment, token_counts, toxicity
from incrementum.llm.labelled import fold
from incrementum.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Documents with identical text, one row per document."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_pieces(_table(spark, root, "documents"), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return shingle_join.similar_groups(_table(spark, root, "documents"), width=4, percent=85)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the share of it that was found."""
    return contamination.contained_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def _decided(scores: DataFrame, limit: float) -> DataFrame:
    return scores.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score", (F.col("score") >= limit).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    docs = _table(spark, root, "documents")
    return _decided(toxicity.toxicity_scores(docs, toxicity.fit(docs, _table(spark, root, "labels"))), 0.5)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fold."""
    return _decided(quality.quality_scores(_table(spark, root, "documents"), _table(spark, root, "labels")), 0.3)


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    return personal_data.personal_data(_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Paragraphs and passages inside them that occur in several places, nearly or exactly, with the copy that stays."""
    return passages.repeated_passages(_table(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of every document under a unigram vocabulary."""
    return token_counts.token_counts(_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur elsewhere."""
    left = repeated_bytes.remove_repeated(_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, root, "documents"))


def aligned_token_links(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level BPE and a SentencePiece model overlap in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    rows = token_alignment.aligned_tokens(
        _table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return rows.withColumn("groups_sha256", digest).drop("groups")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page, with its length in code points."""
    return main_text.main_text(_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
