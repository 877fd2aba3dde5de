"""Corpus preparation: quality, near duplicates, repeated passages, packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import jaccard, packing, passages, perplexity
from bazaar.llm.texts import read, small_side, stored, tokenizer_file

#: Words of a shingle and least similarity in percent of near duplicates.
NEAR_WORDS, NEAR_PERCENT = 5, 80


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return perplexity.judge(docs, read(spark, sf_dir, "labels")).where("keep").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, that of the smallest id, of each group of similar texts.

    Ids may repeat or be null, so rows are told apart by a key that is stored with
    them.  A null id comes after all others.
    """
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "rows")
    found = jaccard.similar_documents(rows.select(F.col("row").alias("doc_id"), "doc.text"), NEAR_WORDS, NEAR_PERCENT)
    groups = found.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc.doc_id"), "row")
    groups = stored(groups, "near-duplicate-groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    kept = groups.groupBy("component_id").agg(first).select(F.col("first.row").alias("row"))
    repeats = stored(groups.select("row").join(kept, "row", "left_anti"), "near-duplicates")
    return rows.join(small_side(repeats, jaccard.MOST_BROADCAST), "row", "left_anti").select("doc.*")


def drop_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand more than once; ``n_chars`` follows."""
    rows = passages.without_repeats(docs, whole_characters=True).select("doc.*", F.col("kept").cast("string").alias("_kept"))
    left = {"text": F.col("_kept"), "n_chars": F.length("_kept").cast("long")}
    return rows.select(*(left[c].alias(c) if c in left else c for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the tokenized documents with their place in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is stored before the next."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
