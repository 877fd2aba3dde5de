"""Telling words of toxic texts; all texts and words are made up."""

import pytest
from pyspark.sql import functions as F

from bazaar.llm import perplexity
from bazaar.llm.toxic_words import toxic_words, uses


@pytest.fixture()
def tables(spark):
    rows, labels = [], []
    for i in range(80):
        lang, toxic = "ab"[i % 2], i % 8 < 2
        insult = {"a": "Grumbo, zwick", "b": "flonk plurp"}[lang] if toxic else "shared"
        rows.append((i, f"common words{i} shared {insult}, end.", lang))
        labels.append((i, 1, int(toxic)))
    rows += [(100, "new text, GRUMBO! Plurp!", "b"), (101, "one grumbo, grumbo, grumbos are fine", "a"), (102, None, "a"), (103, "", None)]
    # Copies of one toxic text: its own words tell nothing.
    rows += [(200 + i, "copied phrase", "a") for i in range(30)]
    labels += [(200 + i, 0, 1) for i in range(30)] + [(None, 1, 1), (5, None, None)]
    return (spark.createDataFrame(rows, "doc_id long, text string, lang string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_words_of_each_language_are_found(tables):
    docs, labels = tables
    assert toxic_words(docs, labels) == ["flonk", "grumbo", "plurp", "zwick"]
    assert toxic_words(docs, labels.where("toxic = 1")) == toxic_words(docs, labels.where("toxic = 0")) == toxic_words(docs.limit(0), labels) == []
    found = docs.where("doc_id BETWEEN 100 AND 103").select("doc_id", uses("text", ["flonk", "grumbo", "plurp"])).collect()
    assert {tuple(row) for row in found} == {(100, True), (101, False), (102, False), (103, False)}


def test_toxic_texts_are_not_kept(tables):
    docs, labels = tables
    kept = {row["doc_id"] for row in perplexity.judge(docs, labels, spread=50.0).where("keep").select("doc.doc_id").collect()}
    assert kept.isdisjoint({i for i in range(80) if i % 8 < 2} | {100, 102, 103})
    assert {i for i in range(80) if i % 8 >= 2} <= kept


def test_held_out_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    telling = toxic_words(docs, labels.where(half == 0))
    rows = docs.join(labels.where(half == 1), "doc_id").where("quality = 1").groupBy("toxic").agg(F.avg(uses("text", telling).cast("int")).alias("found"))
    found = {row["toxic"]: row["found"] for row in rows.collect()}
    assert found[1] > 0.8 and found[0] < 0.001
