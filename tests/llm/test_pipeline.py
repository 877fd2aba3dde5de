"""Stages of the corpus pipeline; all texts are made up."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def words(seed, n=500):
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgh", k=6)) for _ in range(n)]


def near_copy(old, every=50):
    return [f"new{i}" if i % every == every // 2 else word for i, word in enumerate(old)]


def test_near_copy_with_spread_changes_is_dropped(spark, documents):
    one, other = words(1), words(2)
    docs = documents([" ".join(x) for x in (one, near_copy(one), other)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(row["doc_id"] for row in kept.collect()) == [0, 2]


def test_one_of_repeated_rows_is_left_with_its_text(spark, documents):
    twice, no_id, near, clean, shared = (" ".join(words(seed)) for seed in range(3, 8))
    copy = " ".join(near_copy(near.split(" ")))
    rows = [(5, twice), (5, twice), (None, no_id), (None, no_id), (None, no_id), (1, near), (7, copy), (7, clean), (None, shared), (9, shared)]
    ids = F.element_at(F.array(*(F.lit(i).cast("long") for i, _ in rows)), (F.col("doc_id") + 1).cast("int"))
    docs = documents([text for _, text in rows]).withColumn("doc_id", ids)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_passages):
        docs = stage(spark, docs, "")
        found = sorted(((row["doc_id"], row["text"]) for row in docs.collect()), key=str)
        assert found == sorted([(5, twice), (None, no_id), (1, near), (7, clean), (9, shared)], key=str)


def test_all_stages_on_made_up_tables(spark, tmp_dir):
    texts = [" ".join(words(seed, 60)) for seed in range(9)]
    texts += [texts[0], " ".join(near_copy(texts[1].split(" "), 60)), "", None]
    rows = [(i, text, "en", "made up", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(9)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    pieces = corpus_pipeline.run(spark, tmp_dir).collect()
    assert {row["doc_id"] for row in pieces} == set(range(9))
    assert all(row["offset"] + row["length"] <= 1024 for row in pieces)
