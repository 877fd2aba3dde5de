"""Vector search against brute force; page text and quality on made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm import html_text, maxscore, perplexity


def test_nearest_vectors(spark):
    numbers = np.random.default_rng(3).normal(size=(400, 16))
    numbers[300:] = numbers[7]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(numbers)] + [(900, None), (901, [1.0, None]), (950, [float("nan")] * 16), (1000, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", maxscore.quantized(F.col("embedding")).alias("vector"))
    found = maxscore.top_k(vectors, vectors.where("vec_id % 50 = 0")).collect()
    whole = np.floor(256 * numbers.astype("float32").astype("float64")).astype("int64")
    expected = set()
    for i in range(0, 400, 50):
        scores = whole @ whole[i]
        best = [j for j in np.lexsort((np.arange(400), -scores)) if j != i][:5]
        expected |= {(i, rank, int(j), int(scores[j])) for rank, j in enumerate(best, 1)}
    assert {tuple(row) for row in found} == expected


def test_page_text(spark):
    page = ("<nav><a href=/>Menu</a></nav><article><h1>Title &amp; more</h1><p>First  part\n of it.<p>Second<br>part.</article>"
            "<div class=comments><p>A reader wrote a long comment on this page today.</p></div><footer>Imprint</footer>")
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    found = {row["page_id"]: (row["text"], row["n_chars"]) for row in html_text.extract_text(rows).collect()}
    text = "Title & more\nFirst part of it.\nSecond part."
    assert found == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


def test_attributes_with_quotes():
    page = "<article><p title=Bob's>Hello from the <b title='a > b'>coast</b>.</p><p data-x=\"1\" title = \"<i>\">We'll stay.</p></article>"
    blocks = html_text.Reader().read(page)
    assert [b.text for b in blocks] == ["Hello from the coast.", "We'll stay."]


def test_quality_on_labelled_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    rows = perplexity.judge(docs, labels).select("doc.doc_id", "keep").join(labels, "doc_id").where("toxic = 0").groupBy("quality").agg(F.avg(F.col("keep").cast("int")).alias("kept")).collect()
    kept = {row["quality"]: row["kept"] for row in rows}
    assert kept[1] > 0.97 and kept[0] < 0.25


@pytest.mark.parametrize("most", [2_000_000, 0])
def test_quality_counts_every_trusted_document(spark, monkeypatch, most):
    monkeypatch.setattr(perplexity, "MOST_BROADCAST", most)
    # Made-up texts: each has a character of its own, so all are equally likely if all are counted.
    docs = spark.range(20_900).select(F.col("id").alias("doc_id"), F.lit("zh").alias("lang"), F.concat(*[F.decode(F.unhex(F.hex(F.col("id") + 0x4E00)), "UTF-16BE")] * 3).alias("text"))
    found = perplexity.judge(docs, docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")))
    assert found.agg(F.count("*"), F.count_distinct("perplexity"), F.min("perplexity") > 1).first() == (20_900, 1, True)


def test_quality_of_odd_rows(spark):
    # Made-up texts; the columns are named like those that scoring needs itself.
    rows = [(1, "good words " * 9, "en", 7, 8), (1, "good words " * 9, "en", 7, 8), (None, "good words " * 8, None, 7, 8), (3, "", "en", 7, 8), (4, None, None, 7, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, mark int, perplexity int")
    labels = spark.createDataFrame([(1, 1, None), (None, 1, 0)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        found = perplexity.judge(docs, known).collect()
        assert sorted((tuple(row["doc"]) for row in found), key=str) == sorted(rows, key=str)
        assert all(row["keep"] == bool(row["doc"]["text"]) for row in found)
    assert perplexity.judge(docs.limit(0), labels).count() == 0


def test_probabilities_add_up_to_one(spark):
    pick = np.random.default_rng(5)
    grams = [(a << 2 * perplexity.BITS | b << perplexity.BITS | c, int(pick.integers(0, 6))) for a in range(4) for b in range(4) for c in range(4)]
    found = perplexity.probabilities(spark.createDataFrame(grams, "gram long, n long"))
    sums = [row["p"] for row in found.groupBy(F.shiftright("gram", perplexity.BITS)).agg(F.sum("p").alias("p")).collect()]
    assert len(sums) == 16 and np.allclose(sums, 1)
