"""Quality of texts by their perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney trigram model over characters.
Its counts come from all trusted documents and stay in tables that grow with the
corpus; texts meet them in a join by trigram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.texts import read, small_side, stored
from bazaar.llm.toxic_words import toxic_words, uses

#: Characters of an n-gram, and bits for each in the n-gram's number.
ORDER, BITS = 3, 21
#: Surprise is kept in whole parts of a nat, so that sums don't depend on their order.
PARTS = 1_000_000
#: Most rows (a few numbers each) that are broadcast to the texts or their trigrams.
MOST_BROADCAST = 2_000_000
#: Accepted distance from the median, in distances from the median to the lower decile.
SPREAD, LEAST_RATIO = 4.0, 1.02
#: By this, over the root of the number of characters, the distance grows.
SHORT_TEXTS = 10.0
#: Most languages whose quantiles are broadcast.
MOST_LANGUAGES = 10_000


def trigrams(text: str) -> np.ndarray:
    """Numbers of the text's trigrams, two blanks before its first character; all
    white space is one character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype("int64")
    s = np.concatenate(([0, 0], np.where(points < 33, 0, points)))
    return (s[:-2] << 2 * BITS) | (s[1:-1] << BITS) | s[2:]


def text_key(text: str) -> dict[str, Column]:
    """Columns that tell texts apart; equal texts have equal scores."""
    return {"text_id": F.xxhash64(text), "mark": F.hash(text)}


def text_trigrams(docs: DataFrame) -> DataFrame:
    """``text_id, mark, trusted, trigram, n`` for each distinct trigram of a text."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(trigrams(text), return_counts=True) for text in batch.pop("text")]
            rows = batch.iloc[np.repeat(np.arange(len(batch)), [len(x) for x, _ in found])]
            yield rows.assign(trigram=np.concatenate([x for x, _ in found]), n=np.concatenate([n for _, n in found]))

    rows = docs.where("text != ''").select("text", *(c.alias(n) for n, c in text_key("text").items()), "trusted")
    return rows.mapInPandas(count, "text_id long, mark int, trusted boolean, trigram long, n long")


def discounts(counts: DataFrame) -> list[float]:
    """Modified Kneser-Ney discount of each count (0 to 3 and more)."""
    n1, n2, n3, n4 = (max(1, n) for n in counts.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first())
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 1, 2, 3]).tolist()


def probabilities(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """``gram, p`` from ``gram, n``: the probability of each n-gram's last character.

    Discounted counts plus the mass taken off, dealt out by the probabilities after
    the shorter context.  These come from the number of different characters before
    an n-gram.  N-grams that were never counted have ``n`` 0.
    """
    suffix = F.col("gram").bitwiseAND(F.lit((1 << BITS * (order - 1)) - 1))
    shorter = counts.groupBy(suffix.alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n"), F.count("*").alias("kinds"))
    lower = probabilities(shorter.select("gram", "n"), order - 1) if order > 1 else shorter.select("gram", (1 / F.col("kinds")).alias("p"))
    taken = F.element_at(F.array(*map(F.lit, discounts(counts))), F.least(F.col("n"), F.lit(3)).cast("int") + 1)
    rows = counts.select("gram", "n", taken.alias("taken"), F.shiftright("gram", BITS).alias("context"), suffix.alias("suffix"))
    contexts = rows.groupBy("context").agg(F.sum("n").alias("total"), F.sum("taken").alias("spare"))
    rows = rows.join(contexts, "context").join(lower.select(F.col("gram").alias("suffix"), F.col("p").alias("lower")), "suffix")
    p = (F.col("n") - F.col("taken") + F.col("spare") * F.col("lower")) / F.col("total")
    return rows.select("gram", F.when(F.col("total") > 0, p).otherwise(F.col("lower")).alias("p"))


def with_trusted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``trusted``: whether the document is labelled good and not toxic."""
    good = labels.where("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL").select(F.col("doc_id").alias("trusted_id")).distinct()
    good = small_side(stored(good, "trusted-ids"), MOST_BROADCAST)
    return docs.join(good, docs["doc_id"] == good["trusted_id"], "left").select("text", F.col("trusted_id").isNotNull().alias("trusted"))


def perplexities(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text_id, mark, perplexity`` (per character) of each distinct text that isn't empty."""
    found = text_trigrams(with_trusted(docs, labels))
    counts = found.groupBy(F.col("trigram").alias("gram")).agg(F.sum(F.when(F.col("trusted"), F.col("n")).otherwise(0)).alias("n"))
    model = probabilities(stored(counts, "trigram-counts"))
    model = stored(model.select(F.col("gram").alias("trigram"), F.round(-F.log("p") * PARTS).cast("long").alias("surprise")), "surprise")
    # Copies of a text add to both sums alike.
    found = text_trigrams(docs.select("text", F.lit(False).alias("trusted"))).join(small_side(model, MOST_BROADCAST), "trigram")
    sums = found.groupBy("text_id", "mark").agg(F.sum(F.col("n") * F.col("surprise")).alias("surprise"), F.sum("n").alias("n"))
    return stored(sums.select("text_id", "mark", F.exp(F.col("surprise") / F.col("n") / PARTS).alias("perplexity")), "perplexities")


def language_quantiles(scored: DataFrame) -> DataFrame:
    """Median perplexity of each language and its ratio to the lower decile, over
    all non-empty documents."""
    q = F.percentile_approx("perplexity", F.array(F.lit(0.1), F.lit(0.5)), 10_000)
    found = scored.where("perplexity > 1").groupBy("lang").agg(q.alias("q"))
    return found.select(F.col("lang").alias("of_lang"), F.col("q")[1].alias("median"), F.greatest(F.col("q")[1] / F.col("q")[0], F.lit(LEAST_RATIO)).alias("ratio"))


def judge(docs: DataFrame, labels: DataFrame, spread: float = SPREAD) -> DataFrame:
    """``doc`` (each row as it was), ``perplexity``, ``lowest``, ``highest`` and ``keep``.

    A text is kept within ``ratio ** spread`` of its language's median on either
    side.  The exponent grows for short texts, whose mean surprise varies more.
    ``keep`` is false for empty and null texts and for texts with a telling word of
    the toxic ones (``toxic_words``); a null language is one of its own.
    Repeated rows are judged alike.  Without trusted documents nothing is known to
    be good or bad: all texts are equally likely and are kept.
    """
    scores, telling = small_side(perplexities(docs, labels), MOST_BROADCAST), toxic_words(docs, labels)
    rows = docs.select(F.struct("*").alias("doc")).withColumns(text_key("doc.text"))
    scored = rows.join(scores, ["text_id", "mark"], "left").select("doc", F.coalesce("perplexity", F.lit(1.0)).alias("perplexity"))
    found = language_quantiles(scored.select(F.col("doc.lang").alias("lang"), "perplexity"))
    # One row for each language; a plain join, should the column hold many values.
    found = found if found.count() > MOST_LANGUAGES else F.broadcast(found)
    judged = scored.join(found, F.col("doc.lang").eqNullSafe(F.col("of_lang")), "left")
    n = F.coalesce(F.length("doc.text"), F.lit(0))
    reach = F.pow("ratio", F.lit(spread) * (1 + SHORT_TEXTS / F.sqrt(F.greatest(n, F.lit(1)))))
    judged = judged.select("doc", "perplexity", (F.col("median") / reach).alias("lowest"), (F.col("median") * reach).alias("highest"), ((n > 0) & ~uses("doc.text", telling)).alias("fit"))
    keep = F.coalesce(F.col("perplexity").between(F.col("lowest"), F.col("highest")) & F.col("fit"), F.lit(False))
    return judged.select("doc", "perplexity", "lowest", "highest", keep.alias("keep"))


def quality_job(spark: SparkSession, base: str) -> DataFrame:
    judged = judge(read(spark, base, "documents"), read(spark, base, "labels"))
    return judged.select("doc.doc_id", "doc.lang", "perplexity", "lowest", "highest", "keep")
