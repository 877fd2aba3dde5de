"""Words that give toxic texts away, learned from labelled documents.

A few insults hardly change how likely a whole text is, so they are looked for by
themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.texts import small_side, stored

#: A telling word stands in at least this part and this number of a language's toxic
#: texts, and in at most that part of the trusted texts of every language.
TOXIC_SHARE, LEAST_TEXTS, TRUSTED_SHARE = 0.1, 5, 0.001
#: Different telling words that make a text toxic; one alone may be chance.
WORDS_NEEDED = 2
#: Most labels that are broadcast to the texts.
MOST_BROADCAST = 2_000_000


def words(text: Column | str) -> Column:
    """Distinct words (runs of letters) of a text in lower case."""
    return F.array_distinct(F.split(F.lower(text), r"\P{L}+"))


def toxic_words(docs: DataFrame, labels: DataFrame) -> list[str]:
    """The telling words of all languages, in alphabetical order.

    Copies of a text count once; a null language is one of its own.  No text has more
    than its own words, so the words that stand in ``TOXIC_SHARE`` of a language's
    toxic texts are few, however many texts there are.  A language with less than
    ``LEAST_TEXTS`` toxic texts has none, and without trusted texts there are none.
    """
    is_toxic = F.when(F.col("toxic") == 1, True).when(F.col("quality") == 1, False)
    known = labels.select(F.col("doc_id").alias("labelled_id"), is_toxic.alias("is_toxic")).where("is_toxic IS NOT NULL").distinct()
    known = small_side(stored(known, "labelled-ids"), MOST_BROADCAST)
    texts = docs.where("text != ''").select("doc_id", "lang", "text", F.xxhash64("text").alias("text_id"))
    texts = texts.join(known, F.col("doc_id") == F.col("labelled_id")).select("lang", "text", "text_id", "is_toxic")

    def shares(rows: DataFrame, used: Column) -> DataFrame:
        """``word, count, share`` of each language and word."""
        sizes = rows.groupBy(F.col("lang").alias("of_lang")).agg(F.count_distinct("text_id").alias("n"))
        found = rows.select("lang", "text_id", F.explode(used).alias("word")).where("word != ''").distinct().groupBy("lang", "word").count()
        return found.join(sizes, F.col("lang").eqNullSafe(F.col("of_lang"))).select("word", "count", (F.col("count") / F.col("n")).alias("share"))

    found = shares(texts.where("is_toxic"), words("text")).where((F.col("count") >= LEAST_TEXTS) & (F.col("share") >= TOXIC_SHARE))
    frequent = [row["word"] for row in found.select("word").distinct().collect()]
    trusted = texts.where("NOT is_toxic")
    if not frequent or trusted.isEmpty():
        return []
    clean = shares(trusted, F.array_intersect(words("text"), F.array(*map(F.lit, frequent)))).where(F.col("share") > TRUSTED_SHARE)
    return sorted(set(frequent) - {row["word"] for row in clean.select("word").distinct().collect()})


def uses(text: Column | str, telling: list[str]) -> Column:
    """Whether a text has enough of the telling words; false for a null text."""
    if not telling:
        return F.lit(False)
    return F.coalesce(F.size(F.array_intersect(words(text), F.array(*map(F.lit, telling)))) >= WORDS_NEEDED, F.lit(False))
