"""Documents rearranged so that a model learns to fill in their middle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.texts import read, texts

#: A unit is a line with its line feed; the last one may lack it.
LINE = r"[^\n]*+\n|[^\n]++"
#: The same units for counted groups.  Nothing is left to try again, so that the
#: matcher needs no stack for texts of very many lines.
UNIT = r"(?>[^\n]*+\n?+)"
#: Parts in the order of each form; the groups of a match are 1 prefix, 2 middle, 3 suffix.
PSM, SPM = "<P>$1<S>$3<M>$2", "<S>$3<P>$1<M>$2"
MARK = "<[PSM]>"
#: Percent of the texts to rearrange, and of these the percent with the suffix first.
REARRANGED, SUFFIX_FIRST = 100, 50
SEED = 7


def draws(key: Column, seed: int) -> list[Column]:
    """Four whole numbers below 2**32 that depend on the seed and the key alone."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digits, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST, seed: int = SEED) -> DataFrame:
    """``doc_id, text, n, form, output, prefix, middle, suffix, restored`` of each document.

    A text of ``n`` lines is cut before two lines drawn by ``doc_id``.  ``form`` is
    ``psm`` or ``spm`` by the order of the parts in ``output``; ``restored`` is put
    together from ``output`` and ``form`` alone.  Empty and null texts, texts that
    hold a mark and those not drawn are ``plain``: they stay as they are and have no
    parts.  Rows with one id are cut by the same draw, a null id has a draw too.
    """
    h = draws(F.col("doc_id"), seed)
    docs = texts(docs).withColumn("n", F.regexp_count("text", F.lit(LINE)).cast("long"))
    cuts = [F.pmod(x, F.col("n") + 1) for x in h[:2]]
    plain = (F.col("text") == "") | F.col("text").rlike(MARK) | (h[2] % 100 >= rearranged)
    form = F.when(plain, "plain").when(h[3] % 100 < suffix_first, "spm").otherwise("psm")
    docs = docs.select("*", form.alias("form"), F.least(*cuts).alias("a"), F.greatest(*cuts).alias("b"))

    def units(count: Column) -> Column:
        return F.concat(F.lit(f"({UNIT}{{"), count.cast("string"), F.lit("}+)"))

    pattern = F.concat(F.lit(r"(?s)\A"), units(F.col("a")), units(F.col("b") - F.col("a")), F.lit("(.*+)"))
    moved = F.regexp_replace("text", pattern, F.when(F.col("form") == "spm", SPM).otherwise(PSM))
    docs = docs.select("doc_id", "text", "n", "form", F.when(F.col("form") == "plain", F.col("text")).otherwise(moved).alias("output"))

    first, second, middle = (F.col("parts")[i] for i in (1, 2, 3))
    spm = F.col("form") == "spm"
    docs = docs.withColumn("parts", F.when(F.col("form") != "plain", F.split("output", MARK, -1)))
    docs = docs.select("doc_id", "text", "n", "form", "output", F.when(spm, second).otherwise(first).alias("prefix"),
                       middle.alias("middle"), F.when(spm, first).otherwise(second).alias("suffix"))
    return docs.withColumn("restored", F.coalesce(F.concat("prefix", "middle", "suffix"), F.col("output")))


def fill_in_middle_job(spark: SparkSession, base: str) -> DataFrame:
    """Lengths of the parts and hashes of the output and of the restored text."""
    docs = fill_in_middle(read(spark, base, "documents"))
    return docs.select("doc_id", "n", "form", F.length("prefix").cast("long").alias("prefix_chars"), F.length("middle").cast("long").alias("middle_chars"),
                       F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
