"""Fingerprints of texts as sums of hashes of their paragraphs.

A fingerprint is an array of numbers.  Each paragraph has one such array of
hashes, and a text has the sum over its paragraphs modulo powers of two, so the
order of paragraphs doesn't matter and one can be added or taken away without
reading the rest (``combine``).  Long paragraphs are cut at the ends of
sentences.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.texts import read, texts

#: Wide sums decide equality; each has this many bits.
WIDE, WIDE_BITS = 4, 62
#: Each lane word counts two bits of a paragraph's hash in lanes of 31 bits, which no text can fill.
LANE_WORDS, LANE_BITS, LANES = 30, 31, 2
#: Buckets of ids that agree but for their last bits find the next document; their heads are broadcast.
LEAST_BITS, MOST_BITS, BITS_STEP, MOST_BUCKETS = 12, 60, 3, 1_000_000

_WIDE_MASK = (1 << WIDE_BITS) - 1
_LANE_MASK = sum(1 << LANE_BITS * i for i in range(LANES))
_FULL_LANES = (1 << LANE_BITS * LANES) - 1


def paragraphs(text: Column) -> Column:
    """The non-empty lines of a text, cut at the ends of sentences.

    Full stops of scripts that write no space after them end a sentence too.
    """
    return F.filter(F.split(text, r"(?<=[.!?])\s+|(?<=[。！？।؟])|\n+"), lambda p: p != "")


def add_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of column ``text``: an array of the number of paragraphs,
    ``WIDE`` wide sums and ``LANE_WORDS`` lane words.

    Paragraphs and their hashes are columns of their own on the way, so each text
    is split and hashed once.
    """
    def total(values: Column, part: Callable[[Column], Column], mask: int) -> Column:
        """Sum modulo the mask's power of two; the mask keeps it from overflowing."""
        return F.aggregate(values, F.lit(0).cast("long"), lambda sum_, x: (sum_ + part(x)).bitwiseAND(F.lit(mask)))

    kept = df.columns
    df = df.withColumn("_parts", paragraphs(F.col(text)))
    df = df.withColumn("_hashes", F.transform("_parts", lambda p: F.xxhash64(F.lit(WIDE), p)))
    wide = [total(F.col("_parts"), lambda p: F.xxhash64(F.lit(i), p).bitwiseAND(F.lit(_WIDE_MASK)), _WIDE_MASK) for i in range(WIDE)]
    lanes = [total(F.col("_hashes"), lambda h: F.shiftright(h, s).bitwiseAND(F.lit(_LANE_MASK)), _FULL_LANES) for s in range(LANE_WORDS)]
    return df.select(*kept, F.array(F.size("_parts").cast("long"), *wide, *lanes).alias(name))


def combine(left: Column, right: Column, sign: int = 1) -> Column:
    """Fingerprint after paragraphs are added to a text (or taken away, ``sign`` -1)."""
    def modulus(i: int) -> int:
        return (1 << 62) if i == 0 else (1 << WIDE_BITS) if i <= WIDE else (1 << LANE_BITS * LANES)

    return F.array(*(F.pmod(left[i] + sign * right[i], F.lit(modulus(i))) for i in range(1 + WIDE + LANE_WORDS)))


def as_text(print_: Column) -> Column:
    """A fingerprint as hexadecimal digits, 16 for each number."""
    return F.array_join(F.transform(print_, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of common paragraphs, 0 to 1; equal fingerprints give 1.

    Counting each hash bit as +1 or -1, the squared difference of two texts'
    sums is on average the number of paragraphs that only one of them has.
    """
    lane = F.lit((1 << LANE_BITS) - 1)

    def squares(a: Column, b: Column) -> Column:
        off = [2 * (F.shiftright(a, at).bitwiseAND(lane) - F.shiftright(b, at).bitwiseAND(lane)) - (left[0] - right[0])
               for at in range(0, LANES * LANE_BITS, LANE_BITS)]
        return reduce(lambda x, y: x + y, (F.pow(x, F.lit(2)) for x in off))

    words = [F.slice(p, 2 + WIDE, LANE_WORDS) for p in (left, right)]
    apart = F.aggregate(F.zip_with(*words, squares), F.lit(0.0), lambda sum_, x: sum_ + x) / (LANE_WORDS * LANES)
    both = (left[0] + right[0]).cast("double")
    return F.when(left == right, F.lit(1.0)).when(both == 0, F.lit(1.0)).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), (both - apart) / (both + apart))))


def bucket_bits(docs: DataFrame) -> int:
    """Number of last bits by which ids of one bucket may differ: the fewest that leave
    no more than about ``MOST_BUCKETS`` buckets with documents in them.

    Ranges of ids that no document has don't count, so a few outlying ids don't
    widen the buckets of the others.
    """
    choices = range(LEAST_BITS, MOST_BITS + 1, BITS_STEP)
    used = docs.agg(*(F.approx_count_distinct(F.shiftright("doc_id", bits)) for bits in choices)).first()
    return next((bits for bits, n in zip(choices, used) if n <= MOST_BUCKETS), MOST_BITS)


def in_buckets(docs: DataFrame) -> DataFrame:
    """Documents by ``bucket`` of neighbouring ids, each closed by a copy (``copy`` 1)
    of the row that follows it in descending order of ``doc_id``; the lowest bucket
    is followed by the first row of the highest.

    About ``MOST_BUCKETS`` small rows at most are broadcast to find those copies.
    """
    bucket = F.shiftright("doc_id", bucket_bits(docs))
    heads = docs.groupBy(bucket.alias("bucket")).agg(F.max("doc_id").alias("head"))
    ascending = Window.orderBy("bucket")
    last = F.min("bucket").over(Window.partitionBy())
    heads = heads.select("head", F.coalesce(F.lead("bucket").over(ascending), last).alias("closes"))
    copies = docs.join(F.broadcast(heads), F.col("doc_id") == F.col("head"))
    copies = copies.select(*docs.columns, F.col("closes").alias("bucket"), F.lit(1).alias("copy"))
    return docs.select("*", bucket.alias("bucket"), F.lit(0).alias("copy")).unionByName(copies)


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of a revision of it.

    In the revision the last third of the characters gives way to the beginning
    of the next document (descending ``doc_id``).  ``near_edited`` and
    ``near_next`` compare a document with its revision and with the next one.
    Rows without ``doc_id`` have no place in the order and are left out; a single
    document is followed by itself.
    """
    rows = add_fingerprint(in_buckets(texts(docs).where("doc_id IS NOT NULL")), "text", "print")
    order = Window.partitionBy("bucket").orderBy("copy", F.desc("doc_id"), "text")
    rows = rows.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in ("text", "print"))).where("copy = 0")
    n = F.length("text")
    cut = F.floor(n / 3).cast("int")
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), "print", "next_print",
                       F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut)).alias("edited"))
    rows = add_fingerprint(rows, "edited", "edited_print")
    return rows.select("doc_id", "n_chars", F.sha2(F.col("edited"), 256).alias("edited_sha256"),
                       as_text(F.col("print")).alias("fingerprint"), as_text(F.col("edited_print")).alias("edited_fingerprint"),
                       likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
                       likeness(F.col("print"), F.col("next_print")).alias("near_next"))


def document_fingerprints_job(spark: SparkSession, base: str) -> DataFrame:
    return edited_fingerprints(read(spark, base, "documents"))
