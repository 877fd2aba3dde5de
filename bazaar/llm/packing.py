"""Packing of tokenized documents into training sequences by minimum bin slack."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.texts import encoder, read, read_ranks, texts, tokenizer_file
from bazaar.session import materialize

#: Tokens of a sequence, and the id that ends each document.
WINDOW, END_ID = 1024, 0
#: Buckets in which pieces of one length are numbered.
NUMBERING_BUCKETS = 256


@dataclass
class Fill:
    """``times`` sequences alike, each with ``per_window`` pieces of one length."""

    length: int
    first_rank: int
    times: int
    per_window: int
    first_sequence: int
    offset: int


def best_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths whose sum comes closest to ``capacity`` from below.

    Bit ``s`` of a number tells that the sum ``s`` can be reached.  Lengths are
    added from the longest down, each with its count in doubling groups; the best
    sum is then traced back through the steps.
    """
    steps, reach, mask = [], 1, (1 << capacity + 1) - 1
    for length in sorted(counts, reverse=True):
        left, group = min(counts[length], capacity // length), 1
        while left > 0:
            group = min(group, left)
            steps.append((length, group, reach))
            reach |= reach << length * group & mask
            left, group = left - group, group * 2
        if reach >> capacity & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, group, before in reversed(steps):
        if not before >> total & 1:
            total -= length * group
            chosen[length] = chosen.get(length, 0) + group
    return chosen


def plan_windows(histogram: dict[int, int], window: int = WINDOW) -> list[Fill]:
    """Fill windows from counts of piece lengths, the longest piece left first.

    One filling serves as many windows as its lengths last, so the work and the
    plan follow the number of different lengths (below ``window``), not of pieces.
    """
    counts, used, plan, sequence = dict(histogram), dict.fromkeys(histogram, 0), [], 0
    while counts:
        longest = max(counts)
        rest = counts | {longest: counts[longest] - 1}
        chosen = best_fill({k: n for k, n in rest.items() if n and k <= window - longest}, window - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(counts[k] // n for k, n in chosen.items()), 0
        for length, n in sorted(chosen.items(), reverse=True):
            plan.append(Fill(length, used[length], times, n, sequence, offset))
            used[length] += times * n
            offset += length * n
            counts[length] -= times * n
            if not counts[length]:
                del counts[length]
        sequence += times
    return plan


def cut_pieces(docs: DataFrame, ranks_file: str, window: int = WINDOW) -> DataFrame:
    """Full windows of each document, then the piece that is left.

    ``ids_crc32`` is of the piece's ids as little-endian unsigned 32-bit integers.
    """
    ranks = read_ranks(ranks_file)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(ranks).encode_ordinary
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encode(text), END_ID], dtype="<u4")
                rows += [(doc_id, at, min(window, len(ids) - at), zlib.crc32(ids[at:at + window]), len(ids)) for at in range(0, len(ids), window)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"]).astype({"doc_id": "Int64"})

    return texts(docs).mapInPandas(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``window`` tokens.

    Full pieces make a sequence each.  The others are numbered within their
    length, and the plan made from the counts of lengths (at most ``window``
    numbers) says which sequence takes which numbers.  Pieces keep all their
    columns; an empty table gives no rows.
    """
    pieces = materialize(pieces.withColumn("piece", F.monotonically_increasing_id()))
    part = pieces.where(F.col("length") < window).withColumn("bucket", F.pmod(F.xxhash64("piece"), F.lit(NUMBERING_BUCKETS)))
    sizes = materialize(part.groupBy("length", "bucket").agg(F.count("*").alias("n")))
    histogram = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_windows(histogram, window)
    sequences = max((fill.first_sequence + fill.times for fill in plan), default=0)

    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("piece")) - 1
    ranked = part.withColumn("within", within).join(before, ["length", "bucket"])
    ranked = ranked.select(*pieces.columns, (F.col("before") + F.col("within")).alias("rank"))

    by_length: dict[int, list[Fill]] = {}
    for fill in plan:
        by_length.setdefault(fill.length, []).append(fill)
    table = {length: np.array([(f.first_rank, f.per_window, f.first_sequence, f.offset) for f in fills]) for length, fills in by_length.items()}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = np.zeros(len(batch), "int64"), np.zeros(len(batch), "int64")
            for length, at in batch.groupby("length").indices.items():
                fills, rank = table[length], batch["rank"].to_numpy()[at]
                first, per_window, start, base = fills[np.searchsorted(fills[:, 0], rank, side="right") - 1].T
                sequence[at], offset[at] = start + (rank - first) // per_window, base + (rank - first) % per_window * length
            yield batch.drop(columns="rank").assign(sequence_id=sequence, offset=offset)

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes) + ", sequence_id long, offset long"
    full = pieces.where(F.col("length") == window).select("*", (F.lit(sequences) + F.col("piece")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return ranked.mapInPandas(place, schema).unionByName(full).drop("piece")


def pack_documents(docs: DataFrame, ranks_file: str, window: int = WINDOW) -> DataFrame:
    """Tokenize, cut and pack documents; an empty text is its end id alone."""
    return pack(cut_pieces(docs, ranks_file, window), window)


def packed_documents_job(spark: SparkSession, base: str) -> DataFrame:
    return pack_documents(read(spark, base, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
