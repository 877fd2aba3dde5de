"""Removal of byte passages that stand more than once in a corpus.

A window is a string of ``WINDOW`` bytes; every window that starts at two places is
taken out at both.  Sorting all suffixes of a large corpus is out of reach, so they
are put into buckets that are refined only where needed:

1. The least-hashed gram (``GRAM`` bytes) of a window is its anchor.  Equal windows
   have equal anchors, so a window whose anchor stands only once is unique.
   Neighbouring windows share anchors; a block is a run of windows with one anchor.
2. Bucket 0 holds the blocks of one gram.  If all are equal, each window in them is
   repeated.  Otherwise equal blocks are merged and what differs goes on.
3. Bucket ids of grams refine to ids of whole windows by doubling: the id of
   ``2 * n`` bytes comes from the ids of ``n`` bytes at a place and ``n`` further on.
   A task refines whole buckets; only windows of buckets that are too large for one
   task, and so are dealt to several, are counted by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.hashing import FACTOR, Substrings, mix
from bazaar.llm.texts import read, small_side, stored

WINDOW, GRAM = 200, 50
#: Windows of a text that are handled at a time.
CHUNK = 1 << 20
#: Rows of blocks that a task counts at a time; a larger bucket is dealt to several tasks.
HELD = 5000
#: Most places (a few numbers each) that are broadcast to the texts instead of
#: shuffling these.
MOST_BROADCAST = 8_000_000
#: What ``cut`` returns.
CUT = "kept binary, spans long"
#: Bits for the number of windows beside a run's first place.
RUN_BITS = 21
#: Stands for a null id in joins.
NO_ID = -2 ** 63


class Grams(Substrings):
    """Ids of grams, blocks and windows of a text."""

    def ids(self, sums: np.ndarray) -> np.ndarray:
        """Id of the gram at each place."""
        n = len(sums) - GRAM
        return mix(self.between(sums, slice(0, n), slice(GRAM, GRAM + n)))

    def blocks(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Gram id, block id, first window and number of windows of each block."""
        sums = self.sums(data)
        ids = self.ids(sums)
        wide, n = WINDOW - GRAM + 1, len(ids)
        # The place in the low bits makes the leftmost of equal grams the anchor.
        low = np.uint64((1 << 21) - 1)
        order = (ids & ~low) | np.arange(n, dtype="uint64")
        grid = np.concatenate((order, np.full(-n % wide, 2 ** 64 - 1, dtype="uint64"))).reshape(-1, wide)
        ahead = np.minimum.accumulate(grid, axis=1).ravel()[:n]
        behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()[:n]
        least = np.minimum(behind[:n - wide + 1], ahead[wide - 1:])
        first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        count = np.diff(np.append(first, len(least)))
        anchor = (least[first] & low).astype("int64")
        end = first + count - 1 + WINDOW
        block = mix(self.between(sums, first, end) + ((anchor - first) * 1024 + count).astype("uint64"))
        return ids[anchor], block, first, count

    def windows(self, data: bytes) -> np.ndarray:
        """Id of each window, doubled up from ids of grams."""
        ids, size = self.ids(self.sums(data)), GRAM
        while size < WINDOW:
            ids = mix(ids[:-size] * np.uint64(FACTOR) + ids[size:])
            size *= 2
        return ids


def byte_columns(doc_id: str, text: str) -> dict[str, Column]:
    """``doc_id``, ``mark`` (tells rows with one id apart) and the text's bytes."""
    filled = F.coalesce(F.col(text), F.lit(""))
    return {"doc_id": F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)), "mark": F.hash(filled), "data": F.encode(filled, "UTF-8")}


def as_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(*(c.alias(n) for n, c in byte_columns("doc_id", "text").items()))


def find_blocks(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams = Grams()
        for batch in batches:
            for doc_id, mark, data in zip(batch["doc_id"], batch["mark"], batch["data"]):
                for start in range(0, len(data) - WINDOW + 1, CHUNK):
                    gram, block, first, count = grams.blocks(data[start:start + CHUNK + WINDOW - 1])
                    found.append((np.full(len(gram), doc_id), np.full(len(gram), mark), gram, block, first + start, count))
                if len(found) >= 500:
                    yield rows()
        if found:
            yield rows()

    found: list[tuple] = []

    def rows() -> pd.DataFrame:
        doc_id, mark, gram, block, first, count = (np.concatenate(x) for x in zip(*found))
        found.clear()
        return pd.DataFrame({"gram": gram.view("int64"), "block": block.view("int64"), "doc_id": doc_id, "mark": mark, "first": first, "windows": count})

    return docs.where(F.octet_length("data") >= WINDOW).mapInPandas(find, "gram long, block long, doc_id long, mark int, first int, windows int")


def copy_blocks(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of wanted blocks."""
    places = wanted.select("doc_id", "mark", F.struct("gram", "first", "windows", "copies", "parts").alias("place"))
    places = stored(places.groupBy("doc_id", "mark").agg(F.collect_list("place").alias("places")), "block-places")
    rows = docs.join(small_side(places, MOST_BROADCAST // 4, "places"), ["doc_id", "mark"]).select("*", F.explode("places").alias("p"))
    return rows.select("doc_id", "mark", "p.gram", "p.first", "p.copies", "p.parts", F.expr(f"substring(data, p.first + 1, p.windows + {WINDOW - 1})").alias("data"))


def count_windows(rows: pd.DataFrame) -> pd.DataFrame:
    """Runs of repeated windows in blocks that stand once.

    Of grams in several parts other tasks may have windows too, so one row for each
    distinct window is added with its id; ``once`` tells that it waits for a match.
    """
    grams = Grams()
    ids = [grams.windows(data) for data in rows["data"]]
    size = np.array([len(x) for x in ids])
    row = np.repeat(np.arange(len(rows)), size)
    place = rows["first"].to_numpy()[row] + np.arange(len(row)) - np.repeat(size.cumsum() - size, size)
    ids, once = np.concatenate(ids), (rows["copies"].to_numpy() == 1)[row]
    _, one, same, times = np.unique(ids, return_index=True, return_inverse=True, return_counts=True)
    open_ = (rows["parts"].to_numpy() > 1)[row]
    settled = (times[same] > 1) & once
    start = np.flatnonzero(settled & ~(np.append(False, settled[:-1]) & np.append(False, row[1:] == row[:-1])))
    end = np.flatnonzero(settled & ~(np.append(settled[1:], False) & np.append(row[1:] == row[:-1], False)))
    at = np.concatenate((start, one[open_[one]]))
    waits, is_open = once & (times[same] == 1), np.arange(len(at)) >= len(start)
    return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[row[at]], "mark": rows["mark"].to_numpy()[row[at]], "first": place[at],
                         "windows": np.concatenate((end - start + 1, np.ones(len(at) - len(start), dtype="int64"))),
                         "id": pd.array(ids[at].view("int64"), "Int64").copy(), "once": waits[at], "open": is_open})


def refine(blocks: DataFrame) -> DataFrame:
    """Runs of repeated windows in blocks that stand once, from blocks of equal grams.

    All blocks of a gram come to one task, or those of each part if it has several.
    A task holds up to ``HELD`` rows, one gram's part and one batch.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= HELD:
                rows = pd.concat(held, ignore_index=True)
                last = (rows["gram"] == rows["gram"].iloc[-1]) & (rows["part"] == rows["part"].iloc[-1])
                held = [rows[last]]
                if not last.all():
                    yield count_windows(rows[~last].reset_index(drop=True))
        if sum(map(len, held)):
            yield count_windows(pd.concat(held, ignore_index=True))

    schema = "doc_id long, mark int, first int, windows int, id long, once boolean, open boolean"
    blocks = blocks.withColumn("part", F.pmod(F.xxhash64("data"), "parts"))
    found = stored(blocks.repartition("gram", "part").sortWithinPartitions("gram", "part").mapInPandas(count, schema), "windows")
    across = found.where("open")
    repeated = across.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id")
    settled = across.where("once").join(repeated, "id").select(found.columns)
    return found.where("NOT open").unionByName(settled).select("doc_id", "mark", "first", "windows")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, mark, first, windows``: runs of windows that start at two places or more."""
    found = find_blocks(docs)
    grams = found.groupBy("gram").agg(F.count("*").alias("n"), (F.min("block") != F.max("block")).alias("differ")).where("n > 1")
    shared = stored(found.join(grams.select("gram", "differ"), "gram"), "shared-blocks")
    columns = ["doc_id", "mark", "first", "windows"]
    differ = shared.where("differ")
    one = F.min(F.struct(*columns)).alias("one")
    kinds = stored(differ.groupBy("gram", "block").agg(F.count("*").cast("int").alias("copies"), one), "block-kinds")
    copied = differ.join(kinds.where("copies > 1").select("gram", "block"), ["gram", "block"]).select(columns)
    large = kinds.groupBy("gram").agg(F.ceil(F.count("*") / HELD).cast("int").alias("parts")).where("parts > 1")
    wanted = kinds.join(large, "gram", "left").select("gram", "copies", F.coalesce("parts", F.lit(1)).alias("parts"), "one.*")
    return shared.where("NOT differ").select(columns).unionByName(copied).unionByName(refine(copy_blocks(docs, wanted)))


def cut(data: pd.Series, runs: pd.Series) -> pd.DataFrame:
    """The bytes that no window of the runs covers, and the number of runs taken out."""
    kept, spans = [], []
    for text, found in zip(data, runs):
        if found is None or not len(found):
            kept.append(text)
            spans.append(0)
            continue
        edges = np.zeros(len(text) + 1, dtype="int32")
        first, windows = found >> RUN_BITS, found & ((1 << RUN_BITS) - 1)
        np.add.at(edges, first, 1)
        np.add.at(edges, first + windows + WINDOW - 1, -1)
        gone = edges.cumsum()[:-1] > 0
        kept.append(np.frombuffer(text, dtype="uint8")[~gone].tobytes())
        spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
    return pd.DataFrame({"kept": kept, "spans": spans})


def cut_whole(data: pd.Series, runs: pd.Series) -> pd.DataFrame:
    """The same without what is left of characters that were cut apart."""
    out = cut(data, runs)
    return out.assign(kept=[bytes(x).decode("utf-8", "ignore").encode() for x in out["kept"]])


def without_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """``doc`` (each row as it was), ``data``, ``kept`` and ``spans``.

    ``data`` has the text's bytes, ``kept`` those that no repeated window covers and
    ``spans`` the number of runs taken out.  Texts shorter than a window and null or
    empty ones stay as they are; all copies lose what is as long as a window.  With
    ``whole_characters`` what is left of characters that were cut apart goes too.
    """
    packed = F.shiftleft(F.col("first").cast("long"), RUN_BITS) + F.col("windows")
    runs = repeated_runs(as_bytes(docs)).groupBy("doc_id", "mark").agg(F.collect_list(packed).alias("runs"))
    runs = small_side(stored(runs, "runs"), MOST_BROADCAST, "runs")
    rows = docs.select(F.struct("*").alias("doc")).select("doc", *(c.alias(n) for n, c in byte_columns("doc.doc_id", "doc.text").items()))
    return rows.join(runs, ["doc_id", "mark"], "left").select("doc", "data", F.pandas_udf(cut_whole if whole_characters else cut, CUT)("data", "runs").alias("cut")).select("doc", "data", "cut.*")


def repeated_passages_job(spark: SparkSession, base: str) -> DataFrame:
    rows = without_repeats(read(spark, base, "documents"))
    size = F.octet_length("data").cast("long")
    return rows.select("doc.doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"), F.col("spans").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
