"""Documents linked by fingerprints that differ in a few bits.

The links are exact.  Fingerprints within ``RADIUS`` bits agree on two of six parts
of their bits at least, so only those of a shard, which agree on two given parts,
are compared.  In a shard a vantage-point tree splits them by their Hamming distance
to one of them, and the triangle inequality shows which branches a fingerprint can
have partners in.  A shard too large for one task is split in the same way: into
rings around a vantage point, of which only those less than ``RADIUS`` apart meet.

(One tree over all fingerprints would prune little: distances between unrelated ones
gather around half the bits, so most lie near every border.)
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.components import components
from bazaar.llm.texts import read, small_side, stored, texts

#: Words of a shingle, seed of its hash and most differing bits of a link.
WORDS, HASH_SEED, RADIUS = 4, 42, 4
#: First bits of the parts; with two more parts than ``RADIUS``, two always agree.
PARTS = [0, 11, 22, 33, 43, 54, 64]
#: Fingerprints that a leaf of a tree and a task hold at most.
LEAF, MOST_SHARD = 256, 50_000
#: Shingles and comparisons made at a time.
CHUNK = 1 << 14
#: Most fingerprints whose component is broadcast to the documents.
MOST_BROADCAST = 2_000_000

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str) -> int:
    """Bits set in over half the hashes of the text's word shingles, repeats counted;
    a text of fewer words is one shingle, one without words has no bits."""
    data = b" ".join(text.encode("utf-8", "surrogatepass").translate(LOWER).split())
    if not data:
        return 0
    ends = np.append(np.flatnonzero(np.frombuffer(data, dtype="uint8") == 32), len(data))
    starts, size = np.append(0, ends[:-1] + 1), min(WORDS, len(ends))
    starts, ends, counts = starts[:len(ends) - size + 1], ends[size - 1:], np.zeros(64, dtype="int64")
    for at in range(0, len(ends), CHUNK):
        places = zip(starts[at:at + CHUNK].tolist(), ends[at:at + CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(data[a:b], HASH_SEED) for a, b in places], dtype=">u8")
        counts += np.unpackbits(hashes.view("uint8").reshape(-1, 8), axis=1).sum(axis=0, dtype="int64")
    return int(np.packbits(2 * counts > len(ends)).view(">i8")[0])


def spanning(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of links that connect all that ``near`` connects."""
    rows, columns, found = near.any(axis=1), near.any(axis=0), []
    for start in np.flatnonzero(columns):
        if columns[start]:
            columns[start], front = False, np.array([start])
            while len(front):
                new = np.flatnonzero(near[:, front].any(axis=1) & rows)
                rows[new] = False
                found.append((new, front[near[np.ix_(new, front)].argmax(axis=1)]))
                front = np.flatnonzero(near[new].any(axis=0) & columns)
                columns[front] = False
                found.append((new[near[np.ix_(new, front)].argmax(axis=0)], front) if len(front) else (front, front))
    return tuple(np.concatenate([part[i] for part in found]) if found else np.zeros(0, dtype="int64") for i in (0, 1))


def tree_links(queries: np.ndarray, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect each query with the points within ``RADIUS`` bits of it.

    Both are distinct 64-bit numbers.  A branch gets only the queries that can have
    partners in it by their distance to the vantage point.
    """
    if len(points) <= LEAF:
        for at in range(0, len(queries), CHUNK):
            some = queries[at:at + CHUNK]
            apart = np.bitwise_count(some[:, None] ^ points)
            row, column = spanning((apart <= RADIUS) & (apart > 0))
            yield some[row], points[column]
        return
    apart = np.bitwise_count(points ^ points[0]).astype("int64")
    border = min(int(np.median(apart)), int(apart.max()) - 1)
    of_query = np.bitwise_count(queries ^ points[0]).astype("int64")
    yield from tree_links(queries[of_query <= border + RADIUS], points[apart <= border])
    yield from tree_links(queries[of_query > border - RADIUS], points[apart > border])


def links(queries: np.ndarray, points: np.ndarray) -> pd.DataFrame:
    found = list(tree_links(queries.view("uint64"), points.view("uint64")))
    a, b = (np.concatenate([part[i] for part in found]) if found else np.zeros(0, dtype="uint64") for i in (0, 1))
    return pd.DataFrame({"a": a.view("int64"), "b": b.view("int64")})


def shard_links(shards: DataFrame) -> DataFrame:
    """Links ``a, b`` within each row's ``prints``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("prints")
            flat, ends = column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())
            found = [links(own, own) for own in np.split(flat, ends[:-1])]
            yield pa.RecordBatch.from_pandas(pd.concat(found, ignore_index=True), preserve_index=False)

    return shards.mapInArrow(search, "a long, b long")


def ring_links(rows: DataFrame, large: DataFrame) -> DataFrame:
    """Links ``a, b`` within the ``large`` shards (``shard, vantage``).

    A shard's fingerprints form rings by their distance to its vantage point, and
    full rings are dealt into blocks.  Two blocks meet in a task of their own if
    their rings are no more than ``RADIUS`` apart.
    """
    ring = F.bit_count(F.col("print").bitwiseXOR(F.col("vantage")))
    rows = stored(rows.join(large, "shard").select("shard", "print", ring.alias("ring")), "large-shards")
    blocks = rows.groupBy("shard", "ring").agg(F.ceil(F.count("*") * 2 / MOST_SHARD).cast("int").alias("blocks"))
    around = F.explode(F.sequence(F.col("ring") - RADIUS, F.col("ring") + RADIUS)).alias("ring")
    meets = blocks.select("shard", F.col("ring").alias("other"), "blocks", around)
    meets = meets.groupBy("shard", "ring").agg(F.collect_list(F.struct("other", "blocks")).alias("meets"))
    rows = rows.join(blocks, ["shard", "ring"]).join(meets, ["shard", "ring"])
    others = F.flatten(F.transform("meets", lambda m: F.transform(F.sequence(F.lit(0), m["blocks"] - 1), lambda i: F.struct(m["other"].alias("ring"), i.alias("block")))))
    own = F.struct("ring", F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int").alias("block"))
    rows = rows.select("shard", "print", own.alias("own"), F.explode(others).alias("other"))
    rows = rows.select("shard", "print", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), (F.col("own") <= F.col("other")).alias("query"),
                       (F.col("own") >= F.col("other")).alias("point"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        prints = group["print"].to_numpy()
        return links(prints[group["query"].to_numpy()], prints[group["point"].to_numpy()])

    return rows.groupBy("shard", "low", "high").applyInPandas(search, "a long, b long")


def similar_prints(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct ``print`` within ``RADIUS`` bits."""
    shards = []
    for pair in combinations(range(len(PARTS) - 1), 2):
        bits = sum((1 << PARTS[i + 1]) - (1 << PARTS[i]) for i in pair)
        mask = F.lit(bits - (1 << 64) if bits >> 63 else bits)
        shards.append(F.xxhash64(F.lit(pair[0]), F.lit(pair[1]), F.col("print").bitwiseAND(mask)))
    rows = prints.select("print", F.explode(F.array(*shards)).alias("shard"))
    large = rows.groupBy("shard").agg(F.count("*").alias("n"), F.min("print").alias("vantage")).where(F.col("n") > MOST_SHARD)
    large = stored(large.select("shard", "vantage"), "large-shard-ids")
    if large.isEmpty():
        return shard_links(rows.groupBy("shard").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1))
    small = rows.join(large, "shard", "left_anti").groupBy("shard").agg(F.collect_list("print").alias("prints"))
    return shard_links(small.where(F.size("prints") > 1)).unionByName(ring_links(rows, large))


def near_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, print, component_id`` of each document.

    Words are runs without ASCII white space, A-Z in lower case.  ``print`` is the
    fingerprint as a signed number.  The component is the smallest id of all rows that
    links lead to.  Null and empty texts have fingerprint 0 and link like others.
    Repeated rows stay; rows with a null id take part in links, and a component of
    such rows alone is null.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array((fingerprint(text.as_py()) for text in batch.column("text")), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), prints], names=["doc_id", "print"])

    rows = stored(texts(docs).mapInArrow(describe, "doc_id long, print long"), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = components(similar_prints(prints.select("print")))
    named = prints.join(roots, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(named.select("print", "root").join(smallest, "root").select("print", "component_id"), "fingerprint-components")
    return rows.join(small_side(named, MOST_BROADCAST), "print").select("doc_id", "print", "component_id")


def near_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """The fingerprint as 16 hexadecimal digits and the component of each document."""
    rows = near_documents(read(spark, base, "documents"))
    return rows.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
