"""Documents linked by the Jaccard similarity of their word shingles.

The join is exact and depends on the sizes of the sets.  Small sets meet through
subsets: a pair this alike has the larger common part as a subset that lacks at
most one shingle of either.  Large sets meet through lists of groups: shingles are
dealt into so many groups by their hash that a pair's differences can't touch all
of them, so one group is equal in both.  The boundary is where the subsets of a set
would cost more than its groups.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.components import components
from bazaar.llm.hashing import FACTOR, Substrings, mix
from bazaar.llm.texts import read, small_side, stored, texts

#: Words of a shingle and least similarity in percent.
WORDS, PERCENT = 3, 90
#: Which bytes are white space.
SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: A row of a subset costs this part of a row of a group, whose list is longer.
SUBSET_COST = 0.1
#: Keys that a task holds before it passes them on.
HELD_KEYS = 500_000
#: Documents of a block; a large cluster is compared block by block.
BLOCK = 1024
#: Sketches of a block; they are far smaller than texts.
SKETCH_BLOCK = 16 * BLOCK
#: Most documents whose cluster is broadcast to the texts.
MOST_BROADCAST = 2_000_000


def shingles(data: bytes, strings: Substrings, words: int = WORDS) -> np.ndarray:
    """Sorted ids of a text's distinct word shingles; a shorter text is one shingle."""
    space = SPACES[np.frombuffer(data, dtype="uint8")]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).astype("int8")))
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return np.zeros(0, dtype="uint64")
    ids = mix(strings.between(strings.sums(data), start, end) + (end - start).astype("uint64"))
    size = min(words, len(ids))
    out = ids[:len(ids) - size + 1]
    for i in range(1, size):
        out = mix(out * np.uint64(FACTOR) + ids[i:len(ids) - size + 1 + i])
    out = np.sort(out)
    return out[np.append(True, out[1:] != out[:-1])]


def differences(size: int, percent: int) -> int:
    """Most shingles that only one of two linked sets has, from the size of either."""
    return size * (100 - percent) // percent


def boundary(percent: int) -> int:
    """Largest size that uses subsets: one shingle may be missing, and the subsets
    cost no more than the groups."""
    size = 0
    while (size + 1) * (100 - percent) // 100 <= 1 and (size + 2) * SUBSET_COST <= differences(size + 1, percent) + 1:
        size += 1
    return size


def keys(ids: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Keys of a set; every two different sets that link have one in common."""
    size, small = len(ids), boundary(percent)
    hashed, found = mix(ids ^ np.uint64(FACTOR)), []
    if 0 < size <= small:
        total = hashed.sum(dtype="uint64")
        found.append(mix(np.append(total - hashed, total)))
    if size * 100 > small * percent:
        # Bands double in size; a set near the end of one also joins the next.
        for band in {size.bit_length(), (size * 100 // percent).bit_length()}:
            groups = max((1 << band) * (100 - percent) // percent * 9 // 8, differences(1 << band, percent) + 2)
            group = mix(ids + np.uint64(band)) % np.uint64(groups)
            order = np.argsort(group, kind="stable")
            first = np.flatnonzero(np.diff(group[order], prepend=np.uint64(2 ** 64 - 1)))
            count = np.diff(np.append(first, size))
            # The fewest shingles that a group needs so that enough groups are left.
            enough = differences(size, percent) + 1
            least = np.sort(count)[-enough] if len(count) >= enough else 0
            found.append(mix(np.add.reduceat(hashed[order], first) + np.uint64(band))[count >= least])
            if not least:  # too few groups have shingles: single shingles always suffice
                found.append(mix(hashed + np.uint64(2 * band + 1)))
    return np.concatenate(found) if found else np.zeros(0, dtype="uint64")


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of a block link, from counts of common shingles."""
    size = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), size)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.cumsum(count > 1) - 1
    row, column = row[count[column] > 1], common[column[count[column] > 1]]
    both = np.zeros((len(sets), len(sets)), dtype="float32")
    order = np.argsort(column, kind="stable")
    row, column, width = row[order], column[order], 2048
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, (start, start + width)))
        table = np.zeros((len(sets), width), dtype="float32")
        table[row[part], column[part] - start] = 1
        used = np.flatnonzero(table.any(axis=1))
        both[np.ix_(used, used)] += table[used] @ table[used].T
    near = np.empty(both.shape, dtype=bool)
    for at in range(0, len(sets), 128):
        common = both[at:at + 128].astype("float64")
        near[at:at + 128] = 100 * common >= percent * (size[at:at + 128, None] + size[None, :] - common)
    return near


def spanning_links(near: np.ndarray) -> Iterator[tuple[int, int]]:
    """One link from each set to the first of those that it reaches."""
    left = np.ones(len(near), dtype=bool)
    for start in range(len(near)):
        if left[start]:
            left[start], front = False, np.array([start])
            while len(front):
                front = np.flatnonzero(near[front].any(axis=0) & left)
                left[front] = False
                yield from ((start, at) for at in front)


def set_hash(ids: np.ndarray) -> bytes:
    return hashlib.blake2b(ids.tobytes(), digest_size=16).digest()


def candidates(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` that lead from each set to all others that share a key with it.

    A task links the documents that it holds at a time by itself and passes each key
    on once, so that a key of very many documents is a small group.  Each remaining
    row is then linked to the one before it with its key.
    """
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        strings, held, seen, n = Substrings(), [], set(), 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = shingles(text.encode("utf-8", "surrogatepass").lower(), strings, words)
                if len(ids) and (same := set_hash(ids)) not in seen:
                    seen.add(same)
                    held.append((doc_id, keys(ids, percent).view("int64")))
                    n += len(held[-1][1])
            if n > HELD_KEYS:
                yield first_of_key(held)
                held, seen, n = [], set(), 0
        if held:
            yield first_of_key(held)

    rows = docs.where("doc_id IS NOT NULL").mapInPandas(deal, "key long, doc_id long, first long")
    before = F.lag("doc_id").over(Window.partitionBy("key").orderBy("doc_id"))
    return rows.select(F.col("doc_id").alias("a"), F.coalesce("first", before).alias("b")).where("a != b").distinct()


def first_of_key(held: list[tuple[int, np.ndarray]]) -> pd.DataFrame:
    """One row for each key of the sets held, and one, with ``first``, for each set
    that comes after another with the same key."""
    key = np.concatenate([found for _, found in held])
    doc_id = np.repeat(np.array([i for i, _ in held], dtype="int64"), [len(found) for _, found in held])
    order = np.argsort(key, kind="stable")
    key, doc_id = key[order], doc_id[order]
    is_first = np.append(True, key[1:] != key[:-1])
    first = doc_id[np.maximum.accumulate(np.where(is_first, np.arange(len(key)), 0))]
    pairs = pd.DataFrame({"key": key, "doc_id": doc_id, "first": first})[~is_first].drop_duplicates(["doc_id", "first"])
    return pd.concat([pd.DataFrame({"key": key[is_first], "doc_id": doc_id[is_first]}), pairs], ignore_index=True).astype({"first": "Int64"})


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of each document.

    Words are runs without ASCII white space, A-Z in lower case.  Two documents link
    when their sets' similarity is at least ``percent``; the component is the
    smallest id that links lead to.  Documents with equal sets are one node.  Texts
    without words link with nothing; rows with a null id have no component.
    """
    docs = texts(docs)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        strings = Substrings()
        for batch in batches:
            sets = (shingles(text.encode("utf-8", "surrogatepass").lower(), strings, words) for text in batch.pop("text"))
            out = pd.DataFrame([(len(ids), set_hash(ids)) for ids in sets], columns=["n_shingles", "same"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield out.astype({"doc_id": "Int64"})

    described = stored(docs.mapInPandas(describe, "doc_id long, n_shingles long, same binary"), "shingle-sets")
    known = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(known.groupBy("same").agg(F.min("doc_id").alias("node")), "classes")

    # Candidates are rows; each stands for its class.
    nodes = known.select("doc_id", "same").join(classes, "same")
    pairs = candidates(docs, words, percent)
    pairs = pairs.join(nodes.select(F.col("doc_id").alias("a"), F.col("node").alias("left")), "a")
    pairs = pairs.join(nodes.select(F.col("doc_id").alias("b"), F.col("node").alias("right")), "b")
    clusters = components(pairs.select(F.col("left").alias("a"), F.col("right").alias("b")))
    roots = components(link_clusters(docs, split_clusters(docs, clusters, words, percent), words, percent))

    # A class may have the id of a row that repeats with another text, so nodes are ids.
    named = classes.join(roots, "node", "left").select("same", F.coalesce("root", "node").alias("component"))
    out = described.join(named, "same", "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))


def sketches(ids: np.ndarray, percent: int) -> Iterator[tuple[int, bytes]]:
    """Bands of a set's size and, for each, one bit for the parity of every bucket of ids.

    Two sets differ in at least as many shingles as bits.  Sizes of linked sets are
    within one band or neighbouring ones, so each set also joins the next band.
    """
    ratio = 100 / percent * 1.001
    for band in range(own := int(math.log(len(ids), ratio)), own + 2):
        bits = 64 * math.ceil(ratio ** (band + 1) / 64)
        odd = np.bincount((ids % np.uint64(bits)).astype("int64"), minlength=bits) & 1
        yield band, np.packbits(odd.astype("uint8")).tobytes()


def sketch_links(found: list[bytes], size: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all sets whose sketches don't rule out that they are similar."""
    bits = np.frombuffer(b"".join(found), dtype="uint64").reshape(len(found), -1).T.copy()
    left = np.ones(len(found), dtype=bool)
    for start in range(len(found)):
        front = [start] if left[start] else []
        left[start] = False
        while front:
            at = front.pop()
            differ = np.bitwise_count(bits ^ bits[:, at, None]).sum(axis=0, dtype="int64")
            near = np.flatnonzero(left & ((100 + percent) * differ <= (100 - percent) * (size + size[at])))
            left[near] = False
            front.extend(near)
            yield from ((start, i) for i in near)


def with_blocks(clusters: DataFrame, most: int) -> DataFrame:
    """Clusters ``node, root`` with the number of blocks of about ``most`` nodes that each needs."""
    return clusters.join(clusters.groupBy("root").agg(F.ceil(F.count("*") / most).cast("int").alias("blocks")), "root")


def block_pairs(members: DataFrame) -> DataFrame:
    """The rows once for each pair of blocks, ``low`` and ``high``, that their own block is in."""
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    rows = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return rows.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("own", "other", "blocks")


def split_clusters(docs: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Clusters ``node, root`` of which the large ones are split where no link is possible.

    Common phrases chain unrelated texts together, and such a cluster grows with the
    corpus.  Comparing all of its texts would copy each of them to as many tasks as
    there are blocks, so small sketches are compared first.
    """
    clusters = stored(with_blocks(clusters, BLOCK), "candidate-clusters")
    small, large = clusters.where("blocks = 1").select("node", "root"), clusters.where("blocks > 1").select("node", "root")
    if large.isEmpty():
        return small
    large = stored(with_blocks(large, SKETCH_BLOCK), "large-clusters")
    members = docs.join(small_side(large, MOST_BROADCAST), F.col("doc_id") == F.col("node")).select("doc_id", "text", "root", "blocks")

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        strings = Substrings()
        for batch in batches:
            rows = []
            for doc_id, text, root, blocks in batch.itertuples(index=False):
                ids = shingles(text.encode("utf-8", "surrogatepass").lower(), strings, words)
                rows += [(doc_id, root, blocks, len(ids), *found) for found in sketches(ids, percent)]
            yield pd.DataFrame(rows, columns=["doc_id", "root", "blocks", "size", "band", "sketch"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["doc_id"].to_numpy()
        links = [(ids[b], ids[a]) for a, b in sketch_links(list(group["sketch"]), group["size"].to_numpy(), percent)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    found = block_pairs(members.mapInPandas(sketch, "doc_id long, root long, blocks int, size long, band int, sketch binary"))
    return small.unionByName(components(found.groupBy("root", "band", "low", "high").applyInPandas(compare, "a long, b long")))


def link_clusters(docs: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect the similar documents of each cluster.

    Documents of a cluster are dealt into blocks, and each pair of blocks is
    compared by a task of its own.
    """
    clusters = stored(with_blocks(clusters, BLOCK), "clusters")
    members = block_pairs(docs.join(small_side(clusters, MOST_BROADCAST), F.col("doc_id") == F.col("node")).select("doc_id", "text", "root", "blocks"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        strings = Substrings()
        sets = [shingles(text.encode("utf-8", "surrogatepass").lower(), strings, words) for text in group["text"]]
        ids = group["doc_id"].to_numpy()
        links = [(ids[b], ids[a]) for a, b in spanning_links(linked(sets, percent))]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return members.groupBy("root", "low", "high").applyInPandas(compare, "a long, b long")


def similar_documents_job(spark: SparkSession, base: str) -> DataFrame:
    return similar_documents(read(spark, base, "documents"))
