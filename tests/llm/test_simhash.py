"""Fingerprints and their links against brute force; all texts are made up."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from bazaar.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64(" ".join(words[i:i + 4]).encode(), seed=42).intdigest() for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    root = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4 and root[i] != root[j]:
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    return root


@pytest.fixture(params=["trees", "large shards"])
def limits(request, monkeypatch):
    """Small limits, so that a few rows make trees, and shards beyond one task."""
    monkeypatch.setattr(simhash, "LEAF", 3)
    if request.param == "large shards":
        monkeypatch.setattr(simhash, "MOST_SHARD", 4)
        monkeypatch.setattr(simhash, "MOST_BROADCAST", 0)


def test_documents(documents, limits):
    pick = random.Random(1)
    texts = ["", None, " \t\n", "One", "ONE", "É two three", "a b c d", "a  b c d e"]
    for _ in range(25):
        words = ["".join(pick.choices("abcdeÉ", k=5)) for _ in range(pick.choice([3, 40, 400]))]
        texts += [" ".join(words), " ".join(words), " ".join(words[:-1]), " ".join(words[:20] + ["new"] + words[20:])]
    prints = [plain_fingerprint(text) for text in texts]
    found = {row["doc_id"]: (row["print"] % 2 ** 64, row["component_id"]) for row in simhash.near_documents(documents(texts)).collect()}
    assert found == dict(enumerate(zip(prints, plain_components(prints))))


def test_links_of_close_and_far_fingerprints(spark, limits):
    pick = random.Random(2)
    prints = [pick.getrandbits(64) for _ in range(60)]
    for _ in range(240):  # chains and crowds, also right at and beyond the border of four bits
        prints.append(pick.choice(prints[:12] + prints[-3:]) ^ sum(1 << bit for bit in pick.sample(range(64), pick.randint(1, 6))))
    prints = sorted(set(prints))
    signed = np.array(prints, dtype="uint64").view("int64").tolist()
    links = simhash.similar_prints(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    root = list(range(len(prints)))
    for row in links:
        a, b = signed.index(row["a"]), signed.index(row["b"])
        assert (prints[a] ^ prints[b]).bit_count() <= 4
        root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    assert root == plain_components(prints)


def test_null_ids_repeated_rows_and_no_rows(documents):
    docs = documents(["same text here", "same text here", "other words", None]).withColumn("doc_id", F.when(F.col("doc_id") % 2 == 1, F.col("doc_id")))
    found = simhash.near_documents(docs.unionByName(docs)).collect()
    assert sorted(((row["doc_id"], row["component_id"]) for row in found), key=str) == [(1, 1)] * 2 + [(3, 3)] * 2 + [(None, 1)] * 2 + [(None, None)] * 2
    assert simhash.near_documents(docs.limit(0)).count() == 0
