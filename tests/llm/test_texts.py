"""Operators on texts against brute-force versions; all texts are made up."""

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm import byte_pairs, fingerprints, jaccard, licences, packing, passages, token_counts
from bazaar.llm.texts import encoder

ODD = ["", None, " \n\t ", "a" * 450, "ab" * 300, "é" * 210, "word", "Two words"]


def made_up(seed, n=90):
    """Texts that share passages, near copies and copies, with odd ones among them."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(2, 6))) for _ in range(300)]

    def text(length):
        return " ".join(pick.choices(words, k=length))

    shared, out = [text(60) for _ in range(4)], list(ODD)
    for _ in range(n):
        start = pick.randint(0, 100)
        out.append(text(pick.randint(0, 60)) + pick.choice(shared)[start:start + pick.randint(50, 300)] + text(pick.randint(0, 60)))
    for old in out[20:40]:
        changed = old.split(" ")
        changed[len(changed) // 2] = "changed"
        out += [old, " ".join(changed)]
    return out


def result(df, *columns):
    return {row[0]: tuple(row)[1:] for row in df.select(*columns).collect()}


@pytest.mark.parametrize("held", [5000, 7])
def test_passages(documents, held, monkeypatch):
    monkeypatch.setattr(passages, "HELD", held)
    texts = made_up(1)
    data, seen = [(t or "").encode() for t in texts], collections.Counter()
    for d in data:
        seen.update(d[i:i + 200] for i in range(len(d) - 199))
    expected = {}
    for k, d in enumerate(data):
        gone = np.zeros(len(d), dtype=bool)
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = True
        expected[k] = (bytes(x for x, g in zip(d, gone) if not g), int((np.diff(gone.astype(int), prepend=0) == 1).sum()))
    found = {row["id"]: (bytes(row["kept"]), row["spans"]) for row in passages.without_repeats(documents(texts)).select(F.col("doc.doc_id").alias("id"), "kept", "spans").collect()}
    assert found == expected


@pytest.mark.parametrize("limits", [{}, {"HELD_KEYS": 50, "BLOCK": 3, "MOST_BROADCAST": 0}])
def test_similar_documents(documents, limits, monkeypatch):
    for name, value in limits.items():
        monkeypatch.setattr(jaccard, name, value)
    texts = made_up(2)
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]) and root[i] != root[j]:
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    found = result(jaccard.similar_documents(documents(texts)), "doc_id", "n_shingles", "component_id")
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_unrelated_texts_of_a_cluster_are_split(spark, documents, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 10)
    monkeypatch.setattr(jaccard, "SKETCH_BLOCK", 20)
    pick = random.Random(5)
    texts = [" ".join(str(pick.random()) for _ in range(pick.randint(20, 200))) for _ in range(40)]
    texts += [f"{text} more" for text in texts[:3]]
    clusters = spark.createDataFrame([(i, 0) for i in range(len(texts))] + [(100, 100), (101, 100)], "node long, root long")
    found = jaccard.split_clusters(documents(texts), clusters, 3, 80)
    assert result(found, "node", "root") == {**{i % 40: (i % 40,) for i in range(40, 43)}, **{i: (i % 40,) for i in range(40, 43)}, 100: (100,), 101: (100,)}


@pytest.mark.parametrize("percent", [90, 80])
def test_sketches_keep_linked_sets(percent):
    numbers = np.random.default_rng(6)
    for size in [*range(1, 40), 200, 500, 900] * 10:
        left = np.unique(numbers.integers(0, 2 ** 63, size).astype("uint64"))
        right = np.union1d(left[numbers.integers(0, size // 5 + 1):], numbers.integers(0, 2 ** 63, numbers.integers(0, size // 5 + 1)).astype("uint64"))
        common = len(np.intersect1d(left, right))
        if len(right) and 100 * common >= percent * (len(left) + len(right) - common):
            one, other = (dict(jaccard.sketches(ids, percent)) for ids in (left, right))
            shared = one.keys() & other.keys()
            assert shared
            assert all(list(jaccard.sketch_links([one[b], other[b]], np.array([len(left), len(right)]), percent)) for b in shared)


@pytest.mark.parametrize("percent", [90, 80])
def test_keys_of_linked_sets_meet(percent):
    numbers, linked, part = np.random.default_rng(4), 0, 100 // (100 - percent)
    for size in list(range(1, 60)) * 20 + [200, 500, 900] * 30:
        left = np.unique(numbers.integers(0, 2 ** 63, size).astype("uint64"))
        right = np.union1d(left[numbers.integers(0, size // part + 1):], numbers.integers(0, 2 ** 63, numbers.integers(0, size // part + 1)).astype("uint64"))
        common = len(np.intersect1d(left, right))
        if len(right) and not np.array_equal(left, right) and 100 * common >= percent * (len(left) + len(right) - common):
            linked += 1
            assert len(np.intersect1d(jaccard.keys(left, percent), jaccard.keys(right, percent)))
    assert linked > 100


def test_encoding_round_trip(documents, ranks, ranks_file):
    texts = made_up(3, 20) + ["It's 3 o'clock  now!  \n\n x", "日本語 Ünï 🙂"]
    encode = encoder(ranks).encode_ordinary
    expected = {}
    for i, text in enumerate(texts):
        ids = encode(text or "")
        expected[i] = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
    assert result(byte_pairs.encode_documents(documents(texts), ranks_file), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_encoding_of_long_words(ranks):
    pick, encode = random.Random(8), encoder(ranks).encode_ordinary
    for letters in ("ab", "aeinrst", "abcdefghijklmnopqrstuvwxyz", "éñ日本"):
        for length in (101, 5000):
            word = "".join(pick.choices(letters, k=length))
            assert byte_pairs.fold_long(word.encode(), ranks) == encode(word)
    assert len(byte_pairs.fold(b"ab" * 250_000, ranks)) == len(encode("ab" * 250_000))


def test_edited_token_counts(ranks, monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF", 30)
    pick, encode = random.Random(5), encoder(ranks).encode_ordinary
    parts = ["a", "the", " ", "  ", "\n", "'s", ".", "é", "9", " x"]
    for _ in range(300):
        text = "".join(pick.choices(parts, k=pick.randint(0, 150)))
        tree = token_counts.TokenTree(text, lambda t: len(encode(t)))
        for _ in range(4):
            at, removed, new = pick.randint(0, len(text) + 2), pick.randint(0, 60), "".join(pick.choices(parts, k=pick.randint(0, 9)))
            tree.edit(at, removed, new)
            text = text[:at] + new + text[at + removed:]
            assert "".join(tree.leaves) == text and tree.tokens[1] == len(encode(text))


def test_packing(documents, ranks, ranks_file):
    texts = made_up(6) + ["many words " * 3000]
    rows = packing.pack_documents(documents(texts), ranks_file, 256).collect()
    encode = encoder(ranks).encode_ordinary
    for i, text in enumerate(texts):
        ids, at = np.array([*encode(text or ""), packing.END_ID], "<u4"), 0
        for row in sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"]):
            assert row["start"] == at and row["ids_crc32"] == zlib.crc32(ids[at:at + row["length"]].tobytes())
            at += row["length"]
        assert at == len(ids)
    sequences = collections.defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        pieces.sort()
        assert [p[0] for p in pieces] == [sum(x[1] for x in pieces[:i]) for i in range(len(pieces))] and sum(p[1] for p in pieces) <= 256
    assert sum(sum(p[1] for p in x) for x in sequences.values()) > 0.95 * 256 * len(sequences)


def test_fingerprints(documents):
    texts = ["One. Two.\nThree.", "Three.\nTwo. One.", None, "", "One. Two.\nThree.", "Other. Words."]
    found = fingerprints.edited_fingerprints(documents(texts)).collect()
    prints = {r["doc_id"]: r["fingerprint"] for r in found}
    assert prints[0] == prints[1] == prints[4] != prints[5] and prints[2] == prints[3]
    for row in found:
        text, following = texts[row["doc_id"]] or "", texts[row["doc_id"] - 1] or ""
        cut = len(text) // 3
        assert row["edited_sha256"] == hashlib.sha256((text[:len(text) - cut] + following[:cut]).encode()).hexdigest()
    assert {r["near_next"] for r in found if r["doc_id"] in (1, 3)} == {1.0}


def test_fingerprints_with_an_outlying_id(documents, monkeypatch):
    docs = documents(["Some words."] * 300).withColumn("doc_id", F.when(F.col("doc_id") == 299, 10**15).otherwise(F.col("doc_id") * 1000))
    monkeypatch.setattr(fingerprints, "MOST_BUCKETS", 100)
    buckets = fingerprints.in_buckets(docs).where("copy = 0").groupBy("bucket").count()
    assert buckets.agg(F.max("count")).first()[0] < 10
    following = {r["doc_id"]: r["near_next"] for r in fingerprints.edited_fingerprints(docs).collect()}
    assert len(following) == 300 and set(following.values()) == {1.0}


def test_likeness_of_texts_with_very_many_equal_lines(spark):
    """Sums of two texts of over a million equal lines each, ten of which differ."""
    lines = fingerprints.add_fingerprint(spark.createDataFrame([("same", "other")], "a string, b string"), "a", "same")
    lines = fingerprints.add_fingerprint(lines, "b", "other")
    size = fingerprints.WIDE + fingerprints.LANE_WORDS

    def times(column, n):
        """The fingerprint of a text of ``n`` such lines."""
        top = F.lit(1 << 62).cast("decimal(38,0)")
        return F.transform(column, lambda x: F.pmod(x.cast("decimal(38,0)") * n, top).cast("long"))

    many, few = 1_048_570, 10
    one = fingerprints.combine(times(F.col("same"), many), times(F.col("same"), few))
    two = fingerprints.combine(times(F.col("same"), many), times(F.col("other"), few))
    found = lines.select(fingerprints.likeness(one, two), F.size("same")).first()
    assert found[1] == 1 + size and 0.999 < found[0] < 1


def test_fingerprints_of_text_without_spaces(documents):
    sentences = [f"第{i}句话。" for i in range(60)]
    texts = ["".join(sentences), "".join(sentences[::-1])]
    found = result(fingerprints.edited_fingerprints(documents(texts)), "doc_id", "fingerprint")
    assert found[0] == found[1]


def test_licences(documents):
    texts = ["Released UNDER the MIT-License. under the mit license", "Apache License, Version 2.0", "CC BY-NC 4.0", "GNU General Public License, version 3", "mit license", None]
    found = result(licences.scan_licences(documents(texts)), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels")
    assert found == {0: (9, 2, 1, 5, "mit", "mit"), 1: (5, 1, 0, 0, "apache-2", "apache-2"), 2: (5, 1, 0, 0, "cc-by-nc", "cc-by-nc"),
                     3: (6, 0, None, None, "", "gpl-3"), 4: (2, 0, None, None, "", ""), 5: (0, 0, None, None, "", "")}


def test_empty_tables(documents, ranks_file):
    none = documents(["x"]).where("doc_id < 0")
    for df in (jaccard.similar_documents(none), passages.without_repeats(none), packing.pack_documents(none, ranks_file), byte_pairs.encode_documents(none, ranks_file),
               fingerprints.edited_fingerprints(none), licences.scan_licences(none)):
        assert df.count() == 0
