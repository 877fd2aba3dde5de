"""Licence notices found by their rarest words and checked word by word."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.texts import read, texts

#: Phrases that name a licence on their own.
BASE_PHRASES = {
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "under the mit license": "mit",
}

#: Notices as licences give them: label, key phrase that must stand, whole notice.
NOTICES = [
    ("agpl-3", "gnu affero general public license", "licensed under the gnu affero general public license version 3"),
    ("apache-2", "apache license version 2", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("gpl-2", "gnu general public license version 2", "licensed under the gnu general public license version 2"),
    ("gpl-3", "gnu general public license version 3", "licensed under the gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "gnu lesser general public license", "licensed under the gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "under the mit license", "released under the mit license"),
    ("mpl-2", "mozilla public license v 2", "subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "free and unencumbered software released into the public domain", "this is free and unencumbered software released into the public domain"),
]

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
RESULT = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def words_of(text: str) -> list[bytes]:
    """Words of a text with A-Z in lower case, as UTF-8 bytes."""
    return WORD.findall(text.encode("utf-8", "surrogatepass").lower())


def word_weights(docs: DataFrame) -> dict[bytes, float]:
    """Inverse document frequency of each word of the notices over all documents.

    The result has one entry for each distinct notice word, whatever the corpus.
    """
    vocabulary = {w for _, _, notice in NOTICES for w in notice.encode().split()}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, total = dict.fromkeys(vocabulary, 0), 0
        for batch in batches:
            total += len(batch)
            for text in batch["text"]:
                for word in vocabulary.intersection(words_of(text)):
                    seen[word] += 1
        yield pd.DataFrame({"word": [*(w.decode() for w in seen), ""], "n": [*seen.values(), total]})

    counts = texts(docs).select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = {row["word"]: row["n"] for row in counts.collect()}
    total = found.get("", 0)
    return {w: math.log((1 + total) / (1 + found.get(w.decode(), 0))) + 1e-3 for w in vocabulary}


class NoticeIndex:
    """Positional index of the notices' key phrases by their rarest word."""

    def __init__(self, weights: dict[bytes, float]):
        self.weights = weights
        self.postings: dict[bytes, list] = {}
        for label, key, notice in NOTICES:
            phrase, whole = key.encode().split(), notice.encode().split()
            rarest = max(range(len(phrase)), key=lambda i: (weights[phrase[i]], -i))
            lead = next(i for i in range(len(whole)) if whole[i:i + len(phrase)] == phrase)
            self.postings.setdefault(phrase[rarest], []).append((rarest, phrase, lead, whole, label, BASE_PHRASES.get(key)))

    def places(self, words: list[bytes]) -> Iterator[tuple[int, str, str | None, float]]:
        """Start, label, base label and score of each place where a key phrase stands."""
        rare = self.postings.keys() & set(words)
        if not rare:
            return
        for at, word in enumerate(words):
            if word not in rare:
                continue
            for rarest, phrase, lead, whole, label, base in self.postings[word]:
                start = at - rarest
                if start >= 0 and words[start:start + len(phrase)] == phrase:
                    yield start, label, base, self.agreement(words, start - lead, whole)

    def agreement(self, words: list[bytes], start: int, whole: list[bytes]) -> float:
        """Share of the notice's weight whose words stand at their relative places."""
        there = sum(self.weights[w] for i, w in enumerate(whole) if 0 <= start + i < len(words) and words[start + i] == w)
        return min(1.0, there / sum(self.weights[w] for w in whole))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences named in each document.

    A file is looked up by the highest-weighted (rarest over the corpus) word of
    each key phrase; the other words are checked at their relative positions.
    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are of
    ``BASE_PHRASES``; ``labels`` has those of all notices.  ``score`` is the best
    agreement with a whole notice, 0 without a licence.  An empty text gives no
    words, null places and empty labels; an empty table gives no rows.
    """
    weights = word_weights(docs)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = NoticeIndex(weights)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = words_of(text)
                found = list(index.places(words))
                base = [(start, label) for start, _, label, _ in found if label]
                starts = [start for start, _ in base]
                rows.append((doc_id, len(words), len(base), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted({label for _, label in base})), ",".join(sorted({x[1] for x in found})),
                             max((x[3] for x in found), default=0.0)))
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])
            yield out.astype({"doc_id": "Int64", "first_word": "Int64", "last_word": "Int64"})

    return texts(docs).mapInPandas(scan, RESULT)


def licence_scan_job(spark: SparkSession, base: str) -> DataFrame:
    return scan_licences(read(spark, base, "documents"))
