"""Byte-pair encoding of whole texts, each distinct word folded once, and decoding."""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from bazaar.llm.texts import SPLIT_PATTERN, read, read_ranks, texts, tokenizer_file

#: Distinct words that a task remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Words of more bytes keep their pairs in a heap instead of searching all of them for each merge.
LONG_WORD = 100
RESULT = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def fold(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: its bytes, the leftmost pair of lowest rank joined again and
    again until no pair of neighbours has a rank."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > LONG_WORD:
        return fold_long(word, ranks)
    pieces, none = [word[i:i + 1] for i in range(len(word))], len(ranks)
    pairs = [ranks.get(a + b, none) for a, b in zip(pieces, pieces[1:])]
    while pairs and (least := min(pairs)) < none:
        at = pairs.index(least)
        pieces[at:at + 2] = [pieces[at] + pieces[at + 1]]
        del pairs[at]
        if at:
            pairs[at - 1] = ranks.get(pieces[at - 1] + pieces[at], none)
        if at < len(pairs):
            pairs[at] = ranks.get(pieces[at] + pieces[at + 1], none)
    return [ranks[piece] for piece in pieces]


def fold_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids that ``fold`` gives, in time that hardly grows faster than the word.

    ``ends`` holds where the piece that starts at a byte ends, 0 if none starts there.
    Pairs in the heap whose pieces have changed since are passed over.
    """
    size = len(word)
    ends, before = list(range(1, size + 1)), list(range(-1, size - 1))
    pairs = [(ranks[word[at:at + 2]], at, at + 2) for at in range(size - 1) if word[at:at + 2] in ranks]
    heapq.heapify(pairs)
    while pairs:
        _, start, end = heapq.heappop(pairs)
        middle = ends[start]
        if not middle or middle == size or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, 0
        near = [(before[start], end)] if start else []
        if end < size:
            before[end] = start
            near.append((start, ends[end]))
        for a, b in near:
            if (rank := ranks.get(word[a:b])) is not None:
                heapq.heappush(pairs, (rank, a, b))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[word[at:ends[at]]])
        at = ends[at]
    return ids


class Words(dict):
    """Ids of words as little-endian unsigned 32-bit integers, encoded when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        ids = np.array(fold(word.encode("utf-8", "surrogatepass"), self.ranks), dtype="<u4").tobytes()
        self[word] = ids
        return ids


def decode(ids: bytes, pieces: list[bytes]) -> bytes:
    """The bytes of a text: the pieces of its ids, joined."""
    return b"".join(map(pieces.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Number of tokens and digests of each document's ids and of the decoded ids.

    Words are matches of the split pattern, encoded apart from each other.  The ids
    are digested as little-endian unsigned 32-bit integers.  A null text is empty
    and has no tokens; an empty table gives no rows.
    """
    ranks = read_ranks(ranks_file)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import regex

        split = regex.compile(SPLIT_PATTERN).findall
        words, pieces = Words(ranks), [piece for piece, _ in sorted(ranks.items(), key=lambda x: x[1])]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                if len(words) > REMEMBERED:
                    words.clear()
                ids = b"".join(map(words.__getitem__, split(text)))
                rows.append((doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decode(ids, pieces)).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]).astype({"doc_id": "Int64"})

    return texts(docs).mapInPandas(encode, RESULT)


def encoded_documents_job(spark: SparkSession, base: str) -> DataFrame:
    return encode_documents(read(spark, base, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
