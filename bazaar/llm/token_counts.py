"""Token counts that follow edits without encoding whole texts again."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.texts import encoder, read_ranks

#: Characters of a leaf, before the next place where it may end.
LEAF = 256
#: A space between two other signs always begins a pre-token, so texts cut
#: before it are encoded as they are within the whole.
CUT = re.compile(r"(?<=\S) (?=\S)")


class TokenTree:
    """Segment tree over a text: leaves are runs of pre-tokens, nodes their token sums."""

    def __init__(self, text: str, count: Callable[[str], int]):
        self.count, self.encoded, self.leaves, at = count, 0, [], 0
        while cut := CUT.search(text, at + LEAF):
            self.leaves.append(text[at:cut.start()])
            at = cut.start()
        self.leaves.append(text[at:])
        self.size = 1 << (len(self.leaves) - 1).bit_length()
        self.leaves += [""] * (self.size - len(self.leaves))
        self.tokens, self.chars = [0] * (2 * self.size), [0] * (2 * self.size)
        for i, leaf in enumerate(self.leaves):
            self.tokens[self.size + i], self.chars[self.size + i] = self.count_leaf(leaf), len(leaf)
        for i in range(self.size - 1, 0, -1):
            self.add_up(i)

    def count_leaf(self, leaf: str) -> int:
        self.encoded += len(leaf)
        return self.count(leaf) if leaf else 0

    def add_up(self, node: int) -> None:
        for sums in (self.tokens, self.chars):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def replace_leaf(self, i: int, leaf: str) -> None:
        """Encode one leaf again and update the sums above it."""
        self.leaves[i] = leaf
        node = self.size + i
        self.tokens[node], self.chars[node] = self.count_leaf(leaf), len(leaf)
        while node := node // 2:
            self.add_up(node)

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` and the place within it."""
        node = 1
        while node < self.size:
            node *= 2
            if at >= self.chars[node] and self.chars[node + 1]:
                at -= self.chars[node]
                node += 1
        return node - self.size, at

    def edit(self, at: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``at`` by ``inserted``; places beyond
        the end mean the end."""
        at = min(max(at, 0), self.chars[1])
        removed = min(max(removed, 0), self.chars[1] - at)
        (first, start), (last, end) = self.find(at), self.find(at + removed)
        text = self.leaves[first][:start] + inserted + self.leaves[last][end:]
        left, right = first, last
        # Take in neighbours until both ends are places where a text may be cut.
        while (before := self.neighbour(left, -1)) is not None and not CUT.match(self.leaves[before][-1] + text[:2], 1):
            left, text = before, self.leaves[before] + text
        while (after := self.neighbour(right, 1)) is not None and not CUT.match(text[-1:] + self.leaves[after][:2], 1):
            right, text = after, text + self.leaves[after]
        for i in range(left + 1, right + 1):
            if self.leaves[i]:
                self.replace_leaf(i, "")
        self.replace_leaf(left, text)

    def neighbour(self, i: int, step: int) -> int | None:
        i += step
        while 0 <= i < self.size and not self.leaves[i]:
            i += step
        return i if 0 <= i < self.size else None


def count_edited_tokens(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Tokens of each document before and after its edits.

    ``docs`` has ``doc_id``, ``text`` and ``edits``, an array of structs ``at``,
    ``removed`` and ``inserted`` applied in turn.  ``encoded_chars`` is how much the
    edits made it encode again.  Null texts and insertions are empty, null numbers
    are 0, null edits are none.
    """
    ranks = read_ranks(ranks_file)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(ranks).encode_ordinary
        for batch in batches:
            rows = []
            for doc_id, text, edits in zip(batch["doc_id"], batch["text"], batch["edits"]):
                tree = TokenTree(text, lambda part: len(encode(part)))
                tokens, encoded = tree.tokens[1], tree.encoded
                for edit in edits:
                    if edit is not None:
                        tree.edit(edit["at"] or 0, edit["removed"] or 0, edit["inserted"] or "")
                rows.append((doc_id, tokens, tree.tokens[1], tree.chars[1], tree.encoded - encoded))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "edited_tokens", "edited_chars", "encoded_chars"]).astype({"doc_id": "Int64"})

    edits = F.transform("edits", lambda e: F.struct(e["at"].cast("long").alias("at"), e["removed"].cast("long").alias("removed"), e["inserted"].alias("inserted")))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(edits, F.array()).alias("edits"))
    return rows.mapInPandas(count, "doc_id long, n_tokens long, edited_tokens long, edited_chars long, encoded_chars long")
