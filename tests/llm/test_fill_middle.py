"""Rearranged texts against a plain version; all texts are made up."""

import hashlib
import re

from pyspark.sql import functions as F

from bazaar.llm import fill_middle

TEXTS = ["", None, "\n", "\n\n", "one line", "a\nb", "a\nb\n", "a\r\nb c\n\n$1 \\2 {3}\n", "with <P> mark\nx", "<Q>\n<p>\n",
         "🙂\né\n日本\n" * 7, "\n" * 200_000, "line\n" * 100_000 + "end", "x" * 1_000_000, " \t\n x"] + [f"{i}\n" * (i % 9) + "<" * (i % 2) for i in range(60)]


def plain_version(doc_id, text, rearranged=100):
    digits = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[8 * i:8 * i + 8], 16) for i in range(4)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rearranged:
        return len(lines), "plain", text, None, None
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", prefix, middle
    return len(lines), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", prefix, middle


def test_equals_the_plain_version(documents):
    for rearranged in (100, 40):
        found = fill_middle.fill_in_middle(documents(TEXTS), rearranged).collect()
        assert len(found) == len(TEXTS)
        for row in found:
            text = TEXTS[row["doc_id"]] or ""
            assert (row["n"], row["form"], row["output"], row["prefix"], row["middle"]) == plain_version(row["doc_id"], text, rearranged)
            assert row["restored"] == text
        assert {row["form"] for row in found} == {"plain", "psm", "spm"}


def test_repeated_rows_null_ids_and_no_rows(documents):
    docs = documents(["a\nb\nc\n"] * 3).withColumn("doc_id", F.when(F.col("doc_id") > 0, F.lit(None)).otherwise(5).cast("long"))
    found = fill_middle.fill_in_middle(docs.unionByName(docs)).collect()
    assert sorted((row["doc_id"] or -1, row["output"]) for row in found) == sorted(
        [(-1, plain_version(None, "a\nb\nc\n")[2])] * 4 + [(5, plain_version(5, "a\nb\nc\n")[2])] * 2)
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0
