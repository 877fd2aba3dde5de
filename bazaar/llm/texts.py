"""Shared steps of the corpus operators."""

from __future__ import annotations

import base64
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import scratch_dir

#: Split pattern of the rank files: contractions, then letters, digits or other
#: signs with one leading space, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Rows that a Python task holds at a time; whole texts are long.
BATCH_ROWS = 1000


def short_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size to ``BATCH_ROWS`` if it is larger."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, str(BATCH_ROWS))


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    short_batches(spark)
    return spark.read.parquet(f"{base}/{table}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents, a null text as the empty one."""
    short_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte pieces and their ranks from a tiktoken file (a fixed vocabulary)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines) if piece}


def encoder(ranks: dict[bytes, int]):
    """A tokenizer over the ranks; strings of special tokens are ordinary text."""
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared checkpoint folder and
    read it again: computed once, readable in part and safe from lost executors."""
    path = f"{scratch_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, most: int, items: str | None = None) -> DataFrame:
    """Mark a stored side for broadcast if it has at most ``most`` rows, or items in
    the arrays of column ``items``; a larger one is left to a shuffled join."""
    n = df.agg(F.sum(F.size(items)) if items else F.count("*")).first()[0] or 0
    return F.broadcast(df) if n <= most else df
