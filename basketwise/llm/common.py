"""What the corpus jobs share: reading the documents, their rows' identity,
and storing a stage in the cluster's shared folder.

A row is identified by its document id together with a digest of its text,
so repeated ids, null ids and repeated rows stay apart or together as their
content says.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.session import new_output_path

# Characters of text that a Python task works on at a time, so that its
# word lists stay small however large the Arrow batch is.
SLICE_CHARS = 4_000_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back: later
    steps start from files every executor reaches, not from a recomputation."""
    path = new_output_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(text: str | Column = "text") -> Column:
    """The text column with null as empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``text`` of every row; other columns go."""
    return docs.select("doc_id", whole_text().alias("text")).select("doc_id", F.xxhash64("text").alias("text_key"), "text")


def same_row(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on the row identity; null ids are equal."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_key"] == right["text_key"])


def fold(parts: int, doc_id: str = "doc_id") -> Column:
    """Part of the corpus, 0 to ``parts`` - 1, that a document belongs to when
    some are held back from training; -1 without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts, F.lit(-1))


def text_slices(texts: Sequence[str], chars: int = SLICE_CHARS) -> Iterator[slice]:
    """Consecutive slices of about ``chars`` characters."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= chars:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
