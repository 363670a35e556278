"""From raw documents to packed training sequences in five stages.

Each stage gets what the one before kept.  All but the last return documents
with the columns they came with; the last says where every piece of every
document lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketwise.llm.common import documents, stored
from basketwise.llm.exact_dedup import drop_exact_copies
from basketwise.llm.language import keep_identified
from basketwise.llm.mixing import mixed_documents
from basketwise.llm.packing import pack_documents
from basketwise.llm.simhash import drop_near_copies


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return keep_identified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with nearly equal fingerprints."""
    return drop_near_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the target mix; some are used twice, some not at all."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents with their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("identify language", identify_language),
    ("remove exact copies", remove_exact_copies),
    ("remove near copies", remove_near_copies),
    ("mix to weights", mix_to_weights),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
