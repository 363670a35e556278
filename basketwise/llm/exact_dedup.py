"""Exact dedup by a tree merge of digest runs.

Every row belongs to one of ``RUNS`` runs.  A run holds one entry per text
digest with the best identifier and the number of rows seen.  Rounds of
``FAN_IN``-way merges combine neighbouring runs until one is left; each merge
regroups entries by digest, so a text on a third of all rows is never more
than ``FAN_IN`` entries of a merge.  The result then goes back down to the
runs it came from, which spreads the rows of a frequent text over all runs.

Digests are verified at every level: entries merge only if their SHA-256, an
independent 64-bit hash and the text's length all agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketwise.llm.common import documents, whole_text

RUNS = 256
FAN_IN = 16
DIGEST = ["sha256", "check", "length"]


def merged_digests(entries: DataFrame, keep: str = "largest") -> DataFrame:
    """One entry per digest from ``(run, digest, doc_id)`` rows: the kept id,
    the group's size and the runs that hold the digest."""
    best = F.max if keep == "largest" else F.min
    merged = entries.groupBy("run", *DIGEST).agg(best("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    merged = merged.withColumn("runs", F.array("run"))
    left = RUNS
    while left > 1:
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int"))
            .groupBy("run", *DIGEST)
            .agg(
                best("keep_id").alias("keep_id"),
                F.sum("group_size").alias("group_size"),
                F.flatten(F.collect_list("runs")).alias("runs"),
            )
        )
        left = -(-left // FAN_IN)
    return merged.drop("run")


def mark_exact_copies(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """Every row of ``docs`` as ``row`` with its group of equal texts.

    Adds ``text_sha256``, ``keep_id``, ``group_size`` and ``kept``.  A null
    text equals the empty text.  The row with the largest (or ``smallest``)
    ``doc_id`` stays; of rows that repeat that id and text, one.  A group
    without any id keeps one row and has a null ``keep_id``.  Columns of
    ``docs`` cannot clash with the added ones, since they stay inside ``row``.
    """
    text = whole_text()
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id"),
        F.pmod(F.xxhash64("doc_id"), F.lit(RUNS)).cast("int").alias("run"),
        F.sha2(text, 256).alias("sha256"),
        F.xxhash64(text).alias("check"),
        F.length(text).alias("length"),
    )
    groups = merged_digests(rows.drop("row"), keep).withColumn("run", F.explode("runs")).drop("runs")
    joined = rows.join(groups, ["run", *DIGEST])
    # Only rows that carry the kept id compete, and those are repeats of one row.
    best = joined["doc_id"].eqNullSafe(joined["keep_id"])
    copy = F.row_number().over(Window.partitionBy("run", *DIGEST, "doc_id").orderBy("doc_id"))
    return joined.select(
        "row", "doc_id", "keep_id", "group_size", (best & (copy == 1)).alias("kept"), F.col("sha256").alias("text_sha256")
    )


def drop_exact_copies(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    return mark_exact_copies(docs, keep).where("kept").select("row.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which row of each group stays."""
    return mark_exact_copies(documents(spark, data_dir)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
