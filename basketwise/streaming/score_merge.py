"""Merging score deliveries into a stored current-score table.

The table holds one row per product: its latest scored row so far.  A
delivery is merged by taking, per product, the better of the stored row and
the delivery's rows: a greater non-null period wins, an equal period goes to
the smaller file_row.  That choice is associative, commutative and
idempotent, so the final table does not depend on how the history was cut
into deliveries, and merging a delivery again changes nothing.

Versions: each merge writes a complete new version folder
(``version=<n>``); Spark writes the ``_SUCCESS`` marker last, and readers
take the highest version that has it.  A reader therefore always sees a
whole table, also while a merge is running, and a stopped merge leaves only
an unmarked folder that readers ignore.  Old versions are kept for readers
still using them; removing them is left to the table's owner.

The table is product-grain (bounded by the catalogue), so a merge shuffles
the stored table plus one delivery, never the score history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.operators.dedup import latest_per_key
from basketwise.streaming import files

SCORE_COLUMNS = ("product", "period", "npm", "hfss", "file_row")
SCORE_SCHEMA = "product bigint, period int, npm int, hfss int, file_row bigint"


def read_current_scores(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest complete version of the current-score table (empty if none)."""
    return files.read_latest_version(spark, table_path, SCORE_SCHEMA)


def merged_scores(current: DataFrame, delivery: DataFrame) -> DataFrame:
    """Per product, the best row of the stored table and the delivery."""
    both = current.select(*SCORE_COLUMNS).unionByName(delivery.select(*SCORE_COLUMNS))
    return latest_per_key(both, "product", "period", ties=("file_row",)).select(*SCORE_COLUMNS)


def merge_delivery(spark: SparkSession, table_path: str, delivery: DataFrame) -> DataFrame:
    """Merge one delivery into the table as a new version and return it."""
    current = read_current_scores(spark, table_path)
    target = files.new_version_path(spark, table_path)
    merged_scores(current, delivery).write.mode("errorifexists").parquet(target)
    return spark.read.schema(SCORE_SCHEMA).parquet(target)


def deliveries_by_file_row(scores: DataFrame, cuts: list[int]) -> list[DataFrame]:
    """Cut a score file into deliveries of consecutive ``file_row`` ranges:
    ``[.., cuts[0])``, ``[cuts[0], cuts[1])``, ..., ``[cuts[-1], ..]``."""
    bounds = [None, *cuts, None]
    out = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("file_row") >= lo)
        if hi is not None:
            cond = cond & (F.col("file_row") < hi)
        out.append(scores.where(cond))
    return out
