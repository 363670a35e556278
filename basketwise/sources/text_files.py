"""Line numbers for text files that many tasks read at once.

Spark cuts large files into splits, and a task knows only its own.  Each row
is therefore stored with its split and its place in the scan; the splits' row
counts then give every split the number of lines before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POSITION = ("__file", "__block", "__place")


def with_positions(scan: DataFrame) -> DataFrame:
    """Rows straight from a file reader with the split that each came from
    and its place there.  Store the result before numbering it: places may
    differ when files are read again."""
    return scan.select(
        "*",
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__place"),
    )


def number_lines(stored: DataFrame, name: str = "line_no") -> DataFrame:
    """Replace the positions of stored rows by their number in their file, from 1."""
    splits = stored.groupBy("__file", "__block").agg(F.min("__place").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    earlier = Window.partitionBy("__file").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("__before", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)))
    # One row per split: adaptive execution broadcasts them when they are small.
    numbered = stored.join(splits, ["__file", "__block"])
    line = F.col("__before") + F.col("__place") - F.col("__first") + 1
    return numbered.withColumn(name, line.cast("bigint")).drop(*POSITION, "__first", "__rows", "__before")
