"""A folder of delimited product-master files with drifting columns.

Each delivered master file starts with a title line, then a header line
naming its columns, then one product per line.  Files differ in which
columns they carry and in their order.  ``read_master_folder`` stacks them
by column name, filling a column a file lacks with null, and records the
file each row came from.

Only the two leading lines of each file are read on the driver (metadata,
a few hundred bytes per file).  The rows themselves are read by one text
scan over all files.  Of the lines that equal their file's title or header,
as many are left out as stand at the top; further equal lines are data.  Each
line is split by position, and its file's header says which column a position
holds.  A quoted field that spans lines is not supported on this path.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from basketwise.functions.text import clean_text
from basketwise.streaming import files


def _path_key(uri: F.Column) -> F.Column:
    """A file URI with the slashes after its scheme collapsed: listings
    write ``file:///x`` where scans report ``file:/x``."""
    return F.regexp_replace(uri, r"^([A-Za-z][A-Za-z0-9+.-]*):/+", "$1:/")


def _header_columns(header: str, sep: str) -> list[str]:
    return [c.strip() for c in next(csv.reader(io.StringIO(header), delimiter=sep))]


def read_master_folder(
    spark: SparkSession,
    folder: str,
    columns: list[str],
    sep: str = ",",
    keep_blank: bool = True,
    file_column: str = "source_file",
) -> DataFrame:
    """Stack the master files under ``folder`` by column name.

    ``columns`` lists the wanted columns in output order; a file without
    one gives null there, and columns not listed are dropped.  Text is
    trimmed and the text ``NA`` becomes null; with ``keep_blank`` an empty
    field stays ``''``.  ``file_column`` holds the file's path."""
    text = spark.read.text(folder).select(
        F.col("value").alias("__line"), F.col("_metadata.file_path").alias("__path")
    )
    text = text.withColumn("__key", _path_key(F.col("__path")))
    paths = text.inputFiles()
    heads = []
    for path in paths:
        title, header = files.read_first_lines(spark, path, 2)
        heads.append((path, title, header))
    head_df = spark.createDataFrame(heads, "__hpath string, __title string, __header string")
    head_df = head_df.withColumn("__hkey", _path_key(F.col("__hpath")))
    # head_df has one row per file (its two leading lines).
    body = text.join(F.broadcast(head_df), F.col("__key") == F.col("__hkey"), "inner")
    is_head = F.col("__line").eqNullSafe(F.col("__title")) | F.col("__line").eqNullSafe(F.col("__header"))
    on_top = F.when(F.col("__title") == F.col("__header"), 2).otherwise(1)
    copy = F.row_number().over(Window.partitionBy("__key", "__line").orderBy("__key"))
    repeats = body.where(is_head).withColumn("__copy", copy).where(F.col("__copy") > on_top).drop("__copy")
    body = body.where(~is_head).unionByName(repeats)

    layouts = {h: _header_columns(h, sep) for h in sorted({h for _, _, h in heads if h is not None})}
    width = max(map(len, layouts.values()), default=1)
    schema = StructType([StructField(f"c{i}", StringType()) for i in range(width)])
    rows = body.select(F.from_csv("__line", schema.simpleString(), {"sep": sep, "escape": '"'}).alias("__r"), "__header", "__path")

    def named(column: str) -> F.Column:
        value = F.lit(None).cast("string")
        for header, names in layouts.items():
            if column in names:
                field = F.coalesce(F.col(f"__r.c{names.index(column)}"), F.lit(""))
                value = F.when(F.col("__header") == header, clean_text(field, keep_blank=keep_blank)).otherwise(value)
        return value.alias(column)

    return rows.select(*[named(c) for c in columns], F.col("__path").alias(file_column))
