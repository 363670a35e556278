"""Incremental loading of delivered purchase files into the parsed table.

Deliveries land in a folder as files of raw lines ``(source_file, line_no,
record)``.  A Structured Streaming query picks up the landing files not yet
seen (its checkpoint remembers them), and each micro-batch:

1. keeps one row per ``(source_file, line_no)``;
2. drops the lines the table already holds, so a line delivered again adds
   nothing, while a source file may arrive in any number of landing files;
3. parses the rest, writes it to a fresh staging folder partitioned by
   ``source_file`` and makes it a part of the table by renaming that one folder.

So all lines of a batch appear at once: a reader sees a landed file whole or not
at all, however many data files it fills.  A run stopped before the rename
leaves nothing in the table; the next one takes up the interrupted batch from the
checkpoint.  A folder that cannot be renamed is an error, so the checkpoint never
passes lines that did not arrive.  The names of the loaded files stay with the
data, as its partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from basketwise.sources.fixed_width import PARSED_COLUMNS, parse_purchase_lines
from basketwise.streaming import files

# Raw delivered lines, as landed.
LINE_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("record", StringType()),
    ]
)

LINE_KEY = ["source_file", "line_no"]

STAGING = "_staging"
LOAD = "load="  # folders of the table, one for each batch


METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


@contextmanager
def compiled_parsing(spark: SparkSession) -> Iterator[None]:
    """Streams started inside parse at full speed.

    All fields of a line make one generated method, and Java only interprets
    methods above 8000 bytes.  With this limit Spark generates small ones instead.
    A stream keeps the settings that it was started with."""
    before = spark.conf.get(METHOD_LIMIT)
    spark.conf.set(METHOD_LIMIT, "8000")
    try:
        yield
    finally:
        spark.conf.set(METHOD_LIMIT, before)


def parsed_schema(spark: SparkSession) -> StructType:
    """Schema of the parsed purchase table (source_file as a string)."""
    empty = spark.createDataFrame([], LINE_SCHEMA)
    return parse_purchase_lines(empty).schema


def _loads(spark: SparkSession, table_path: str) -> list[str]:
    """Folders of the batches in the table."""
    return [d for d in files.list_dirs(spark, table_path) if d.startswith(LOAD)]


def read_loaded(spark: SparkSession, table_path: str) -> DataFrame:
    """The parsed purchase table; empty when nothing has been loaded yet."""
    schema = parsed_schema(spark)
    if not _loads(spark, table_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_path).select(*PARSED_COLUMNS)


def _held(loaded: DataFrame, extents: list[Row]) -> DataFrame:
    """Keys of the lines in ``loaded`` between the ``first`` and ``last`` of each file.

    Only the partitions and lines of these files are read."""
    delivered = F.lit(False)
    for r in extents:
        delivered |= (F.col("source_file") == r.source_file) & F.col("line_no").between(r.first, r.last)
    return loaded.where(delivered).select(*LINE_KEY)


def _new_lines(batch: DataFrame, loaded: DataFrame) -> DataFrame | None:
    """One row for each line of ``batch`` that is not in ``loaded``; None if there is none.

    Records are long, so those of a file delivered again are not read at all: if
    ``loaded`` has every number from the file's first to its last, nothing is new.
    Lines without a number or file name count as new each time."""
    extents = batch.groupBy("source_file").agg(
        F.min("line_no").alias("first"), F.max("line_no").alias("last"), F.count_if(F.col("line_no").isNull()).alias("unnumbered")
    ).collect()
    counts = _held(loaded, extents).groupBy("source_file").agg(F.count_distinct("line_no").alias("lines")).collect()
    lines = {r.source_file: r.lines for r in counts}
    rest = [r for r in extents if r.unnumbered or lines.get(r.source_file, 0) <= r.last - r.first]
    if not rest:
        return None
    whole = [r.source_file for r in extents if r not in rest]
    unread = batch.where(F.col("source_file").isNull() | ~F.col("source_file").isin(whole)) if whole else batch
    return unread.dropDuplicates(LINE_KEY).join(_held(loaded, rest), LINE_KEY, "left_anti")


def _commit_batch(spark: SparkSession, batch: DataFrame, table_path: str) -> None:
    # Parsing costs most, so only lines that are new get there.
    new = _new_lines(batch, read_loaded(spark, table_path)) if _loads(spark, table_path) else batch.dropDuplicates(LINE_KEY)
    if new is None:
        return
    load = uuid.uuid4().hex
    staging = f"{table_path}/{STAGING}/{load}"
    parse_purchase_lines(new).write.partitionBy("source_file").parquet(staging)
    # A batch without new lines has no partition and would leave an empty folder.
    if files.list_dirs(spark, staging) and not files.rename(spark, staging, f"{table_path}/{LOAD}{load}"):
        raise OSError(f"could not move {staging} to {table_path}")


def load_purchase_files(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load every landed line not loaded before into ``table_path`` and
    return the table.  Runs until the landing folder is drained, then stops
    (``availableNow``), so it can be scheduled like a batch job."""
    stream = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    lines = stream.parquet(landing_path)
    writer = (
        lines.writeStream.foreachBatch(lambda batch, _: _commit_batch(batch.sparkSession, batch, table_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
    )
    with compiled_parsing(spark):
        query = writer.start()
    query.awaitTermination()
    return read_loaded(spark, table_path)
