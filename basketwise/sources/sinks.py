"""Writers: Parquet stages and CSV export.

CSV output follows one export convention: a header line, a missing
value written as ``NA``, an empty text written as nothing, a field holding a
comma, double quote or line break wrapped in double quotes with inner quotes
doubled, and nothing trimmed.  The lines are built with column expressions
and numbered in sort order without funnelling rows through one task; only
the final write of a single file is one task, as a single file must be.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from basketwise.operators.dedup import ordered
from basketwise.session import ensure_checkpoint_dir

NULL_TEXT = "NA"
# Bits of monotonically_increasing_id that hold the row's place in its partition.
ROW_BITS = 33


def csv_field(c: Column, is_text: bool) -> Column:
    """One value as CSV text: null as NA, quoted when it must be."""
    s = c.cast("string") if not is_text else c
    quoted = F.concat(F.lit('"'), F.regexp_replace(s, '"', '""'), F.lit('"'))
    needs_quotes = s.rlike('[,"\r\n]')
    return F.when(s.isNull(), F.lit(NULL_TEXT)).when(needs_quotes, quoted).otherwise(s)


def csv_header(columns: Sequence[str]) -> str:
    return ",".join(columns)


def number_rows(df: DataFrame, order: Sequence[str], start: int = 1, name: str = "line_no") -> DataFrame:
    """Add consecutive numbers in sort order (ascending, nulls last).

    The sorted rows are checkpointed, then each sort partition's row count
    gives its offset; the offsets table has one row per partition, so no
    step gathers the data rows in one place."""
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*ordered(order)).withColumn("__id", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    tagged = tagged.withColumns(
        {"__part": F.shiftright(F.col("__id"), ROW_BITS), "__pos": F.col("__id").bitwiseAND((1 << ROW_BITS) - 1)}
    )
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.withColumn(
        "__offset",
        F.coalesce(F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("__size")
    # offsets has one row per sort partition.
    numbered = tagged.join(F.broadcast(offsets), "__part")
    return numbered.withColumn(name, (F.col("__offset") + F.col("__pos") + F.lit(start)).cast("bigint")).drop(
        "__id", "__part", "__pos", "__offset"
    )


def csv_line(df: DataFrame) -> Column:
    """A row of ``df`` as one CSV line."""
    fields = []
    for f in df.schema.fields:
        if not isinstance(f.dataType, (StringType, NumericType)) and f.dataType.typeName() != "boolean":
            fields.append(csv_field(F.col(f.name).cast("string"), True))
        else:
            fields.append(csv_field(F.col(f.name), isinstance(f.dataType, StringType)))
    return F.concat_ws(",", *fields)


def csv_lines(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``(line_no, line)``: the header as line 1, then one CSV line per row
    sorted by ``order`` (then by the remaining columns)."""
    body = number_rows(df, order, start=2).select("line_no", csv_line(df).alias("line"))
    spark = df.sparkSession
    header = spark.createDataFrame([(1, csv_header(df.columns))], "line_no bigint, line string")
    return header.unionByName(body)


def write_csv_file(df: DataFrame, order: Sequence[str], path: str) -> None:
    """Write ``df`` as one CSV file sorted by ``order``: the one task that must
    write it sorts the rows, on disk where they exceed its memory."""
    body = df.select("*", csv_line(df).alias("__line"), F.lit(1).alias("__part"))
    header = df.sparkSession.range(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields],
        F.lit(csv_header(df.columns)).alias("__line"), F.lit(0).alias("__part"),
    )
    rows = header.unionByName(body).repartition(1).sortWithinPartitions("__part", *ordered(order))
    rows.select("__line").write.mode("errorifexists").text(path)


def write_text_file(lines: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``(line_no, line)`` rows as text in line order.

    With ``single_file`` (the default) one task sorts the lines, on disk where
    they exceed its memory, and writes them as one file.  Otherwise each sorted
    partition is written in parallel as its own part file, and the part files
    in name order hold the lines in order."""
    if single_file:
        ordered_lines = lines.repartition(1).sortWithinPartitions("line_no")
    else:
        ordered_lines = lines.orderBy("line_no")
    ordered_lines.select("line").write.mode("errorifexists").text(path)
