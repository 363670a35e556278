"""What the second delivery of a purchase file changed, reported as it arrives.

The stream's rows are deliveries with a file's whole text.  A file's first
delivery is remembered until the second comes, by a digest and the spend of each
line rather than by its text.  After ``WAIT_DAYS`` on the clock, by which a second
delivery must have come, it is forgotten.  The clock is that of arrival and not
that of ``delivered_at``: files that arrive late or in any order are compared all
the same, and which delivery came first is told by ``delivered_at`` alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from basketwise.sources.fixed_width import PURCHASE_LAYOUT, field_sql, record_text

DELIVERY_SCHEMA = "file_id bigint, file_name string, panel_year int, delivered_at timestamp, content string"
CORRECTION_SCHEMA = (
    "file_name string, panel_year int, lines_first bigint, lines_last bigint, changed bigint, added bigint, removed bigint, spend_change double"
)
WAIT_DAYS = 14
DAY_MS = 24 * 60 * 60 * 1000

EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"

REMEMBERED = "delivered_at timestamp, file_id bigint, digests binary, spend binary"


def text_lines(content: Column) -> Column:
    """Lines of a file's text; a last line feed or break starts no further line."""
    text = F.regexp_replace(content, r"\r\n|\r(?!\n)", "\n")
    text = F.when(text.endswith("\n"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)
    return F.when(F.coalesce(content, F.lit("")) == "", F.array().cast("array<string>")).otherwise(F.split(text, "\n", -1))


def with_line_values(deliveries: DataFrame) -> DataFrame:
    """Deliveries with a digest and the spend of each line instead of the text."""
    spent = next(f for f in PURCHASE_LAYOUT if f.name == "amtspent")
    lines = deliveries.withColumn("lines", F.transform(text_lines(F.col("content")), record_text)).drop("content")
    # As a record is parsed: by bytes if the line is ASCII, else by characters.
    ascii_bytes = F.transform("lines", lambda x: F.when(F.octet_length(x) == F.length(x), x.cast("binary")))
    lines = lines.withColumn("ascii", ascii_bytes)
    spend = F.expr(f"zip_with(lines, ascii, (__text, __bytes) -> coalesce({field_sql(spent)}, 0D))")
    return lines.select(
        "file_name", "panel_year", "delivered_at", "file_id", F.transform("lines", lambda x: F.xxhash64(x)).alias("digests"), spend.alias("spend")
    )


def changes(first: tuple[np.ndarray, np.ndarray], last: tuple[np.ndarray, np.ndarray]) -> tuple[int, int, int, int, int, float]:
    """Numbers of the corrections report from two deliveries' digests and spend."""
    n, m = len(first[0]), len(last[0])
    both = min(n, m)
    changed = int((first[0][:both] != last[0][:both]).sum())
    return n, m, changed, max(0, m - n), max(0, n - m), round(float(last[1].sum() - first[1].sum()), 2) + 0.0


def file_corrections(deliveries: DataFrame, wait_ms: int = WAIT_DAYS * DAY_MS) -> DataFrame:
    """A row for every file with a second delivery, from a stream of deliveries.

    Lines are compared by number as exact text without a trailing carriage return.
    ``changed`` counts numbers whose text differs, ``added`` and ``removed`` those
    that only the last or only the first has.  Of two deliveries, the one with the
    greater ``delivered_at`` (then ``file_id``) is the last."""

    def compare(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        known = list(state.get) if state.exists else None
        rows = []
        for batch in batches:
            for r in batch.itertuples():
                values = np.asarray(r.digests, "<i8"), np.asarray(r.spend, "<f8")
                if known is None:
                    known = [r.delivered_at, r.file_id, values[0].tobytes(), values[1].tobytes()]
                elif known[1] != r.file_id:  # else the same delivery once more
                    other = np.frombuffer(known[2], "<i8"), np.frombuffer(known[3], "<f8")
                    in_order = (known[0], known[1]) < (r.delivered_at, r.file_id)
                    rows.append((key[0], r.panel_year, *(changes(other, values) if in_order else changes(values, other))))
                    known = None
        if known is None:
            state.remove()
        else:
            state.update(tuple(known))
            state.setTimeoutDuration(wait_ms)
        if rows:
            yield pd.DataFrame(rows, columns=[f.split()[0] for f in CORRECTION_SCHEMA.split(", ")])

    return with_line_values(deliveries).groupBy("file_name").applyInPandasWithState(
        compare, CORRECTION_SCHEMA, REMEMBERED, "append", GroupStateTimeout.ProcessingTimeTimeout
    )


def start_corrections_stream(
    spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int | None = None, wait_ms: int = WAIT_DAYS * DAY_MS
) -> StreamingQuery:
    """Report corrections of the deliveries in ``landing`` (Parquet files) to ``out``
    until none is left.  A stopped run goes on from ``checkpoint``, which also keeps
    what is remembered between runs."""
    stream = spark.readStream.schema(DELIVERY_SCHEMA)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    writer = file_corrections(stream.parquet(landing), wait_ms).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    # A query that waits for a clock would go on with empty batches for ever.
    empty_batches = spark.conf.get(EMPTY_BATCHES)
    spark.conf.set(EMPTY_BATCHES, "false")
    try:
        return writer.trigger(availableNow=True).start(out)
    finally:
        spark.conf.set(EMPTY_BATCHES, empty_batches)


def read_corrections(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(CORRECTION_SCHEMA).parquet(out)
