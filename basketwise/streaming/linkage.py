"""Continuous linkage of arriving purchase lines to the household panel.

Raw lines ``(source_file, line_no, record)`` arrive as files in a landing
folder.  The streaming query drops positions it has already seen (streaming
``dropDuplicates`` keyed by ``(source_file, line_no)``, held in the state
store, so a copy arriving much later is still recognised), parses the rest, joins each line to the static panel of its year (null household matching
null panel id, as in the batch linkage) and appends the linked rows to a
Parquet table.  The file sink's commit log and the query checkpoint make
the appends exactly-once across restarts.

State: one key per distinct delivered line, spread over the shuffle
partitions.  The stream uses the RocksDB state store, so the state lives
off the JVM heap and on local disk, unless the session names another
provider; a restarted query keeps the provider recorded in its checkpoint.  The panel is a static side: broadcast when small,
otherwise a stream-static sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketwise.operators.joins import broadcast_if
from basketwise.plans.linkage import LINKED_COLUMNS, PANEL_COLUMNS
from basketwise.sources.fixed_width import parse_purchase_lines
from basketwise.streaming.incremental import LINE_SCHEMA, compiled_parsing


def linked_stream(lines: DataFrame, panel: DataFrame, small_panel: bool = True) -> DataFrame:
    """Streaming linked purchases: each first-seen line paired with every
    panel row of its year whose panel_id equals its hhdnum (null-safe)."""
    parsed = parse_purchase_lines(lines.dropDuplicates(["source_file", "line_no"]))
    p = broadcast_if(panel.select(*PANEL_COLUMNS), small_panel)
    joined = parsed.join(
        p, (parsed["year"] == p["panel_year"]) & parsed["hhdnum"].eqNullSafe(p["panel_id"]), "inner"
    )
    return joined.select(*LINKED_COLUMNS)


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_off_heap_state(spark: SparkSession) -> None:
    """The dedup state holds one key per line ever seen, too much for the
    default in-memory state store; use RocksDB unless the session already
    names a provider of its own."""
    current = spark.conf.get(STATE_STORE_CONF, DEFAULT_STATE_STORE)
    if current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)


def start_linkage_stream(
    spark: SparkSession,
    landing_path: str,
    panel: DataFrame,
    output_path: str,
    checkpoint_path: str,
    small_panel: bool = True,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the linkage stream; with ``available_now`` it processes what
    has landed and stops, otherwise it keeps running (every minute)."""
    _use_off_heap_state(spark)
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    linked = linked_stream(reader.parquet(landing_path), panel, small_panel)
    writer = (
        linked.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with compiled_parsing(spark):
        return writer.start()


def read_linked(spark: SparkSession, output_path: str) -> DataFrame:
    """The linked rows committed so far (the sink's commit log decides
    which files count, so a half-written batch is never read)."""
    return spark.read.parquet(output_path).select(*LINKED_COLUMNS)
