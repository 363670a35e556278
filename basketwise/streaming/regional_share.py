"""Weekly HFSS spend share per region, kept current while purchase files arrive.

What each file adds to a week and region is stored, so a later delivery of the file
can replace all of it.  The latest delivery counts, in whatever order they arrive;
taking one up again changes nothing, so a stopped run may repeat its last batch.

Each batch writes a whole new version of two tables below one folder: ``files`` (what
each file adds) and ``shares`` (the report).  Readers see fully written versions only.
Both are sums per week and region, far smaller than the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketwise.plans.common import latest_scores, spend_share_measures, total, weighted_spend
from basketwise.sources.fixed_width import parse_fixed_width
from basketwise.streaming import files
from basketwise.streaming.corrections import DELIVERY_SCHEMA, text_lines

DELIVERY = ("file_name", "panel_year", "delivered_at", "file_id")
MEASURES = ("weighted_spend", "scored_spend", "hfss_spend")
SUMS_SCHEMA = "weeknum int, region string, lines bigint, " + ", ".join(f"{m} double" for m in MEASURES)
FILES_SCHEMA = f"file_name string, delivered_at timestamp, file_id bigint, {SUMS_SCHEMA}"
SHARES_SCHEMA = f"{SUMS_SCHEMA}, hfss_share double"


def delivery_sums(deliveries: DataFrame, regions: DataFrame, flags: DataFrame) -> DataFrame:
    """What each delivery adds to each week and region, and a row without a week for
    every delivery, so that one without usable lines replaces an earlier one too.

    ``arrival`` tells apart copies of one delivery that arrive together."""
    # The null at the end of the lines becomes the row without a week.
    lines = deliveries.withColumn("arrival", F.monotonically_increasing_id()).select(
        *DELIVERY, "arrival", F.explode(F.array_append(text_lines(F.col("content")), F.lit(None).cast("string"))).alias("record")
    )
    lines = lines.withColumn("is_line", F.col("record").isNotNull())
    parsed = parse_fixed_width(lines, keep=(*DELIVERY, "arrival", "is_line"), fields=("hhdnum", "prodcode", "weeknum", "amtspent", "grossupfact"))
    same_household = (F.col("panel_year") == F.col("__ry")) & F.col("hhdnum").eqNullSafe(F.col("__rid"))
    placed = parsed.join(regions, same_household, "left").where("not is_line or (weeknum is not null and __ry is not null)")
    flagged = placed.join(flags, F.col("prodcode") == F.col("__product"), "left")
    return flagged.groupBy(
        "file_name", "delivered_at", "file_id", "arrival", "weeknum", F.when(F.col("is_line"), F.col("region")).alias("region")
    ).agg(F.sum(F.col("is_line").cast("bigint")).alias("lines"), *spend_share_measures(weighted_spend(), F.col("hfss"))).drop("hfss_share")


def latest_deliveries(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """The rows of each file's latest delivery, among those stored and arrived."""
    both = stored.withColumn("arrival", F.lit(-1).cast("bigint")).unionByName(arrived)
    delivery = F.struct("delivered_at", "file_id", "arrival")
    last = F.max(delivery).over(Window.partitionBy("file_name"))
    return both.withColumn("last", last).where(delivery == F.col("last")).drop("last", "arrival")


def regional_shares(file_sums: DataFrame) -> DataFrame:
    sums = file_sums.where("weeknum is not null").groupBy("weeknum", "region").agg(F.sum("lines").alias("lines"), *[total(F.col(m)).alias(m) for m in MEASURES])
    return sums.withColumn("hfss_share", F.col("hfss_spend") / F.nullif("scored_spend", F.lit(0.0)))


def start_regional_share_stream(
    spark: SparkSession, landing: str, panel: DataFrame, scores: DataFrame, table: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Take up the deliveries in ``landing`` (Parquet files) until none is left.

    ``panel`` has ``(panel_year, panel_id, region)``: of a household's regions the first
    by name counts, and lines without a household number belong to panel rows without
    one.  ``scores`` is a score history, whose latest flag of a product counts."""
    households = panel.groupBy(F.col("panel_year").alias("__ry"), F.col("panel_id").alias("__rid")).agg(F.min("region").alias("region"))
    flags = latest_scores(scores).select(F.col("product").alias("__product"), "hfss")
    # Stored once, so that batches don't derive them again and Spark knows their sizes.
    lookups = []
    for name, df in (("regions", households), ("flags", flags)):
        path = files.new_version_path(spark, f"{table}/{name}")
        df.write.parquet(path)
        lookups.append(spark.read.schema(df.schema).parquet(path))

    def take_up(batch: DataFrame, _: int) -> None:
        stored = files.read_latest_version(spark, f"{table}/files", FILES_SCHEMA)
        path = files.new_version_path(spark, f"{table}/files")
        latest_deliveries(stored, delivery_sums(batch, *lookups)).write.parquet(path)
        current = spark.read.schema(FILES_SCHEMA).parquet(path)
        regional_shares(current).write.parquet(files.new_version_path(spark, f"{table}/shares"))

    stream = spark.readStream.schema(DELIVERY_SCHEMA)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    writer = stream.parquet(landing).writeStream.foreachBatch(take_up).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def read_regional_share(spark: SparkSession, table: str) -> DataFrame:
    """The report over all deliveries taken up so far."""
    return files.read_latest_version(spark, f"{table}/shares", SHARES_SCHEMA)
