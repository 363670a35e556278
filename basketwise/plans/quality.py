"""Purchase file quality: parsing, quarantine, redeliveries and late lines.

Bad lines are kept apart with a reason rather than silently lost; every
count here is one pass over the lines followed by a small aggregate.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.operators.joins import broadcast_if
from basketwise.plans.common import new_output_path, panel_small
from basketwise.sources.fixed_width import (
    PARSED_COLUMNS,
    RECORD_LENGTH,
    parse_fixed_width,
    parse_purchase_lines,
    record_text,
    year_from_file_name,
)
from basketwise.sources.tables import PanelTables

# Quarantine reasons, in the order they are tested; a line gets the first.
REASONS = ("short_line", "bad_household", "bad_product", "bad_date", "bad_quantity")

CHECK_FIELDS = ("hhdnum", "prodcode", "purchdate", "pcksbought", "amtspent")


def quarantine_reason(record: str = "record") -> F.Column:
    """The first failed check of a parsed line, null when it passes all."""
    short = F.length(record_text(record)) < RECORD_LENGTH
    return (
        F.when(short, F.lit("short_line"))
        .when(F.col("hhdnum").isNull(), F.lit("bad_household"))
        .when(F.col("prodcode").isNull(), F.lit("bad_product"))
        .when(F.col("purchdate").isNull(), F.lit("bad_date"))
        .when(F.col("pcksbought").isNull() | F.col("amtspent").isNull(), F.lit("bad_quantity"))
    )


def with_reason(lines: DataFrame, fields: tuple[str, ...] = CHECK_FIELDS, keep: tuple[str, ...] = ()) -> DataFrame:
    parsed = parse_fixed_width(lines, keep=("source_file", "line_no", "record") + keep, fields=fields)
    return parsed.withColumn("reason", quarantine_reason())


class ValidationRun(NamedTuple):
    valid: DataFrame
    quarantine: DataFrame


def run_validation(spark: SparkSession, lines: DataFrame, out_path: str) -> ValidationRun:
    """Store the valid lines as parsed rows and the quarantined lines with
    their reason, in one pass over the lines.

    One write, partitioned by ``outcome``: ``out_path/outcome=quarantine``
    is the quarantine table (reason and raw record) and
    ``out_path/outcome=valid`` the table of valid parsed lines; each folder
    is a complete Parquet table of its own, so the lines are written once
    instead of once per output."""
    parsed = parse_fixed_width(
        lines.withColumn("year", year_from_file_name("source_file")),
        keep=("source_file", "line_no", "year", "record"),
    ).withColumn("reason", quarantine_reason())
    bad = F.col("reason").isNotNull()
    tagged = parsed.withColumns(
        {
            "record": F.when(bad, F.col("record")),
            "outcome": F.when(bad, F.lit("quarantine")).otherwise(F.lit("valid")),
        }
    )
    tagged.write.mode("errorifexists").partitionBy("outcome").parquet(out_path)
    stored = spark.read.schema(tagged.schema).parquet(out_path)
    valid = stored.where(F.col("outcome") == "valid").select(*PARSED_COLUMNS)
    quarantine = stored.where(F.col("outcome") == "quarantine").select("source_file", "line_no", "reason", "record")
    return ValidationRun(valid, quarantine)


def delivery_copies(lines: DataFrame) -> DataFrame:
    """One row per delivered position with its record and number of copies."""
    return lines.groupBy("source_file", "line_no").agg(
        F.min("record").alias("record"), F.count(F.lit(1)).alias("copies")
    )


def late_lines_of(lines: DataFrame) -> DataFrame:
    """Distinct lines whose purchase date lies outside their file's year.

    Being late is a property of the line's text, and copies of a position
    carry the same text, so lines are filtered first and only the few late
    ones are deduplicated."""
    parsed = parse_purchase_lines(lines, ("purchdate", "hhdnum", "prodcode"))
    late = parsed.where(F.col("purchdate").isNotNull() & (F.year("purchdate") != F.col("year")))
    return late.dropDuplicates(["source_file", "line_no"]).select(
        "source_file", "line_no", "year", "purchdate", "hhdnum", "prodcode"
    )


def file_quality_of(lines: DataFrame, panel: DataFrame, small_panel: bool = True) -> DataFrame:
    """Per delivered file: stored rows, distinct lines, redeliveries, lines
    per quarantine reason, late lines and orphan lines.

    Each stored line is reduced to a few typed columns (reason, household,
    late) before positions are grouped, so the shuffle never carries the raw
    records."""
    tagged = with_reason(lines).withColumn("year", year_from_file_name("source_file"))
    late = F.coalesce(F.col("purchdate").isNotNull() & (F.year("purchdate") != F.col("year")), F.lit(False))
    positions = (
        tagged.select("source_file", "line_no", "year", "reason", "hhdnum", late.alias("late"))
        .groupBy("source_file", "line_no")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.first("year").alias("year"),
            F.first("reason").alias("reason"),
            F.first("hhdnum").alias("hhdnum"),
            F.first("late").alias("late"),
        )
    )
    keys = (
        panel.select(F.col("panel_year").alias("__py"), F.col("panel_id").alias("__pid"))
        .distinct()
        .withColumn("__in_panel", F.lit(True))
    )
    positions = positions.join(
        broadcast_if(keys, small_panel),
        (F.col("year") == F.col("__py")) & F.col("hhdnum").eqNullSafe(F.col("__pid")),
        "left",
    )
    aggs = [
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("lines"),
    ]
    aggs += [F.count_if(F.col("reason") == r).alias(r) for r in REASONS]
    aggs += [
        F.count_if(F.col("late")).alias("late"),
        F.count_if(F.col("__in_panel").isNull()).alias("orphan"),
    ]
    out = positions.groupBy("source_file").agg(*aggs)
    return out.select(
        "source_file",
        F.col("n_rows").cast("bigint"),
        F.col("lines").cast("bigint"),
        (F.col("n_rows") - F.col("lines")).cast("bigint").alias("redelivered"),
        *[F.col(r).cast("bigint") for r in REASONS],
        F.col("late").cast("bigint"),
        F.col("orphan").cast("bigint"),
    )


# Jobs ---------------------------------------------------------------------


def parse_purchase_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered purchase line sliced into typed fields."""
    return parse_purchase_lines(PanelTables(spark, data_dir).purchase_lines)


def validate_purchase_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines with their reason; the valid parsed lines are stored
    beside them for the steps that follow."""
    t = PanelTables(spark, data_dir)
    return run_validation(spark, t.purchase_lines, new_output_path(spark, "validation")).quarantine


def dedupe_purchase_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered position with its number of copies."""
    return delivery_copies(PanelTables(spark, data_dir).purchase_lines)


def late_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of a year's file dated in another year."""
    return late_lines_of(PanelTables(spark, data_dir).purchase_lines)


def purchase_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file line counts, redeliveries, quarantine reasons, late and orphan lines."""
    t = PanelTables(spark, data_dir)
    return file_quality_of(t.purchase_lines, t.panel_households, panel_small(t))
