"""Delimited text: readers with declared schemas, and the cleaning rules of
delimited-text readers applied to stored tables.

Two conventions exist for text fields.  The usual one trims the value and
turns an empty field or the text ``NA`` into a missing value.  The other
keeps an empty field as ``''`` and only ``NA`` becomes missing; later filters
rely on the difference (a blank description is not a missing one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from basketwise.functions.text import clean_text
from basketwise.sources.text_files import POSITION, with_positions

PANEL_TEXT_COLUMNS = ("region", "income_band", "life_stage")
NAMES_TEXT_COLUMNS = ("vf_title", "long_desc")


def clean_text_columns(df: DataFrame, columns, keep_blank: bool = False) -> DataFrame:
    """Apply the delimited-text cleaning to the given string columns."""
    return df.withColumns({c: clean_text(c, keep_blank=keep_blank) for c in columns})


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    header: bool = True,
    keep_blank: bool = False,
) -> DataFrame:
    """Read delimited text under a declared schema.

    Every field is read as text first; text columns are cleaned as above and
    other columns are converted with ``try_cast`` so a bad value gives null
    instead of failing the job."""
    text_schema = StructType()
    for f in schema.fields:
        text_schema.add(f.name, StringType(), True)
    raw = (
        spark.read.option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .schema(text_schema)
        .csv(path)
    )
    # The CSV reader gives an empty field as null; text columns start from ''
    # so that ``keep_blank`` can tell it apart from the NA marker.
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, StringType):
            cols.append(clean_text(F.coalesce(F.col(f.name), F.lit("")), keep_blank=keep_blank).alias(f.name))
        else:
            cols.append(clean_text(f.name).try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def read_by_header(
    spark: SparkSession,
    path: str,
    schema: str,
    headers: dict[str, str] | None = None,
    keep_blank: bool = False,
    positions: bool = False,
) -> DataFrame:
    """Read comma-separated text whose header gives the order of the columns.

    ``schema`` lists the wanted columns; ``headers`` names those that the file
    calls otherwise (upper and lower case are the same).  Values are cleaned
    as in ``read_delimited``.  With ``positions`` each row keeps its place in
    the file for ``number_lines``."""
    raw = spark.read.options(header=True, quote='"', escape='"').csv(path)
    raw = with_positions(raw) if positions else raw
    columns = []
    for f in StructType.fromDDL(schema).fields:
        value = F.coalesce(F.col((headers or {}).get(f.name, f.name)), F.lit(""))
        is_text = isinstance(f.dataType, StringType)
        cleaned = clean_text(value, keep_blank=keep_blank and is_text)
        columns.append((cleaned if is_text else cleaned.try_cast(f.dataType)).alias(f.name))
    return raw.select(*columns, *(POSITION if positions else ()))


def clean_panel(panel: DataFrame) -> DataFrame:
    """The household panel as a delimited-text reader gives it: text columns
    trimmed, blank and ``NA`` as missing; numbers and row repeats unchanged."""
    return clean_text_columns(panel, PANEL_TEXT_COLUMNS, keep_blank=False).select(
        "panel_id", "panel_year", "region", "household_size", "income_band", "life_stage", "weight"
    )


def read_names_keep_blank(names: DataFrame) -> DataFrame:
    """Product names with blank descriptions kept as ``''``: titles and
    descriptions trimmed, ``NA`` as missing, a stored null stays null."""
    return clean_text_columns(names, NAMES_TEXT_COLUMNS, keep_blank=True).select(
        "product", "snapshot_year", "vf_title", "long_desc"
    )
