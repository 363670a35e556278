"""Fixed-width purchase records.

A delivered purchase file is plain text, one purchase per line, each field
at a fixed character position.  ``parse_fixed_width`` turns a DataFrame of
lines into typed columns with one ``select`` of ``substring`` / ``trim`` /
guarded casts, so parsing is a narrow, codegen'd projection that needs no
shuffle and reads only the slices that later steps use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise.functions.numeric import DATE_TEXT, DECIMAL_TEXT, INTEGER_TEXT


@dataclass(frozen=True)
class FieldSpec:
    """One field of a fixed-width layout: 1-based start, width and kind.

    ``kind`` is one of ``bigint``, ``int`` (sign and digits only), ``double``
    (plain decimal), ``string`` (text, leading zeros kept), ``date``
    (yyyy-mm-dd) or ``filler`` (not output)."""

    name: str
    start: int
    width: int
    kind: str


# Layout of a purchase record file: name, 1-based start, width and type of
# each of the 28 fields in record order (234 characters; fillers unused).
PURCHASE_LAYOUT: tuple[FieldSpec, ...] = (
    FieldSpec("hhdnum", 1, 6, "bigint"),
    FieldSpec("null1", 7, 4, "filler"),
    FieldSpec("prodcode", 11, 6, "bigint"),
    FieldSpec("shopcode", 17, 3, "bigint"),
    FieldSpec("null2", 20, 8, "filler"),
    FieldSpec("weeknum", 28, 6, "int"),
    FieldSpec("daynum", 34, 1, "int"),
    FieldSpec("null3", 35, 13, "filler"),
    FieldSpec("barcode", 48, 17, "string"),
    FieldSpec("null4", 65, 21, "filler"),
    FieldSpec("pcksbought", 86, 8, "double"),
    FieldSpec("amtspent", 94, 8, "double"),
    FieldSpec("volume", 102, 11, "double"),
    FieldSpec("null5", 113, 13, "filler"),
    FieldSpec("grossupfact", 126, 11, "double"),
    FieldSpec("null6", 137, 8, "filler"),
    FieldSpec("promcode", 145, 4, "string"),
    FieldSpec("purchnum", 149, 7, "bigint"),
    FieldSpec("null7", 156, 36, "filler"),
    FieldSpec("validfield", 192, 3, "string"),
    FieldSpec("null8", 195, 6, "filler"),
    FieldSpec("area", 201, 4, "bigint"),
    FieldSpec("market", 205, 4, "bigint"),
    FieldSpec("mktsector", 209, 4, "bigint"),
    FieldSpec("submkt", 213, 4, "bigint"),
    FieldSpec("extended", 217, 4, "bigint"),
    FieldSpec("null9", 221, 4, "filler"),
    FieldSpec("purchdate", 225, 10, "date"),
)

RECORD_LENGTH = max(f.start + f.width - 1 for f in PURCHASE_LAYOUT)

PURCHASE_FIELDS: tuple[str, ...] = tuple(f.name for f in PURCHASE_LAYOUT if f.kind != "filler")

# Columns of a parsed purchase line, in order.
PARSED_COLUMNS: tuple[str, ...] = ("source_file", "line_no", "year") + PURCHASE_FIELDS

# Exactly four digits not touching other digits: the panel year of a file.
FILE_YEAR_PATTERN = r"(?<![0-9])([0-9]{4})(?![0-9])"


def record_text(record: Column | str = "record") -> Column:
    """The line without a trailing carriage return."""
    c = F.col(record) if isinstance(record, str) else record
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def _sql_quote(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _slice_sql(spec: FieldSpec) -> str:
    """One field's characters, trimmed of spaces.

    Delivered records are plain ASCII, where characters and bytes coincide;
    slicing the bytes is then a constant-time copy, while slicing text must
    walk the line to find each character position.  A line holding other
    characters is sliced as text, so positions always count characters."""
    fast = f"cast(substring(__bytes, {spec.start}, {spec.width}) AS STRING)"
    slow = f"substring(__text, {spec.start}, {spec.width})"
    return f"trim(CASE WHEN __bytes IS NOT NULL THEN {fast} ELSE {slow} END)"


def field_sql(spec: FieldSpec) -> str:
    """SQL expression of one field: trimmed, blank or NA as null, then typed
    behind a pattern check so bad text gives null.

    Numbers and dates are cast only when the trimmed slice has the right
    form (an integer is an optional sign and digits, a decimal is a plain
    number such as '2.50', '1.' or '.5'), which already excludes '' and 'NA';
    malformed text gives null without raising inside the cast, which would
    be far slower.  Each expression is kept small, as all fields compile
    into one generated method."""
    value = _slice_sql(spec)
    if spec.kind in ("bigint", "int"):
        return f"CASE WHEN {value} RLIKE {_sql_quote(INTEGER_TEXT)} THEN try_cast({value} AS {spec.kind.upper()}) END"
    if spec.kind == "double":
        return f"CASE WHEN {value} RLIKE {_sql_quote(DECIMAL_TEXT)} THEN try_cast({value} AS DOUBLE) END"
    if spec.kind == "date":
        return f"CASE WHEN {value} RLIKE {_sql_quote(DATE_TEXT)} THEN try_to_date({value}, 'yyyy-MM-dd') END"
    if spec.kind == "string":
        return f"nullif(nullif({value}, ''), 'NA')"
    raise ValueError(f"unknown field kind {spec.kind!r} for {spec.name}")


def _line_columns(record_col: str) -> dict[str, Column]:
    """``__text``: the line without a trailing carriage return; ``__bytes``:
    its bytes when the line is ASCII, else null."""
    text = record_text(record_col)
    ascii_line = F.octet_length(text) == F.length(text)
    return {"__text": text, "__bytes": F.when(ascii_line, text.cast("binary"))}


def year_from_file_name(source_file: Column | str = "source_file") -> Column:
    """The 4-digit year in a delivered file's name, as int (null if none)."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(c, FILE_YEAR_PATTERN, 1).try_cast("int")


def parse_fixed_width(
    lines: DataFrame,
    layout: tuple[FieldSpec, ...] = PURCHASE_LAYOUT,
    record_col: str = "record",
    keep: tuple[str, ...] = (),
    fields: tuple[str, ...] | None = None,
) -> DataFrame:
    """Slice each line into the layout's typed fields.

    ``keep`` lists columns of ``lines`` to carry in front of the fields;
    ``fields`` restricts the output to some fields (all non-filler fields by
    default).  A field wholly past the end of a short line is null, a field
    cut by the line's end keeps the characters present."""
    wanted = set(fields) if fields is not None else None
    exprs = [f"`{k}`" for k in keep]
    for spec in layout:
        if spec.kind == "filler" or (wanted is not None and spec.name not in wanted):
            continue
        exprs.append(f"{field_sql(spec)} AS `{spec.name}`")
    return lines.withColumns(_line_columns(record_col)).selectExpr(*exprs)


def parse_purchase_lines(lines: DataFrame, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Parsed purchase lines: source_file, line_no, year, then the fields.

    One output row per input row (repeats kept)."""
    with_year = lines.withColumn("year", year_from_file_name("source_file"))
    return parse_fixed_width(with_year, keep=("source_file", "line_no", "year"), fields=fields)
