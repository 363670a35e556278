"""Text expressions: trimming, missing-value markers and pack-size removal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trailing run of bracketed groups, each holding only letters, marks,
# digits, underscores, white space or dots, with optional white space before
# each group; "(?U)" makes the classes Unicode-aware, so accented
# descriptions are handled ("Crème" counts as letters).  The run must reach the
# very end of the text ("\z"; "$" would also stop before a final newline).
# Possessive repeats keep a text with very many groups from filling the stack.
PACK_SIZE_PATTERN = r"(?U)(?:\s*+\([\p{L}\p{M}\p{Nd}_\s.]++\))++\z"

# The text that delivered files use for an unknown value.
MISSING_MARKER = "NA"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces; an empty result or the missing marker becomes null.

    This is how a delimited-text reader treats a text field by default."""
    t = F.trim(_col(c))
    return F.when((t == F.lit("")) | (t == F.lit(MISSING_MARKER)), F.lit(None).cast("string")).otherwise(t)


def clean_text(c: Column | str, keep_blank: bool = False) -> Column:
    """Trim spaces and turn the missing marker into null.

    With ``keep_blank`` an empty field stays ``''`` (and a stored null stays
    null); without it, empty text also becomes null."""
    if not keep_blank:
        return blank_to_null(c)
    t = F.trim(_col(c))
    return F.when(t == F.lit(MISSING_MARKER), F.lit(None).cast("string")).otherwise(t)


def strip_pack_size(c: Column | str) -> Column:
    """Remove the trailing bracketed pack-size groups of a description, so
    that pack sizes of one product compare equal.  Null stays null."""
    return F.regexp_replace(_col(c), PACK_SIZE_PATTERN, "")
