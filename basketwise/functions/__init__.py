"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from basketwise.functions.numeric import (
    percent,
    round_half_even,
)
from basketwise.functions.sets import (
    concat_key,
    in_values,
    not_in_values,
    recode_values,
)
from basketwise.functions.text import (
    PACK_SIZE_PATTERN,
    blank_to_null,
    clean_text,
    strip_pack_size,
)

__all__ = [
    "PACK_SIZE_PATTERN",
    "blank_to_null",
    "clean_text",
    "concat_key",
    "in_values",
    "not_in_values",
    "percent",
    "recode_values",
    "round_half_even",
    "strip_pack_size",
]
