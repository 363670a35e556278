"""Reusable table operations, each a composition of DataFrame operators."""

from basketwise.operators.dedup import (
    adjacent_conflicts,
    distinct_keep_first,
    duplicate_groups,
    group_conflicts,
    latest_per_key,
    ordered,
)
from basketwise.operators.joins import (
    broadcast_if,
    decode_codes,
    join_null_safe,
    membership_flag,
)
from basketwise.operators.rules import match_most_specific_rule, unmatched_rules
from basketwise.operators.summaries import dense_crosstab, flag_share_by, frequency_table

__all__ = [
    "adjacent_conflicts",
    "broadcast_if",
    "decode_codes",
    "dense_crosstab",
    "distinct_keep_first",
    "duplicate_groups",
    "flag_share_by",
    "frequency_table",
    "group_conflicts",
    "join_null_safe",
    "latest_per_key",
    "match_most_specific_rule",
    "membership_flag",
    "ordered",
    "unmatched_rules",
]
