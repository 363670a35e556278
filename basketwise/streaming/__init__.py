"""Incremental and continuous jobs: loading delivered purchase files
exactly once, linking arriving purchase lines to the panel as a stream, and
merging score deliveries into a stored current-score table."""

from basketwise.streaming.incremental import load_purchase_files, read_loaded
from basketwise.streaming.linkage import linked_stream, read_linked, start_linkage_stream
from basketwise.streaming.score_merge import merge_delivery, merged_scores, read_current_scores

__all__ = [
    "linked_stream",
    "load_purchase_files",
    "merge_delivery",
    "merged_scores",
    "read_current_scores",
    "read_linked",
    "read_loaded",
    "start_linkage_stream",
]
