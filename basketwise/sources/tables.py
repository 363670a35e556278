"""Access to the panel's stored tables by name.

``PanelTables`` reads each table once per instance from ``<root>/<name>.parquet``
(or a folder of that name) and hands out the same lazy DataFrame, so that
Catalyst prunes columns and pushes filters into each scan.  It also answers
"is this table small enough to broadcast?" from the files' size and then a
bounded count, remembered per set of files for the application, so every
explicit broadcast in the jobs rests on a measured size.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Names of the stored tables a job may read.
PURCHASE_LINES = "purchase_lines"
SHOP_PURCHASES = "shop_purchases"
PANEL_HOUSEHOLDS = "panel_households"
NPM_SCORES = "npm_scores"
PRODUCT_MASTER = "product_master"
PRODUCT_NAMES = "product_names"
CATEGORY_RULES = "category_rules"
HIERARCHY_CODES = "hierarchy_codes"
EXCLUDED_PRODUCTS = "excluded_products"
EXCLUDED_SHOPS = "excluded_shops"


# Stored (compressed) size above which a table is never broadcast
# explicitly, whatever its row count.
MAX_BROADCAST_FILE_BYTES = 256 * 1024 * 1024

# Size checks already made in this application, keyed by the exact list of
# files read: a table whose files change is checked again.
_SIZE_CHECKS: dict[tuple, bool] = {}


class PanelTables:
    """Lazy, memoised readers for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, parsed_lines: str | None = None):
        """``parsed_lines`` optionally names a stored table of parsed lines
        that is already unique per (source_file, line_no), such as the one
        the incremental loader keeps; reports then start from it instead of
        parsing and deduplicating the raw lines again."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.parsed_lines_path = parsed_lines
        self._frames: dict[str, DataFrame] = {}
        self._bounded: dict[tuple[str, int], bool] = {}

    def path(self, name: str) -> str:
        candidate = f"{self.root}/{name}.parquet"
        if "://" in self.root or os.path.exists(candidate):
            return candidate
        return f"{self.root}/{name}"

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def size_in_bytes(self, name: str) -> int:
        """Spark's size estimate of the stored table, from file metadata
        only (no scan)."""
        stats = self.table(name)._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes()))

    def at_most(self, name: str, max_rows: int, max_bytes: int = MAX_BROADCAST_FILE_BYTES) -> bool:
        """True when the stored table has no more than ``max_rows`` rows.

        Tables whose files exceed ``max_bytes`` are not small, which needs no
        scan at all; only a table that is small on disk is counted, and then
        at most ``max_rows + 1`` of its rows are read."""
        key = (name, max_rows)
        if key not in self._bounded:
            files = tuple(sorted(self.table(name).inputFiles()))
            shared_key = (self.spark.sparkContext.applicationId, files, max_rows, max_bytes)
            if shared_key not in _SIZE_CHECKS:
                small = self.size_in_bytes(name) <= max_bytes
                if small:
                    small = self.table(name).limit(max_rows + 1).count() <= max_rows
                _SIZE_CHECKS[shared_key] = small
            self._bounded[key] = _SIZE_CHECKS[shared_key]
        return self._bounded[key]

    # Shorthands for the tables the jobs read.
    @property
    def purchase_lines(self) -> DataFrame:
        return self.table(PURCHASE_LINES)

    @property
    def shop_purchases(self) -> DataFrame:
        return self.table(SHOP_PURCHASES)

    @property
    def panel_households(self) -> DataFrame:
        return self.table(PANEL_HOUSEHOLDS)

    @property
    def npm_scores(self) -> DataFrame:
        return self.table(NPM_SCORES)

    @property
    def product_master(self) -> DataFrame:
        return self.table(PRODUCT_MASTER)

    @property
    def product_names(self) -> DataFrame:
        return self.table(PRODUCT_NAMES)

    @property
    def category_rules(self) -> DataFrame:
        return self.table(CATEGORY_RULES)

    @property
    def hierarchy_codes(self) -> DataFrame:
        return self.table(HIERARCHY_CODES)

    @property
    def excluded_products(self) -> DataFrame:
        return self.table(EXCLUDED_PRODUCTS)

    @property
    def excluded_shops(self) -> DataFrame:
        return self.table(EXCLUDED_SHOPS)
