"""basketwise: household purchase-panel analytics on Apache Spark.

The package turns delivered purchase files, a household panel, a
nutrient-profile score history, a product master, category rules and code
lookups into linked purchase tables, a classified product catalogue, audit
lists and spend summaries.  Every job is a composition of DataFrame
transformations, so Catalyst plans, prunes and pushes down the work and the
same code runs on a laptop or on a cluster.

Layout:

* ``functions``  column expressions (parsing, text cleaning, rounding, ...)
* ``sources``    readers and writers: fixed-width text, delimited text,
                 Parquet tables, CSV export, incremental file loading
* ``operators``  reusable table operations: null-safe joins, top-1 per key,
                 neighbour conflicts, rule matching, count tables
* ``plans``      the jobs themselves, one function per result table
* ``streaming``  continuous linkage and incremental score merging
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
