"""The jobs: one function per result table.

Each public job takes ``(spark, data_dir)``, reads the panel tables under
``data_dir`` and returns a lazy DataFrame.  The table-level building blocks
they compose (``linked_lines``, ``classified_catalogue_of``, ...) take and
return DataFrames and can be chained with ``DataFrame.transform``.
"""
