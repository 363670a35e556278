"""Preparation of text corpora for training language models.

Each module is one operator with its own interface on DataFrames, and ends with
a job ``(spark, data_dir) -> DataFrame`` that applies it to the ``documents``
table (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``).
"""
