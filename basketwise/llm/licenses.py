"""License scans by diagonal voting.

Each template is a known notice.  All rolling ``GRAM`` word sequences of all
documents are joined to the places where templates have the same words.  A hit
votes for a diagonal: document place minus template place.  Hits on one diagonal,
or on neighbouring ones where a few words were put in or left out, belong to one
copy of the notice, which counts if enough of the template's words lie under it.

The templates are a short list in the code, so the join broadcasts them; only
hits leave the task that reads a document.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketwise.llm.common import documents, keyed_texts, same_row

ROW = ["doc_id", "text_key"]
GRAM = 3
DRIFT = 3  # diagonals this far apart still are neighbours
LEAST_COVERED = 0.8  # part of a template's words that a copy must have

# Words are runs of letters and digits, and all characters beyond ASCII count as letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that name a license wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Notices in common use: label, text, and the words in it that tell it from its like.
TEMPLATES = (
    ("0bsd", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.", "hereby granted"),
    ("agpl-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3", "either version 3"),
    ("agpl-3.0", "licensed under the GNU Affero General Public License, version 3", "License, version 3"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at", ""),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", ""),
    ("bsl-1.0", "Distributed under the Boost Software License, Version 1.0", "License, Version 1.0"),
    ("cc0-1.0", "To the extent possible under law, the author has dedicated all copyright and related and neighboring rights to this work to the public domain", "neighboring rights"),
    ("cc-by-3.0", "licensed under a Creative Commons Attribution 3.0 Unported License", "Attribution 3.0"),
    ("cc-by-3.0", "Licensed under CC BY 3.0", "CC BY 3.0"),
    ("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License", "Attribution 4.0"),
    ("cc-by-4.0", "Licensed under CC BY 4.0", "CC BY 4.0"),
    ("cc-by-nc-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "Attribution-NonCommercial 4.0"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", "BY-NC 4.0"),
    ("cc-by-nd-4.0", "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License", "Attribution-NoDerivatives 4.0"),
    ("cc-by-nd-4.0", "Licensed under CC BY-ND 4.0", "BY-ND 4.0"),
    ("cc-by-sa-3.0", "licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License", "Attribution-ShareAlike 3.0"),
    ("cc-by-sa-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "Attribution-ShareAlike 4.0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", "BY-SA 4.0"),
    ("epl-2.0", "made available under the terms of the Eclipse Public License 2.0", "License 2.0"),
    ("gfdl", "under the terms of the GNU Free Documentation License", "GNU Free Documentation"),
    ("gpl", "under the terms of the GNU General Public License as published by the Free Software Foundation", "GNU General Public"),
    ("gpl-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2", "either version 2"),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2", "License, version 2"),
    ("gpl-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3", "either version 3"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3", "License, version 3"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", "GNU Lesser General"),
    ("mit", "Released under the MIT License", "the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", ""),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "License, v. 2.0"),
    ("ofl-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1", "License, Version 1.1"),
    ("unlicense", "This is free and unencumbered software released into the public domain", ""),
)


def words(text: Column) -> Column:
    """Words of ``text`` with A-Z in lower case."""
    # Splitting is several times faster than extracting one word after another.
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), BETWEEN_WORDS), "")


def grams(texts: DataFrame, kept: list[str], at: str, size: int = GRAM) -> DataFrame:
    """Hash of every ``size`` consecutive ``words``, as ``gram``, with its place ``at``
    and the columns ``kept``.  Rows are hashed in compiled code, unlike array elements."""
    # Without "outer", Spark finds the words twice: first to leave out texts that have none.
    each = texts.select(*kept, "words", F.posexplode_outer("words").alias(at, "word"))
    gram = F.xxhash64("word", *[F.get("words", F.col(at) + k) for k in range(1, size)])
    return each.where(F.col(at) <= F.size("words") - size).select(*kept, at, gram.alias("gram"))


def template_places(spark: SparkSession, templates: tuple[tuple[str, str, str], ...] = TEMPLATES) -> DataFrame:
    """Word sequences of all templates with their places; ``needed`` are the places of
    the sequences that hold the telling words."""
    rows = [(i, *t) for i, t in enumerate(templates)]
    listed = spark.createDataFrame(rows, "template int, label string, text string, telling string")
    listed = listed.withColumns({"words": words(F.col("text")), "telling": words(F.col("telling"))})
    size = F.size("telling")
    starts = F.filter(F.sequence(F.lit(0), F.size("words") - F.greatest(size, F.lit(1))), lambda i: F.slice("words", i + 1, size) == F.col("telling"))
    first = F.least(F.element_at(starts, -1), F.size("words") - GRAM)
    needed = F.when(size > 0, F.sequence(first, first + F.greatest(size - GRAM, F.lit(0)))).otherwise(F.array().cast("array<int>"))
    listed = listed.withColumns({"template_words": F.size("words"), "needed": needed})
    return grams(listed, ["template", "label", "template_words", "needed"], "template_at")


def license_copies(docs: DataFrame, templates: tuple[tuple[str, str, str], ...] = TEMPLATES) -> DataFrame:
    """Copies of templates in ``(doc_id, text_key, words)`` rows: ``label``, first and
    last word, and the part of the template that is ``covered``.

    A copy must have the template's telling words unchanged, and of copies that
    overlap, only the one with the most words in common counts."""
    known = F.broadcast(template_places(docs.sparkSession, templates))  # as long as the list above
    template = ["template", "label", "template_words", "needed"]
    hits = grams(docs, ROW, "at").join(known, "gram")
    hits = hits.withColumn("diagonal", F.col("at") - F.col("template_at"))
    votes = hits.groupBy(*ROW, *template, "diagonal").agg(F.collect_set("template_at").alias("places"), F.min("at").alias("first"), F.max("at").alias("last"))
    by_diagonal = Window.partitionBy(*ROW, "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > DRIFT, F.lit(True))
    merged = votes.withColumn("copy", F.sum(apart.cast("int")).over(by_diagonal))
    copies = merged.groupBy(*ROW, *template, "copy").agg(
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"), F.min("first").alias("first"), (F.max("last") + GRAM - 1).alias("last")
    )
    under = F.size(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + GRAM - 1)))))
    # A span much longer than the template is scattered words, not a copy.
    whole = F.col("last") - F.col("first") + 1 <= F.col("template_words") * (2 - LEAST_COVERED) + DRIFT
    telling = F.size(F.array_except("needed", "places")) == 0
    copies = copies.withColumns({"under": under, "covered": under / F.col("template_words")}).where(whole & telling & (F.col("covered") >= LEAST_COVERED))

    by_place = Window.partitionBy(*ROW).orderBy("first", "last", "template")
    reached = F.max("last").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    spots = copies.withColumn("__new", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int")).withColumn("spot", F.sum("__new").over(by_place))
    best = F.max_by(F.struct("label", "first", "last", "covered"), F.struct("under", "covered", "template"))
    return spots.groupBy(*ROW, "spot").agg(best.alias("copy")).select(*ROW, "copy.*")


def phrase_places(found: Column, phrase: str) -> Column:
    """Places (from 0) where the words of ``phrase`` stand in a row."""
    parts = phrase.split()

    def here(i: Column) -> Column:
        same = F.lit(True)
        for k, part in enumerate(parts):
            same = same & F.coalesce(F.get(found, i + k) == part, F.lit(False))
        return same

    # Most documents lack one of the words, which is quickly told.
    possible = reduce(and_, [F.array_contains(found, part) for part in parts])
    none = F.array().cast("array<int>")
    return F.when(possible, F.filter(F.sequence(F.lit(0), F.size(found)), here)).otherwise(none)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id`` of every row with its phrases and notices.

    Phrases give ``n_base``, ``first_word``, ``last_word`` and ``base_labels``;
    ``labels`` adds those of notices, and ``score`` is the best cover of a
    notice, or 1 with any phrase.  Null and empty texts have no words, no labels
    and score 0; repeated rows are scanned one by one.
    """
    rows = keyed_texts(docs).select(*ROW, words(F.col("text")).alias("words"))
    places = {label: phrase_places(F.col("words"), phrase) for phrase, label in PHRASES.items()}
    scanned = rows.select("*", *[p.alias(f"at_{i}") for i, p in enumerate(places.values())])
    at = [F.col(f"at_{i}") for i in range(len(places))]
    every = F.concat(*at)
    labels = F.array_compact(F.array(*[F.when(F.size(a) > 0, label) for a, label in zip(at, places, strict=True)]))
    summary = scanned.select(
        *ROW, F.size("words").cast("bigint").alias("n_words"), F.size(every).cast("bigint").alias("n_base"),
        F.array_min(every).cast("bigint").alias("first_word"), F.array_max(every).cast("bigint").alias("last_word"), labels.alias("phrases"),
    )
    copies = license_copies(rows).groupBy(*ROW).agg(F.collect_set("label").alias("notices"), F.max("covered").alias("covered"))
    return summary.join(copies, same_row(summary, copies), "left").select(
        summary["doc_id"], "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort("phrases"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrases", F.coalesce("notices", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("covered", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(documents(spark, data_dir).select("doc_id", "text"))
