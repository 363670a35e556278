"""Document fingerprints from randomised lexicons (I-Match).

Terms that many documents have say little about one, and terms that hardly any
other has change with every edit; the lexicon is the band of document frequencies
between.  A document's lexicon terms are made distinct and sorted, and hashed once
for each of several random parts of the lexicon.  An edit changes only the
hashes of parts that hold a changed term, so the share of equal hashes tells how
much two documents have in common.

Parts come in several sizes, since a part tells most when it holds one or two
of a document's terms; ``likeness`` goes by the size that tells most.

Document frequencies are counted for every term.  Only so many terms can be in more
than a given part of all documents, so the lexicon stays small however many
documents there are, and a bit map of it travels with the plan.

Where lexicon terms are but a few of a document's, as in a text that very many
documents hold, they say nothing about the rest.  So all terms are hashed in the
same way beside them, and two documents are compared by lexicon terms only if
these say enough about both.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.llm.common import documents, keyed_texts, same_row, stored
from basketwise.sources.sinks import number_rows

BAND = (1e-4, 0.02)  # part of all documents that a lexicon term is in
TELLING = 0.25  # part of a document's terms that must be in the lexicon to speak for it
BITS_PER_TERM = 16  # of the bit map; one term in so many passes for a lexicon term
SIZES = (8, 24, 72, 216, 648, 1944)  # a part holds one term in so many
PARTS = 8  # of each size

NO_TERMS = 42  # what the hash function makes of an empty array

ROW = ["doc_id", "text_key"]


def terms(text: Column) -> Column:
    """Distinct hashed terms: words in lower case."""
    words = F.split(F.lower(text), r"[\x20\x09-\x0D]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> Column:
    """Bit map of the terms whose document frequency lies in ``band``, as a constant
    array of 64-bit words; a term in one document only is never in.

    Documents have so many terms on average; at most that number divided by the
    band's lower end are in the lexicon."""
    total = docs.count()
    counts = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    inside = counts.where(F.col("count").between(max(2.0, band[0] * total), max(2.0, band[1] * total)))
    found = inside.select("term").toArrow()["term"].to_numpy()
    size = 1 << max(6, int(BITS_PER_TERM * len(found)).bit_length())
    bits = np.zeros(size, np.uint8)
    bits[found % size] = 1
    words = np.packbits(bits, bitorder="little").view("<i8")
    return F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")


def in_lexicon(term: Column, known: Column) -> Column:
    place = F.pmod(term, F.size(known).cast("bigint") * 64)
    return F.getbit(F.get(known, F.shiftright(place, 6).cast("int")), place.bitwiseAND(63).cast("int")) == 1


def with_part_hashes(docs: DataFrame, found: str, name: str) -> DataFrame:
    """Add ``name``: one 16-bit hash of the sorted terms ``found`` in each part, null
    where none is."""

    def of_size(size: int) -> Column:
        return F.filter(found, lambda t: F.pmod(t, F.lit(size)) < PARTS)

    numbered = docs.withColumns({f"__{size}": of_size(size) for size in SIZES})

    def of_part(size: int, part: int) -> Column:
        own = F.filter(f"__{size}", lambda t: F.pmod(t, F.lit(size)) == part)
        return F.shiftright(F.nullif(F.xxhash64(own), F.lit(NO_TERMS)), 48).cast("smallint")

    hashes = F.array(*[of_part(size, part) for size in SIZES for part in range(PARTS)])
    return numbered.withColumn(name, hashes).drop(*[f"__{size}" for size in SIZES])


def printed(prints: Column) -> Column:
    """Fingerprint as text: four hex digits a part, or a dash; lexicon terms first."""
    digits = F.transform(F.concat(prints["chosen"], prints["every"]), lambda h: F.coalesce(F.lower(F.lpad(F.hex(h.cast("bigint").bitwiseAND(0xFFFF)), 4, "0")), F.lit("-")))
    return F.array_join(digits, ":")


def equal_parts(a: Column, b: Column) -> Column:
    """Share of equal hashes, 0 to 1, among parts of the size that tells most:
    at least half of that size's parts must hold a term of either document."""
    found = []
    for i in range(len(SIZES)):
        pairs = [(F.get(a, i * PARTS + k), F.get(b, i * PARTS + k)) for k in range(PARTS)]
        equal = sum((F.coalesce(x == y, F.lit(False)).cast("int") for x, y in pairs), F.lit(0))
        used = sum(((x.isNotNull() | y.isNotNull()).cast("int") for x, y in pairs), F.lit(0))
        found.append(F.when(used >= PARTS // 2, equal / used))
    return F.coalesce(F.greatest(*found), F.lit(0.0))


def likeness(a: Column, b: Column) -> Column:
    """How much two fingerprints have in common, 0 to 1."""
    by_lexicon = a["telling"] & b["telling"]
    return F.when(a == b, 1.0).when(by_lexicon, equal_parts(a["chosen"], b["chosen"])).otherwise(equal_parts(a["every"], b["every"]))


def with_fingerprints(docs: DataFrame, known: Column, name: str) -> DataFrame:
    """``docs`` with the fingerprint ``name`` of its ``text`` by the lexicon ``known``:
    hashes of its lexicon terms (``chosen``) and of all (``every``), and whether the
    first are ``telling``."""
    docs = docs.withColumn("__every", F.array_sort(terms(F.col("text")))).withColumn("__chosen", F.filter("__every", lambda t: in_lexicon(t, known)))
    docs = with_part_hashes(with_part_hashes(docs, "__chosen", "__a"), "__every", "__b")
    telling = F.size("__chosen") >= F.size("__every") * TELLING
    return docs.withColumn(name, F.struct(F.col("__a").alias("chosen"), F.col("__b").alias("every"), telling.alias("telling"))).drop("__every", "__chosen", "__a", "__b")


def with_edits(docs: DataFrame) -> DataFrame:
    """``docs`` in order of id, each with a text that was changed at its end.

    Adds ``place``, ``next_place``, ``n_chars`` and ``edited``: the text whose
    last quarter gives way to the beginning of the next document's.  The last
    document is followed by the first.  Repeated rows have one place.
    """
    sizes = docs.select(*ROW, F.length("text").alias("n_chars")).distinct()
    order = stored(number_rows(sizes, ROW, name="place"), "document_order")
    total = order.count()
    order = order.withColumn("next_place", F.col("place") % total + 1)
    donors = order.select(F.col("place").alias("next_place"), F.col("doc_id").alias("donor_id"), F.col("text_key").alias("donor_key"))
    donors = order.join(donors, "next_place").withColumn("taken", F.floor(F.col("n_chars") / 4).cast("int"))
    heads = docs.join(donors, docs["doc_id"].eqNullSafe(donors["donor_id"]) & (docs["text_key"] == donors["donor_key"]))
    # A repeated row gives its beginning once.
    heads = heads.select(donors["doc_id"], donors["text_key"], "place", "next_place", "n_chars", "taken", F.substring("text", F.lit(1), F.col("taken")).alias("head")).dropDuplicates(["place"])
    kept = F.substring("text", F.lit(1), F.col("n_chars") - F.col("taken"))
    return docs.join(heads, same_row(docs, heads)).select(docs["*"], "place", "next_place", F.col("n_chars").cast("bigint").alias("n_chars"), F.concat(kept, F.col("head")).alias("edited"))


def compare_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint of every row and how well it tells an edit from another text.

    ``near_edited`` is its likeness to the same text with a changed end,
    ``near_next`` that to the next document.  Null texts are empty; empty texts
    have equal fingerprints without any hash.
    """
    docs = keyed_texts(docs)
    known = lexicon(docs)
    own = with_fingerprints(with_edits(docs), known, "own")
    edits = own.select(*ROW, "place", "next_place", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "own", F.col("edited").alias("text"))
    both = stored(with_fingerprints(edits, known, "changed").drop("text"), "term_fingerprints")
    following = both.select(F.col("place").alias("next_place"), F.col("own").alias("next_own")).dropDuplicates(["next_place"])
    return both.join(following, "next_place").select(
        "doc_id", "n_chars", "edited_sha256", printed(F.col("own")).alias("fingerprint"), printed(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("next_own")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy of it."""
    return compare_fingerprints(documents(spark, data_dir))
