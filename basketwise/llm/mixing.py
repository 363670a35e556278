"""Mixing sources to target weights by hierarchical budgeting.

The corpus is a tree, by default domain, language, source.  A token budget flows
down it by the nodes' weights.  A node can take at most what its documents give
in ``max_epochs`` passes; what it cannot take goes to its siblings by weight,
and only if they are all full does the rest reach the level above.  Each leaf
then passes over its documents in seeded order, epoch by epoch, until its
budget is spent.

Only per-leaf totals are aggregated.  The last, partial epoch of a leaf is
described by one cut in its seeded order, so documents are chosen where they
lie and a source with a third of all rows is never gathered or sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketwise.llm.common import documents, stored, whole_text

WORD = r"[^\x20\x09-\x0D]+"
# Parts of a leaf's seeded order whose totals are summed before one of them is
# looked at document by document.
PARTS = 4096


@dataclass(frozen=True)
class Mix:
    """``weights`` maps a level's name to weights by node value; a value that
    is not named has weight 1, and siblings share by relative weight.  ``share``
    is the budget as a part of the tokens at hand."""

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    share: float = 1.0
    max_epochs: int = 2
    seed: int = 42


def text_domain(text: Column) -> Column:
    """Domain of a document by its form: note, article or book."""
    size = F.length(text)
    return F.when(size < 1000, "note").when(size < 10000, "article").otherwise("book")


# Even languages within each domain, and articles before notes and books.
DEFAULT_MIX = Mix(weights={"domain": {"article": 3.0, "book": 2.0}})


def _shared_out(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Add ``given``: each node's part of its parent's ``budget``.

    Siblings fill in the order of ``room / weight``.  As long as the next one
    is smaller than its share of what is left, it is full; the others share the
    rest by weight."""
    siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    before = siblings.orderBy(F.col("room") / F.col("weight"), "name").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("budget") - F.coalesce(F.sum("room").over(before), F.lit(0))
    weight_left = F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    nodes = nodes.withColumn("full", F.col("room") * weight_left <= F.col("weight") * left)
    taken = F.sum(F.when(F.col("full"), F.col("room")).otherwise(0)).over(siblings)
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0)).over(siblings)
    return nodes.withColumn("given", F.when(F.col("full"), F.col("room").cast("double")).otherwise((F.col("budget") - taken) * F.col("weight") / open_weight))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], mix: Mix) -> DataFrame:
    """Add ``budget`` in tokens to ``leaves``: the level columns and ``tokens``."""
    path: list[str] = []
    total = F.ceil(F.sum("tokens").over(Window.partitionBy(F.lit(0))) * mix.share)
    budgets = leaves.withColumn("budget", total.cast("double"))
    for level in levels:
        weight = F.lit(1.0)
        for value, w in mix.weights.get(level, {}).items():
            weight = F.when(F.col(level) == value, F.lit(float(w))).otherwise(weight)
        nodes = (
            budgets.groupBy(*path, level)
            .agg((F.sum("tokens") * mix.max_epochs).alias("room"), F.first("budget").alias("budget"))
            .withColumns({"weight": weight, "name": F.col(level)})
        )
        nodes = _shared_out(nodes, path).select(*path, level, "given")
        path.append(level)
        budgets = budgets.join(nodes, path).withColumn("budget", F.col("given")).drop("given")
    return budgets


def mix_sources(docs: DataFrame, mix: Mix = DEFAULT_MIX, levels: Mapping[str, Column] | None = None, tokens: Column | None = None) -> DataFrame:
    """The chosen documents as ``row``, one output row per epoch that uses it.

    Adds ``epoch`` (from 0), ``tokens`` and the tree's ``levels`` (name to
    expression; by default domain by length, ``lang``, ``source``).  ``tokens``
    counts a document's tokens, by default its words.  A null level value is a
    node of its own, named "".  The document that crosses the end of a leaf's
    budget is included, so a leaf exceeds it by less than one document.
    Documents without tokens cost nothing and follow their leaf's order; rows
    that share an id are chosen together.
    """
    text = whole_text()
    levels = levels or {"domain": text_domain(text), "lang": F.col("lang"), "source": F.col("source")}
    names = [f"level_{name}" for name in levels]
    mix = Mix({f"level_{k}": v for k, v in mix.weights.items()}, mix.share, mix.max_epochs, mix.seed)
    tokens = F.regexp_count(text, F.lit(WORD)) if tokens is None else tokens
    rows = docs.select(
        F.struct("*").alias("row"), F.col("doc_id"), tokens.cast("bigint").alias("tokens"),
        *[F.coalesce(v.cast("string"), F.lit("")).alias(n) for n, v in zip(names, levels.values(), strict=True)],
    )
    slim = stored(rows.drop("row"), "mixing_sizes")
    leaves = leaf_budgets(slim.groupBy(*names).agg(F.sum("tokens").alias("tokens")), names, mix)
    # Whole epochs take every document; the next one ends within ``rest`` tokens.
    leaves = leaves.withColumn("epochs", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1).cast("int"))
    leaves = stored(leaves.withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("epochs") * F.col("tokens"))).drop("tokens"), "mixing_budgets")

    place = F.xxhash64(F.lit(mix.seed), F.col("epochs"), F.col("doc_id"))
    part = F.pmod(F.shiftrightunsigned(place, 40), F.lit(PARTS))
    placed = slim.join(leaves, names).where("rest > 0.5").select(*names, "tokens", "rest", place.alias("place"), part.alias("part"))
    before = Window.partitionBy(*names).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(*names, "part").agg(F.sum("tokens").alias("size"), F.first("rest").alias("rest"))
    parts = parts.withColumn("earlier", F.coalesce(F.sum("size").over(before), F.lit(0)))
    # The part in which the budget ends, and the last document taken there.
    last = parts.where("earlier < rest and earlier + size >= rest").select(*names, "part", "earlier")
    so_far = F.sum("tokens").over(Window.partitionBy(*names, "part").orderBy("place")) - F.col("tokens")
    cuts = (
        placed.join(last, [*names, "part"]).withColumn("so_far", F.col("earlier") + so_far).where("so_far < rest")
        .groupBy(*names).agg(F.max("part").alias("cut_part"), F.max("place").alias("cut_place"))
    )
    # Stored, the plan has a known size, by which Spark decides whether to
    # broadcast it and so to leave the documents where they are.
    plan = stored(leaves.join(cuts, names, "left"), "mixing_plan")
    chosen = rows.join(plan, names).withColumns({"place": place, "part": part})
    in_last = F.col("cut_part").isNotNull() & ((F.col("part") < F.col("cut_part")) | ((F.col("part") == F.col("cut_part")) & (F.col("place") <= F.col("cut_place"))))
    uses = F.col("epochs") + F.when(in_last, 1).otherwise(0)
    chosen = chosen.withColumn("uses", uses).where("uses > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("uses") - 1)))
    return chosen.select("row", "epoch", "tokens", *[F.col(n).alias(k) for n, k in zip(names, levels, strict=True)])


def mixed_documents(docs: DataFrame, mix: Mix = DEFAULT_MIX) -> DataFrame:
    """``docs`` in the target mix, with the columns it came with; a document
    used in two epochs is there twice."""
    return mix_sources(docs, mix).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the target mix uses, and in which epochs."""
    return mix_sources(documents(spark, data_dir)).select("row.doc_id", "epoch", "tokens", "domain", "lang", "source")
