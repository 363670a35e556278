"""Incremental secret scans with a blob ledger.

A text version is a blob, known by its SHA-256.  The ledger remembers which
blobs were scanned under which version of the rules and what was found, so a
scan reads only blobs that are new, or that the current rules have not seen.
Findings are joined back to every path that holds the blob.

All work is column expressions.  Places of matches come from the lengths of the
text between them, so one pass of the pattern gives texts and places alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.llm.common import documents, whole_text
from basketwise.session import new_output_path


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a Java regular expression; a match counts if its group
    ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}+", 0, 32),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", 0, 1),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+", 0, 1),
)
RULES = BASE_RULES + MORE_RULES
RULES_VERSION = "1"

LEDGER = "blob string, rules_version string, findings array<struct<start: bigint, rank: int, kind: string, stop: bigint>>"


def _placed(pieces: Column) -> Column:
    """``(start, stop, counted)`` of matches from the text ``before`` each and its ``size``.

    An array that grows by one element is copied each time, so long lists are summed
    in blocks: first over the blocks, and then within each."""
    nothing = F.array().cast("array<struct<start: bigint, stop: bigint, counted: int>>")

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["before"]
        end = begin + x["size"]
        span = F.struct(begin.alias("start"), end.alias("stop"), x["counted"].alias("counted"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def within(block: Column, start: Column) -> Column:
        return F.aggregate(block, F.struct(start.alias("at"), nothing.alias("spans")), step)["spans"]

    zero = F.lit(0).cast("bigint")

    def cut(pieces: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(pieces))).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), F.size(pieces) - 1, size), lambda i: F.slice(pieces, i + 1, size))
        return F.when(F.size(pieces) > 0, blocks).otherwise(F.array())

    def joined(blocks: Column) -> Column:
        lengths = F.transform(blocks, lambda b: F.aggregate(b, zero, lambda n, x: n + x["before"] + x["size"]))
        starts = F.aggregate(lengths, F.array(zero), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))
        return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), within))

    # As the element of an array, a value is computed once however often it is used.
    return F.get(F.transform(F.transform(F.array(pieces), cut), joined), F.lit(0))


def _matches(text: Column, rule: Rule, rank: int) -> Column:
    """Array of ``(start, rank, kind, stop)`` in code points, by start."""
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern, -1), lambda x: F.length(x).cast("bigint"))
    found = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda x: F.length(x).cast("bigint"))
    counted = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    pieces = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("before"), found.alias("size"), counted.alias("counted"))
    spans = F.filter(_placed(pieces), lambda x: x["counted"] >= rule.least)
    as_finding = F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), x["stop"].alias("stop")))
    none = F.array().cast("array<struct<start: bigint, rank: int, kind: string, stop: bigint>>")
    return F.when(text.rlike(rule.pattern), as_finding).otherwise(none)


def findings(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All matches of all rules in ``text``, by start and then rule order."""
    return F.array_sort(F.concat(*[_matches(text, rule, i) for i, rule in enumerate(rules)]))


def scan_versions(versions: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES, rules_version: str = RULES_VERSION) -> DataFrame:
    """Every row of ``versions`` as ``row`` with its ``blob`` and ``findings``.

    ``ledger`` is a Parquet folder that this and later calls share; what is
    scanned now is appended to it before the result is read, so a stopped scan
    goes on where the ledger ends.  Without one, everything is scanned and a
    ledger is started in the shared folder.  Null text is the empty blob.  A
    null or repeated ``doc_id`` changes nothing, since blobs go by content.
    """
    spark = versions.sparkSession
    text = whole_text()
    ledger = ledger or new_output_path(spark, "blob_ledger")
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    seen = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules_version") == rules_version)

    blobs = versions.select(F.sha2(text, 256).alias("blob"), F.xxhash64("doc_id").alias("holder"), text.alias("text"))
    # One holder of each unseen blob is scanned.
    unseen = blobs.groupBy("blob").agg(F.min("holder").alias("holder")).join(seen.select("blob"), "blob", "left_anti")
    scanned = blobs.join(unseen, ["blob", "holder"], "left_semi").select("blob", findings(F.col("text"), rules).alias("findings")).dropDuplicates(["blob"])
    scanned.select("blob", F.lit(rules_version).alias("rules_version"), "findings").write.mode("append").parquet(ledger)

    known = spark.read.schema(LEDGER).parquet(ledger).where((F.col("rules_version") == rules_version) & (F.size("findings") > 0))
    known = known.dropDuplicates(["blob"]).select("blob", "findings")
    paths = versions.select(F.struct("*").alias("row"), F.sha2(text, 256).alias("blob"))
    return paths.join(known, "blob", "left").select("row", "blob", F.coalesce("findings", F.array().cast(known.schema["findings"].dataType)).alias("findings"))


def _of_rule(found: Column, rank: int) -> Column:
    return F.filter(found, lambda x: x["rank"] == rank)


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of secrets in every document."""
    # Taking the id alone first lets Spark leave the texts out of the join with the findings.
    scanned = scan_versions(documents(spark, data_dir).select("doc_id", "text")).select("row.doc_id", "findings")
    found = F.col("findings")
    base = F.filter(found, lambda x: x["rank"] < len(BASE_RULES))
    count = {f"n_{r.kind}": F.size(_of_rule(found, i)).cast("bigint") for i, r in enumerate(BASE_RULES)}
    return scanned.select(
        "doc_id", *[c.alias(n) for n, c in count.items()], F.sha2(_listed(base), 256).alias("base_sha256"), _listed(found).alias("spans")
    )
