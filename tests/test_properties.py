"""Property tests: generated inputs checked against brute-force Python
versions of the same rules, and exact round trips."""

from __future__ import annotations

import datetime as dt

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketwise.functions.text import strip_pack_size
from basketwise.sources.fixed_width import PURCHASE_LAYOUT, parse_purchase_lines

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

# A trailing run of bracketed groups of letters, marks, digits, underscores,
# spaces or dots, each with optional space before it.
GROUP = regex.compile(r"(?:[ \t]*\([\p{L}\p{M}\p{Nd}_ \t.]+\))+\Z")


def strip_by_hand(text):
    if text is None:
        return None
    # The leftmost group run that reaches the end is the longest one.
    for start in range(len(text) + 1):
        if GROUP.fullmatch(text[start:]):
            return text[:start]
    return text


descriptions = st.lists(
    st.one_of(
        st.none(),
        st.text(alphabet=st.sampled_from(list("ab Cé1.()%-_x\tÅ")), max_size=24),
    ),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(descriptions)
def test_strip_pack_size_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, d string")
    got = {r.i: r.s for r in df.select("i", strip_pack_size("d").alias("s")).collect()}
    assert got == {i: strip_by_hand(t) for i, t in enumerate(texts)}


FIELDS = [f for f in PURCHASE_LAYOUT if f.kind != "filler"]


def _value(kind, width):
    if kind in ("bigint", "int"):
        return st.integers(min_value=0, max_value=10 ** min(width, 9) - 1)
    if kind == "double":
        return st.integers(min_value=0, max_value=10 ** (width - 3) - 1).map(lambda n: n / 100)
    if kind == "date":
        return st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2030, 12, 31))
    return st.text(alphabet="0123456789AB", min_size=1, max_size=width).filter(lambda s: s != "NA")


records = st.lists(st.fixed_dictionaries({f.name: st.one_of(st.none(), _value(f.kind, f.width)) for f in FIELDS}),
                   min_size=1, max_size=20)


def _format(row) -> str:
    line = [" "] * 234
    for f in FIELDS:
        v = row[f.name]
        if v is None:
            text = "NA"
        elif f.kind == "double":
            text = f"{v:.2f}"
        else:
            text = v.isoformat() if f.kind == "date" else str(v)
        line[f.start - 1 : f.start - 1 + f.width] = list(text.rjust(f.width))
    return "".join(line)


@SETTINGS
@given(records)
def test_fixed_width_round_trip(spark, rows):
    lines = spark.createDataFrame(
        [("p_2022.txt", i, _format(r)) for i, r in enumerate(rows)], "source_file string, line_no bigint, record string"
    )
    parsed = {r.line_no: r for r in parse_purchase_lines(lines).collect()}
    for i, row in enumerate(rows):
        for f in FIELDS:
            assert parsed[i][f.name] == row[f.name], (f.name, row[f.name], parsed[i][f.name])


score_rows = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=6),
        st.one_of(st.none(), st.integers(min_value=202201, max_value=202204)),
        st.one_of(st.none(), st.integers(min_value=0, max_value=1)),
    ),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(score_rows, st.integers(min_value=1, max_value=9))
def test_latest_per_key_ignores_partitioning_and_is_idempotent(spark, rows, parts):
    from basketwise.operators.dedup import latest_per_key

    data = [(p, period, flag, i + 1) for i, (p, period, flag) in enumerate(rows)]
    df = spark.createDataFrame(data, "product bigint, period int, hfss int, file_row bigint")
    once = latest_per_key(df, "product", "period", ("file_row",))
    again = latest_per_key(df.repartition(parts).orderBy(F.rand(7)), "product", "period", ("file_row",))
    twice = latest_per_key(once, "product", "period", ("file_row",))
    want = {}
    for p, period, flag, row in data:
        if period is not None and (p not in want or (-period, row) < (-want[p][0], want[p][2])):
            want[p] = (period, flag, row)
    got = {r.product: (r.period, r.hfss, r.file_row) for r in once.collect()}
    assert got == want
    assert {r.product: (r.period, r.hfss, r.file_row) for r in again.collect()} == want
    assert {r.product: (r.period, r.hfss, r.file_row) for r in twice.collect()} == want
