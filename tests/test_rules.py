"""Semantic rules on small tables built here, including odd rows: missing
keys, blank text, ties, repeated rows and awkward descriptions."""

from __future__ import annotations

from basketwise.functions.numeric import round_half_even
from basketwise.functions.sets import in_values, not_in_values
from basketwise.functions.text import strip_pack_size
from basketwise.operators.dedup import adjacent_conflicts, distinct_keep_first, group_conflicts, latest_per_key
from basketwise.operators.joins import join_null_safe
from basketwise.operators.rules import match_most_specific_rule
from basketwise.operators.summaries import dense_crosstab, flag_share_by
from basketwise.sources.delimited import read_names_keep_blank
from basketwise.sources.fixed_width import PURCHASE_LAYOUT, parse_purchase_lines


def _record(**fields) -> str:
    line = [" "] * 234
    for spec in PURCHASE_LAYOUT:
        if spec.name in fields:
            text = str(fields[spec.name]).rjust(spec.width)[: spec.width]
            line[spec.start - 1 : spec.start - 1 + spec.width] = list(text)
    return "".join(line)


def test_fixed_width_fields(spark):
    # Made-up lines with deliberately malformed fields, a cut line and an empty one.
    full = _record(hhdnum="002437", prodcode=" NA", weeknum="202301", pcksbought="1.", amtspent="x2",
                   barcode="00012", purchdate="2023-02-30", extended="12")
    short = _record(hhdnum="5", prodcode="770000")[:13]
    rows = [("purch_2023_a.txt", 1, full + "\r"), ("purch_2023_a.txt", 2, short), ("purch_2023_a.txt", 3, "")]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, record string")
    out = {r.line_no: r for r in parse_purchase_lines(lines).collect()}
    a = out[1]
    assert (a.year, a.hhdnum, a.prodcode, a.weeknum) == (2023, 2437, None, 202301)
    assert (a.pcksbought, a.amtspent, a.barcode, a.purchdate, a.extended) == (1.0, None, "00012", None, 12)
    # A field cut by the line's end keeps its characters; one wholly past it is null.
    b = out[2]
    assert (b.hhdnum, b.prodcode, b.shopcode) == (5, 770, None)
    assert all(out[3][f] is None for f in ("hhdnum", "prodcode", "purchdate"))


def test_non_ascii_line_counts_characters(spark):
    # Made-up line with an accented letter in a filler, before the product code.
    record = _record(hhdnum="12", prodcode="345678")
    record = record[:7] + "é" + record[8:]
    lines = spark.createDataFrame([("p_2022.txt", 1, record)], "source_file string, line_no bigint, record string")
    row = parse_purchase_lines(lines).first()
    assert (row.hhdnum, row.prodcode) == (12, 345678)


def test_null_keys_match_in_joins(spark):
    left = spark.createDataFrame([(None, "a"), (1, "b")], "k bigint, x string")
    right = spark.createDataFrame([(None, "c"), (2, "d")], "j bigint, y string")
    rows = join_null_safe(left, right, [("k", "j")]).collect()
    assert [(r.k, r.x, r.y) for r in rows] == [(None, "a", "c")]


def test_exclusion_keeps_missing(spark):
    df = spark.createDataFrame([("A",), (None,), ("B",)], "s string")
    kept = [r.s for r in df.where(not_in_values("s", ["A"])).collect()]
    assert set(kept) == {"B", None}
    assert [r.m for r in df.select(in_values("s", ["A"]).alias("m")).collect()] == [True, False, False]


def test_halves_round_to_even(spark):
    df = spark.createDataFrame([(12.5, 250.0), (37.5, 350.0)], "p double, n double")
    rows = df.select(round_half_even("p").alias("p"), round_half_even("n", -2).alias("n")).collect()
    assert [(r.p, r.n) for r in rows] == [(12.0, 200.0), (38.0, 400.0)]


def test_pack_size_removal(spark):
    cases = [
        ("Oat Bar (6 x 25.5g) (Promo)", "Oat Bar"),
        ("Oat (Mini) Bar (40g)", "Oat (Mini) Bar"),
        ("Oat Bar (50%) (40g)", "Oat Bar (50%)"),
        ("Tarte (Crème)", "Tarte"),
        ("Oat Bar (6-pack)", "Oat Bar (6-pack)"),
        ("Oat Bar (40g)\n", "Oat Bar (40g)\n"),
        ("", ""),
        (None, None),
    ]
    df = spark.createDataFrame([(a,) for a, _ in cases], "d string")
    got = [r.s for r in df.select(strip_pack_size("d").alias("s")).collect()]
    assert got == [b for _, b in cases]


def test_names_keep_blank(spark):
    names = spark.createDataFrame(
        [(1, 2023, " T ", "  "), (2, 2023, "T", " NA "), (3, 2023, "T", None), (4, 2023, "T", " Crème  brûlée ")],
        "product bigint, snapshot_year int, vf_title string, long_desc string",
    )
    got = {r.product: r.long_desc for r in read_names_keep_blank(names).collect()}
    assert got == {1: "", 2: None, 3: None, 4: "Crème  brûlée"}


def test_latest_per_key_ties_and_null_periods(spark):
    df = spark.createDataFrame(
        [(1, 202301, 5, 1), (1, 202301, 3, 2), (1, None, 9, 3), (2, None, 1, 4), (3, 202201, None, 5)],
        "product bigint, period int, hfss int, file_row bigint",
    )
    got = {r.product: (r.period, r.file_row) for r in latest_per_key(df, "product", "period", ("file_row",)).collect()}
    assert got == {1: (202301, 1), 3: (202201, 5)}


def test_rule_matching_prefers_specific(spark):
    rules = spark.createDataFrame(
        [("Cakes", "M", "S", None), ("Cakes", "M", "S", None), ("Bars", "M", "S", "Ext"), ("Gum", "M", "T", "X")],
        "category string, market string, sub_market string, extended string",
    )
    listings = spark.createDataFrame(
        [(1, "M", "S", "Ext"), (2, "M", "S", "Other"), (3, "M", "S", None), (4, "M", "T", "Y"), (5, None, "S", None)],
        "product bigint, market string, sub_market string, extended string",
    )
    got = sorted((r.product, r.category) for r in match_most_specific_rule(listings, rules).collect())
    assert got == [(1, "Bars"), (2, "Cakes"), (2, "Cakes"), (3, "Cakes"), (3, "Cakes")]


def test_dense_crosstab_and_share(spark):
    df = spark.createDataFrame(
        [("A", 1), ("A", 0), ("A", 0), ("B", 0), ("C", None), (None, 1)], "brand string, hfss int"
    )
    cells = {(r.brand, r.hfss): (r.freq, r.pct) for r in dense_crosstab(df, "brand", "hfss").collect()}
    assert cells == {("A", 0): (2, 67.0), ("A", 1): (1, 33.0), ("B", 0): (1, 100.0), ("B", 1): (0, 0.0)}
    share = {r.brand: r.pct for r in flag_share_by(df, "brand", "hfss").collect()}
    assert share == {"A": 33.0, "B": 0.0, "C": None}


def test_neighbour_conflicts_only_between_neighbours(spark):
    rows = [
        ("d", 1, 0), ("d", 2, 0), ("d", 3, 1),  # 0, 0, 1: the last two
        ("e", 1, 0), ("e", 2, None), ("e", 3, 1),  # 0, null, 1: none
        ("", 5, 1), ("", 6, 0), ("", 6, 1),  # blank is a description like any other
        (None, 7, 0), (None, 8, 1),  # missing descriptions are not compared
    ]
    df = spark.createDataFrame(rows, "desc string, code bigint, flag int")
    got = sorted((r.desc, r.code, r.flag) for r in adjacent_conflicts(df, "desc", "flag", ["code"]).collect())
    assert got == [("", 5, 1), ("", 6, 0), ("", 6, 1), ("d", 2, 0), ("d", 3, 1)]
    groups = sorted((r.desc, r.code) for r in group_conflicts(df, "desc", "flag").collect())
    assert {(d, c) for d, c, _ in got} <= set(groups)
    assert ("e", 2) in groups


def test_neighbour_conflicts_independent_of_partitioning(spark):
    rows = [(str(i % 3), i % 7, (i * 5) % 3 % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "desc string, code bigint, flag int")
    a = sorted(adjacent_conflicts(df, "desc", "flag", ["code"]).collect())
    b = sorted(adjacent_conflicts(df.repartition(13), "desc", "flag", ["code"]).collect())
    assert a == b


def test_keep_first_is_idempotent_and_takes_smallest(spark):
    df = spark.createDataFrame(
        [("C", 1, "", 30, "x"), ("C", 1, "", 10, "y"), ("C", 1, None, 20, "z"), ("C", 0, "", 40, None)],
        "category string, hfss int, d string, prodcode bigint, other string",
    )
    once = distinct_keep_first(df, ["category", "hfss", "d"], ["prodcode"])
    got = {(r.hfss, r.d, r.prodcode) for r in once.collect()}
    assert got == {(1, "", 10), (1, None, 20), (0, "", 40)}
    twice = distinct_keep_first(once, ["category", "hfss", "d"], ["prodcode"])
    assert set(once.collect()) == set(twice.collect())


def test_number_forms(spark):
    # Made-up lines with malformed numbers in the quantity and code fields.
    cases = [
        ("1.0", "1e3", None, None),
        ("+12", "-.5", 12, -0.5),
        ("\t12", "5.", None, 5.0),
        ("1 2", "NaN", None, None),
        ("-", "1.2.3", None, None),
        ("0x1", "2d", None, None),
        ("00042", ".25", 42, 0.25),
    ]
    rows = [("p_2023.txt", i, _record(purchnum=a, amtspent=b)) for i, (a, b, _, _) in enumerate(cases)]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, record string")
    got = {r.line_no: (r.purchnum, r.amtspent) for r in parse_purchase_lines(lines).collect()}
    assert got == {i: (c, d) for i, (_, _, c, d) in enumerate(cases)}


def test_helper_operators(spark):
    from basketwise.functions.sets import concat_key, recode_values
    from basketwise.operators.joins import membership_flag
    from basketwise.operators.summaries import frequency_table

    df = spark.createDataFrame(
        [("A", "x", 1), (None, "y", 2), ("A", None, None), ("Chocolate Confectionery", "z", 4)],
        "a string, b string, n bigint",
    )
    keys = [r.k for r in df.select(concat_key("a", "b", "n").alias("k")).collect()]
    assert keys == ["A x 1", "NA y 2", "A NA NA", "Chocolate Confectionery z 4"]
    recoded = [r.c for r in df.select(recode_values("a", ["Chocolate Confectionery"], "Confectionery").alias("c")).collect()]
    assert recoded == ["A", None, "A", "Confectionery"]
    freq = {r.a: r.n for r in frequency_table(df, "a").collect()}
    assert freq == {"A": 2, "Chocolate Confectionery": 1}
    other = spark.createDataFrame([(1,), (1,), (None,), (4,)], "m bigint")
    flags = sorted((r.n, r.member) for r in membership_flag(df, "n", other, "m", "member", small=True).collect()
                   if r.n is not None)
    assert flags == [(1, True), (2, False), (4, True)]
    assert membership_flag(df, "n", other, "m", "member", small=True).count() == 4


def test_undescribed_rows_keyed_by_product_on_request(spark):
    from basketwise.plans.classification import CURATED_COLUMNS, curated_products_of

    types = {"prodcode": "bigint", "period": "int", "npm": "int", "hfss": "int"}
    bought_cols = ["prodcode", "area", "shop_level_2", "shop_level_3", "period", "npm", "hfss", "product_desc",
                   "manufacturer", "brand", "trading_area", "market", "sub_market", "extended", "low_sugar",
                   "category", "vf_title", "long_desc", "prod_desc_no_size"]
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in bought_cols)

    def row(code, desc):
        values = {c: None for c in bought_cols}
        values.update(prodcode=code, hfss=1, category="Cakes", prod_desc_no_size=desc, shop_level_3="Shop")
        return tuple(values[c] for c in bought_cols)

    bought = spark.createDataFrame([row(1, ""), row(2, ""), row(3, None), row(4, "Oat Bar"), row(5, "Oat Bar")], schema)
    none_excluded = spark.createDataFrame([], "prodcode bigint, review_round int")
    no_shops = spark.createDataFrame([], "shop_level_3 string")
    collapsed = curated_products_of(bought, none_excluded, no_shops)
    assert sorted(r.prodcode for r in collapsed.collect()) == [1, 3, 4]
    keyed = curated_products_of(bought, none_excluded, no_shops, keep_undescribed=True)
    assert sorted(r.prodcode for r in keyed.collect()) == [1, 2, 3, 4]
    assert keyed.columns == list(CURATED_COLUMNS)
