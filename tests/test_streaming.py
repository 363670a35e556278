"""Incremental and streaming jobs on small deliveries built here: exact
round trips against the batch results, restarts and repeated deliveries."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from basketwise.operators.dedup import latest_per_key
from basketwise.sources.fixed_width import PURCHASE_LAYOUT, parse_purchase_lines
from basketwise.sources.master_folder import read_master_folder
from basketwise.streaming import incremental, linkage
from basketwise.streaming.incremental import LINE_SCHEMA, load_purchase_files
from basketwise.streaming.score_merge import merge_delivery, read_current_scores


def _record(hh: str, prod: str) -> str:
    line = [" "] * 234
    for spec in PURCHASE_LAYOUT:
        value = {"hhdnum": hh, "prodcode": prod, "purchdate": "2023-01-05", "pcksbought": "1", "amtspent": "2.5"}.get(
            spec.name
        )
        if value is not None:
            line[spec.start - 1 : spec.start - 1 + spec.width] = list(value.rjust(spec.width))
    return "".join(line)


def _bag(rows) -> Counter:
    return Counter(tuple(r) for r in rows)


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def _land(spark, df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/_tmp_{name}")
    part = [f for f in os.listdir(f"{folder}/_tmp_{name}") if f.endswith(".parquet")][0]
    os.rename(f"{folder}/_tmp_{name}/{part}", f"{folder}/{name}.parquet")


def test_incremental_load_is_exactly_once(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    a = [("p_2023_a.txt", 1, _record("1", "10")), ("p_2023_a.txt", 1, _record("1", "10")),
         ("p_2023_a.txt", 2, _record("2", "11"))]
    b = [("p_2023_b.txt", 1, _record("3", "12"))]
    _land(spark, _lines(spark, a), landing, "d1")
    table, ckpt = f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    first = load_purchase_files(spark, landing, table, ckpt)
    assert first.count() == 2
    _land(spark, _lines(spark, b), landing, "d2")
    _land(spark, _lines(spark, a), landing, "d3")  # file a delivered again
    second = load_purchase_files(spark, landing, table, ckpt, files_per_batch=1)
    # A run with a fresh checkpoint re-reads every landing file and adds nothing.
    third = load_purchase_files(spark, landing, table, f"{scratch_dir}/ckpt2")
    expected = parse_purchase_lines(_lines(spark, a + b)).dropDuplicates(["source_file", "line_no"])
    for got in (second, third):
        assert _bag(got.collect()) == _bag(expected.select(*got.columns).collect())


def test_only_new_lines_are_parsed(spark, scratch_dir, monkeypatch):
    """Parsing costs most, so lines that the table holds, and copies, do not get there."""
    parsed = []

    def counting(lines, fields=None):
        parsed.append(lines.count())
        return parse_purchase_lines(lines, fields)

    monkeypatch.setattr(incremental, "parse_purchase_lines", counting)
    lines = _lines(spark, [("rt_2022.txt", i, _record("1", "2")) for i in (1, 2, 3, 3)])
    _land(spark, lines, f"{scratch_dir}/landing", "a")
    for run in ("first", "again"):
        table = incremental.load_purchase_files(spark, f"{scratch_dir}/landing", f"{scratch_dir}/table", f"{scratch_dir}/{run}")
        assert table.count() == 3
    assert sum(parsed) == 3


def test_files_held_whole_are_not_written_again(spark, scratch_dir):
    """Of a file delivered again only the line numbers are read, unless it has more lines."""
    landing, table = f"{scratch_dir}/landing", f"{scratch_dir}/table"
    a, b = ([(name, i, _record("1", "2")) for i in (3, 4, 6)] for name in ("a_2022.txt", "b_2022.txt"))
    a += [("a_2022.txt", 5, _record("1", "2"))]
    held = []
    for name, rows, writes in (("first", a + b[:2], 1), ("again", a + a[:2] + b[:1], 0), ("line more", a + b, 1)):
        _land(spark, _lines(spark, rows), landing, name)
        before = set(os.listdir(f"{table}/_staging")) | set(os.listdir(table)) if held else set()
        found = load_purchase_files(spark, landing, table, f"{scratch_dir}/checkpoint")
        held = sorted({*held, *(r[:2] for r in rows)})
        assert sorted((r.source_file, r.line_no) for r in found.collect()) == held
        after = set(os.listdir(f"{table}/_staging")) | set(os.listdir(table))
        assert len({x for x in after - before if not x.startswith((".", "_"))}) == writes, name


def test_lines_without_number_or_name_are_added_each_time(spark, scratch_dir):
    landing, table = f"{scratch_dir}/landing", f"{scratch_dir}/table"
    record = _record("1", "2")
    rows = [("a_2022.txt", 1, record), ("a_2022.txt", None, record), (None, 1, record), (None, None, None), ("b_2022.txt", 1, None)]
    _land(spark, _lines(spark, rows + rows), landing, "d1")
    for run in (1, 2, 3):
        found = load_purchase_files(spark, landing, table, f"{scratch_dir}/checkpoint_{run}")
        assert Counter((r.source_file, r.line_no) for r in found.collect()) == {r[:2]: run if None in r[:2] else 1 for r in rows}


def test_linkage_parses_each_line_once(spark, monkeypatch):
    parsed = []
    monkeypatch.setattr(linkage, "parse_purchase_lines", lambda lines: parsed.append(lines.count()) or parse_purchase_lines(lines))
    panel = spark.createDataFrame([], "panel_id bigint, panel_year int, region string, household_size int, income_band string, life_stage string, weight double")
    linkage.linked_stream(_lines(spark, [("rt_2022.txt", i, _record("1", "2")) for i in (1, 2, 2)]), panel)
    assert parsed == [2]


def test_score_merge_any_batching_and_remerge(spark, scratch_dir):
    rows = [(1, 202301, 5, 1, 1), (1, 202302, 6, 0, 2), (1, 202302, 7, 1, 3), (2, None, 1, 1, 4),
            (3, 202201, 2, None, 5), (3, 202112, 3, 1, 6), (2, 202001, 4, 0, 7)]
    scores = spark.createDataFrame(rows, "product bigint, period int, npm int, hfss int, file_row bigint")
    want = latest_per_key(scores, "product", "period", ("file_row",)).collect()
    for order in ([(1, 3), (4, 7)], [(4, 7), (1, 3), (4, 7)], [(6, 7), (1, 1), (2, 5)]):
        table = f"{scratch_dir}/scores_{order[0][0]}_{len(order)}"
        for lo, hi in order:
            merge_delivery(spark, table, scores.where(F.col("file_row").between(lo, hi)))
        assert _bag(read_current_scores(spark, table).collect()) == _bag(want)


def test_master_folder_aligns_columns_by_name(spark, scratch_dir):
    folder = f"{scratch_dir}/master"
    os.makedirs(folder)
    # Made-up master extracts: title line, header, rows; columns differ per file.
    with open(f"{folder}/m1.csv", "w") as f:
        f.write("Master extract one\nproduct,brand,low_sugar\n1,Acme,Y\n2, NA ,\n")
    with open(f"{folder}/m2.csv", "w") as f:
        f.write('Master extract two\nbrand,product\n"Oat, Co",3\n')
    got = read_master_folder(spark, folder, ["product", "brand", "low_sugar"], file_column="path")
    rows = sorted((r.product, r.brand, r.low_sugar, r.path.rsplit("/", 1)[-1]) for r in got.collect())
    assert rows == [("1", "Acme", "Y", "m1.csv"), ("2", None, "", "m1.csv"), ("3", "Oat, Co", None, "m2.csv")]


def test_reports_from_loaded_table_equal_reports_from_raw_lines(spark, data_root, scratch_dir):
    from basketwise.plans.common import linked_lines
    from basketwise.sources.tables import PanelTables

    data_dir = f"{data_root}/odd"
    raw = PanelTables(spark, data_dir)
    loaded = parse_purchase_lines(raw.purchase_lines).dropDuplicates(["source_file", "line_no"])
    loaded.write.partitionBy("source_file").parquet(f"{scratch_dir}/parsed")
    stored = PanelTables(spark, data_dir, parsed_lines=f"{scratch_dir}/parsed")
    fields = ("prodcode", "amtspent", "weeknum")
    a = linked_lines(raw, fields)
    b = linked_lines(stored, fields).select(*a.columns)
    assert _bag(a.collect()) == _bag(b.collect())


def test_file_names_with_escaped_characters_load_once(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    name = "p 2023:a#1%b=c.txt"
    rows = [(name, 1, _record("1", "10")), (name, 2, _record("2", "11"))]
    _land(spark, _lines(spark, rows), landing, "d1")
    _land(spark, _lines(spark, rows), landing, "d2")
    table = f"{scratch_dir}/table"
    load_purchase_files(spark, landing, table, f"{scratch_dir}/ckpt", files_per_batch=1)
    got = load_purchase_files(spark, landing, table, f"{scratch_dir}/ckpt2")
    assert sorted((r.source_file, r.line_no) for r in got.collect()) == [(name, 1), (name, 2)]


def test_score_merge_goes_on_after_a_stop(spark, scratch_dir):
    table = f"{scratch_dir}/scores"
    scores = spark.createDataFrame([(1, 202301, 5, 1, 1), (1, 202302, 6, 0, 2)], "product bigint, period int, npm int, hfss int, file_row bigint")
    merge_delivery(spark, table, scores.where("file_row = 1"))
    os.makedirs(f"{table}/version=000000002")  # what a stopped merge leaves
    merge_delivery(spark, table, scores.where("file_row = 2"))
    assert _bag(read_current_scores(spark, table).collect()) == Counter([(1, 202302, 6, 0, 2)])


def test_master_lines_with_quotes_and_repeated_headers(spark, scratch_dir):
    folder = f"{scratch_dir}/master"
    os.makedirs(folder)
    # Made-up extract in which the header line comes back as data.
    with open(f"{folder}/m1.csv", "w") as f:
        f.write('Title\nproduct,brand,kind\n1,"Oat ""Big"", Bar",Plain\nproduct,brand,kind\n')
    got = read_master_folder(spark, folder, ["product", "brand", "kind"]).drop("source_file")
    assert _bag(got.collect()) == Counter([("1", 'Oat "Big", Bar', "Plain"), ("product", "brand", "kind")])


def test_pack_size_of_a_very_long_text(spark):
    from basketwise.functions.text import strip_pack_size

    texts = spark.createDataFrame([("Bar" + " (6 x 25g)" * 20000,), ("Bar (50%)",)], "t string")
    assert [r[0] for r in texts.select(strip_pack_size("t")).collect()] == ["Bar", "Bar (50%)"]
