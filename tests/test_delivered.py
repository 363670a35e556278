"""Reading delivered text: line numbers, headers, and the price reports."""

from __future__ import annotations

import os

from basketwise.plans.delivered import discount_depth, price_index
from basketwise.sources.delimited import read_by_header
from basketwise.sources.text_files import number_lines, with_positions

LINKED = (
    "year int, file_name string, line_no bigint, market_name string, prodcode bigint, hfss int, "
    "promcode string, pcksbought double, amtspent double, grossupfact double"
)


def test_lines_are_numbered_across_splits(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/text")
    for name, lines in (("a", 5000), ("b", 3)):
        with open(f"{scratch_dir}/text/{name}.txt", "w") as f:
            f.writelines(f"{name} {i}\n" for i in range(1, lines + 1))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        with_positions(spark.read.text(f"{scratch_dir}/text")).write.parquet(f"{scratch_dir}/stored")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    stored = spark.read.parquet(f"{scratch_dir}/stored")
    assert stored.select("__block").distinct().count() > 5
    rows = number_lines(stored).collect()
    assert len(rows) == 5003 and all(r.value.split()[1] == str(r.line_no) for r in rows)


def test_columns_follow_the_header(spark, scratch_dir):
    with open(f"{scratch_dir}/panel.csv", "w") as f:
        f.write('weight,REGION,panel_id\n1.5,"North, ""Upper"" ",7\nNA,NA, 8 \n,,x\n')
    rows = read_by_header(spark, f"{scratch_dir}/panel.csv", "panel_id bigint, region string, weight double").collect()
    assert [tuple(r) for r in rows] == [(7, 'North, "Upper"', 1.5), (8, None, None), (None, None, None)]
    kept = read_by_header(spark, f"{scratch_dir}/panel.csv", "area string", {"area": "region"}, keep_blank=True).collect()
    assert [r.area for r in kept] == ['North, "Upper"', None, ""]


def test_price_index_compares_unchanged_products(spark):
    rows = [
        (2022, "a", 1, "Nuts", 1, 1, "0000", 2.0, 2.0, 10.0),
        (2022, "a", 1, "Nuts", 1, 1, "0000", 2.0, 2.0, 10.0),  # the household is listed twice
        (2023, "b", 1, "Nuts", 1, 1, "0001", 1.0, 1.5, 20.0),  # half as dear again
        (2022, "a", 2, "Nuts", 2, 1, None, 1.0, 6.0, 10.0),
        (2023, "b", 2, "Nuts", 2, 1, None, 2.0, 12.0, 10.0),  # same price
        (2023, "b", 3, "Nuts", 3, 1, None, 1.0, 99.0, 10.0),  # not sold before
        (2023, "b", 4, None, 1, 1, None, 1.0, 99.0, 10.0),
    ]
    (row,) = price_index(spark.createDataFrame(rows, LINKED)).collect()
    assert (row.market_name, row.hfss, row.products) == ("Nuts", 1, 2)
    assert abs(row.price_index - 100 * (20 * 1.5 + 60 * 1.0) / 80) < 1e-9


def test_discount_is_against_the_regular_price(spark):
    rows = [
        (2022, "a", 1, "Nuts", 1, None, "0000", 1.0, 2.0, 1.0),
        (2022, "a", 2, "Nuts", 1, None, "0012", 4.0, 6.0, 1.0),  # 1.50 a pack, not 2.00
        (2022, "a", 3, "Nuts", 1, None, None, 1.0, 50.0, 1.0),  # unknown whether promoted
        (2023, "b", 1, "Nuts", 1, None, "0012", 1.0, 1.0, 1.0),  # never sold at a regular price
    ]
    assert [tuple(r) for r in discount_depth(spark.createDataFrame(rows, LINKED)).collect()] == [("Nuts", None, 1, 0.25)]
