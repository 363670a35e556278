"""Delimited readers and the CSV writer on small files built here."""

from __future__ import annotations

import glob
import os

from pyspark.sql.types import LongType, StringType, StructField, StructType

from basketwise.sources.delimited import read_delimited
from basketwise.sources.sinks import csv_lines, write_text_file

LOOKUP = StructType([StructField("code", LongType()), StructField("name", StringType())])


def test_headerless_lookup_with_separator(spark, scratch_dir):
    path = f"{scratch_dir}/codes.txt"
    with open(path, "w") as f:
        # Made-up code lookup: a good row, a padded name, NA, a blank name and a bad code.
        f.write("0101|Chilled Foods\n0102|  Frozen Foods  \n0103|NA\n0104|\nx105|Bad code\n")
    rows = read_delimited(spark, path, LOOKUP, sep="|", header=False).collect()
    assert [(r.code, r.name) for r in rows] == [
        (101, "Chilled Foods"), (102, "Frozen Foods"), (103, None), (104, None), (None, "Bad code")
    ]
    kept = read_delimited(spark, path, LOOKUP, sep="|", header=False, keep_blank=True).collect()
    assert [r.name for r in kept] == ["Chilled Foods", "Frozen Foods", None, "", "Bad code"]


def test_csv_writer_quotes_and_missing(spark, scratch_dir):
    df = spark.createDataFrame(
        [(2, 'Oat "Bar", big', None), (1, "", "x"), (3, " padded ", "line\nbreak")], "n bigint, a string, b string"
    )
    lines = csv_lines(df, ("n",))
    got = [r.line for r in lines.orderBy("line_no").collect()]
    assert got == ["n,a,b", "1,,x", '2,"Oat ""Bar"", big",NA', '3, padded ,"line\nbreak"']
    out = f"{scratch_dir}/csv"
    write_text_file(lines, out)
    part = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(part) == 1
    with open(f"{out}/{part[0]}") as f:
        assert f.read() == "\n".join(got) + "\n"


def test_csv_writer_in_parallel_parts_keeps_order(spark, scratch_dir):
    df = spark.range(0, 500).selectExpr("id AS n", "concat('v', CAST(id AS STRING)) AS a").repartition(7)
    lines = csv_lines(df, ("n",))
    out = f"{scratch_dir}/parts"
    # Keep the sort's partitions apart so several part files are written.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_text_file(lines, out, single_file=False)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    assert len(parts) > 1
    text = []
    for p in parts:
        with open(f"{out}/{p}") as f:
            text.extend(f.read().splitlines())
    assert text == ["n,a"] + [f"{i},v{i}" for i in range(500)]


def test_csv_file_has_its_header_first_and_rows_in_order(spark, scratch_dir):
    from basketwise.sources.sinks import write_csv_file

    rows = [(3, "c"), (None, 'say "x", y'), (1, None), (2, "")]
    df = spark.createDataFrame(rows, "n int, s string").repartition(4)
    write_csv_file(df, ("n", "s"), f"{scratch_dir}/csv")
    (part,) = glob.glob(f"{scratch_dir}/csv/part-*")
    with open(part) as f:
        assert f.read().splitlines() == ["n,s", "1,NA", "2,", "3,c", 'NA,"say ""x"", y"']
