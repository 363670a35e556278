"""The validation run splits every stored line into exactly one of its two
outputs: valid parsed rows or quarantined lines with a reason."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from basketwise.plans.quality import run_validation
from basketwise.sources.fixed_width import parse_purchase_lines


def test_valid_and_quarantined_lines_partition_the_input(spark, data_root, scratch_dir):
    lines = spark.read.parquet(f"{data_root}/odd/purchase_lines.parquet")
    run = run_validation(spark, lines, f"{scratch_dir}/validation")
    n_valid, n_bad = run.valid.count(), run.quarantine.count()
    assert n_valid + n_bad == lines.count()
    assert n_bad > 0
    quarantined = Counter((r.source_file, r.line_no) for r in run.quarantine.collect())
    parsed = parse_purchase_lines(lines)
    valid = parsed.join(run.quarantine.select("source_file", "line_no").distinct(), ["source_file", "line_no"], "left_anti")
    assert Counter(tuple(r) for r in valid.collect()) == Counter(tuple(r) for r in run.valid.collect())
    assert all(r.record is not None for r in run.quarantine.select("record").collect())
    assert sum(quarantined.values()) == n_bad
    assert run.valid.where(F.col("hhdnum").isNull()).count() == 0
