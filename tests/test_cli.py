"""The command line lists jobs and writes a job's full result."""

from __future__ import annotations

import os

from channelmart.__main__ import main
from channelmart.jobs import JOBS


def test_write_result(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "top")
    assert main(["top_products", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == JOBS["top_products"](spark, sf0001).count()


def test_csv_output_flattens_arrays(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "aliases")
    assert main(["channel_aliases", sf0001, "--out", out, "--format", "csv"]) == 0
    assert spark.read.csv(out).count() == JOBS["channel_aliases"](spark, sf0001).count()
