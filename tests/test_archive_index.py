"""Searches through the trigram index find what a search through all files finds, and read fewer files."""

from __future__ import annotations

import random
import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sentiscope.operators.search import filter_pattern
from sentiscope.plans.archive import archive_union_scan
from sentiscope.streaming import archive_index
from tests.compare import bag

PATTERNS = ["", "night market", "Night Mark", "(rain|snow)", "sun+y", "gr.at", "win$", "^RT", "a{2,}", "\\bha\\b", "zqzqzq",
            "market|zqzqzq", "(?:new )?phone", "rain(y|ing)? day", "[Cc]offee", "#[a-z]+", "C:\\\\temp", "colou?r", "ab"]


def _all_matches(spark, data_dir, pattern):
    return filter_pattern(archive_union_scan(spark, data_dir), pattern).select("layout", "batch_time", "score", "text")


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_equals_a_full_search(spark, request, scratch, tables):
    data_dir = request.getfixturevalue(tables)
    archive_index.indexed_archive_search(spark, data_dir, "", scratch, file_rows=40)
    archive = archive_index.IndexedArchive(spark, scratch)
    for pattern in PATTERNS:
        assert bag(archive.search(pattern).collect()) == bag(_all_matches(spark, data_dir, pattern).collect()), pattern
    everything = len(archive.files_for(""))
    assert everything > 3
    assert len(archive.files_for("zqzqzq")) == 0
    assert archive.search("zqzqzq").count() == 0
    with pytest.raises(ValueError):
        archive.search("[a-")


def test_new_posts_are_found_and_old_ones_not_read_again(spark, sf001, scratch):
    data, work = Path(scratch) / "data", f"{scratch}/work"
    for name in ("compact_archive", "wide_archive"):
        (data / f"{name}.parquet").mkdir(parents=True)
        shutil.copy(f"{sf001}/{name}.parquet", data / f"{name}.parquet" / "part-0.parquet")
    archive_index.indexed_archive_search(spark, str(data), "", work, file_rows=100)
    archive = archive_index.IndexedArchive(spark, work)
    before = set(archive.files_for(""))
    row = spark.read.parquet(f"{sf001}/compact_archive.parquet").limit(1).withColumn("text", F.lit("a zebra quagga crossing"))
    row.write.mode("append").parquet(str(data / "compact_archive.parquet"))
    found = archive_index.indexed_archive_search(spark, str(data), "quagga", work)
    assert [r["text"] for r in found.collect()] == ["a zebra quagga crossing"]
    after = set(archive.files_for(""))
    assert before < after and set(archive.files_for("quagga")) == after - before
    assert found.inputFiles() and len(found.inputFiles()) == 1


def test_a_repeated_batch_counts_once(spark, scratch):
    archive = archive_index.IndexedArchive(spark, scratch)
    posts = spark.sql("select 'wide' layout, timestamp'2026-03-02 00:00:00' batch_time, 1d score, 'hello there' text")
    archive.add(posts, "wide-0")
    archive.add(posts, "wide-0")
    assert archive.search("hello").count() == 1
