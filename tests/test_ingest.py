"""Raw-file readers and ingest filters on invented files and rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sentiscope.operators.ingest import (filter_authors, filter_language, stamp_batches, to_envelopes,
                                         track_topics)
from sentiscope.operators.posts import Scorer
from sentiscope.sources.files import read_lexicon_file, read_lines, read_statuses


def test_lexicon_file_and_lines(spark, scratch):
    path = os.path.join(scratch, "lexicon.tsv")
    with open(path, "w") as f:
        f.write("sunny\t3\ncool\t2\nnot sunny\t-3\ncool\t1\nbroken\tx")
    lex = read_lexicon_file(spark, path)
    assert [tuple(r) for r in lex.orderBy("line_no").collect()] == [
        (1, "sunny", 3), (2, "cool", 2), (3, "not sunny", -3), (4, "cool", 1), (5, "broken", None)]
    posts = spark.createDataFrame([("cool cool sunny",)], "text string")
    assert Scorer(lex).add_score(posts, "text").first().score == 1 * 4 + 3
    assert read_lines(spark, path).count() == 5


def test_statuses_json_and_filters(spark, scratch):
    path = os.path.join(scratch, "statuses.json")
    # Made-up statuses for the test.
    with open(path, "w") as f:
        f.write('{"id": 1, "lang": "en", "text": "Harbor BRIDGE is open", "user": {"id": 10}}\n')
        f.write('{"id": 2, "lang": "fr", "text": "harbor bridge", "user": {"id": 11}}\n')
        f.write('{"id": 3, "lang": "en", "text": "nothing here", "user": {"id": 10}}\n')
        f.write('{broken\n')
    s = read_statuses(spark, path)
    assert s.count() == 4
    en = filter_language(s.where(F.col("id").isNotNull()))
    topics = spark.createDataFrame([(1, " harbor bridge "), (2, "")], "rank int, topic string")
    assert [r.id for r in track_topics(en, topics, F.col("text")).collect()] == [1]
    accounts = spark.createDataFrame([(11,)], "account_id long")
    assert [r.id for r in filter_authors(s, accounts).collect()] == [2]


def test_envelopes_and_batches(spark):
    import datetime as dt

    df = spark.createDataFrame([("tw", "a\tb\nc\rd café", dt.datetime(2026, 3, 2, 0, 0, 3))],
                               "tag string, text string, ts timestamp")
    v = to_envelopes(df, F.col("tag"), "text", F.to_date("ts")).first().value
    assert v == "tw\ta b c d caf\t2026-03-02" and len(v.split("\t")) == 3
    b = stamp_batches(df, "ts", 2).first()
    assert b.batch_key == "2026-03-02_00_00_04"
