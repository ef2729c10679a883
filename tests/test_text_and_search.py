"""Text resolution, envelopes and the search operators on invented rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sentiscope import schemas
from sentiscope.functions.text import hashtags, mentioned_handles, resolve_text
from sentiscope.operators.envelopes import split_envelopes
from sentiscope.operators.posts import Scorer
from sentiscope.operators.search import filter_keyword, filter_pattern, search_report
from sentiscope.functions.scoring import polarity_counts

LEXICON = [(1, "sunny", 3), (2, "calm", 1), (3, "gloomy", -2), (4, "awful", -4), (5, "not sunny", -3), (6, "café", 2)]
RAW = ["a sunny day", "sunny sunny", "Sunny sunny!", "not sunny", "gloomy gloomy gloomy day", "sunny, calm day",
       "calm\ncalm awful", "café sun☀ny", "", "a sunny day", "awful Day"]


@pytest.fixture(scope="module")
def scored(spark):
    from sentiscope.functions.text import normalize

    lex = spark.createDataFrame(LEXICON, "line_no int, token string, weight int")
    posts = spark.createDataFrame([(i + 1, t) for i, t in enumerate(RAW)], "post_id long, raw string")
    return Scorer(lex).add_score(posts.withColumn("text", normalize("raw")), "text").persist()


def _counts(df):
    r = df.agg(*polarity_counts(), F.sum("score"), F.count(F.lit(1)), F.avg("score")).first()
    return tuple(r)


def test_keyword_is_case_sensitive_literal(scored):
    assert _counts(filter_keyword(scored, "day")) == (3, 1, 0, -11.0, 4, -2.75)


def test_pattern_ignores_case(scored):
    assert _counts(filter_pattern(scored, "day")) == (3, 2, 0, -15.0, 5, -3.0)


def test_search_report_top_and_bottom(scored):
    report = search_report(filter_pattern(scored, "day"), k=2).first()
    assert [(e.score, e.text) for e in report.top] == [(3.0, "a sunny day"), (3.0, "a sunny day")]
    assert [(e.score, e.text) for e in report.bottom] == [(-4.0, "awful Day"), (-18.0, "gloomy gloomy gloomy day")]
    assert tuple(report.stats) == (-15.0, 5, -3.0)


def test_search_report_without_matches(scored):
    report = search_report(filter_pattern(scored, "zzz"), k=5).first()
    assert report.top == [] and report.bottom == []
    assert tuple(report.stats) == (0.0, 0, None)


def test_invalid_pattern_is_an_error(scored):
    with pytest.raises(Exception):
        search_report(filter_pattern(scored, "("), k=5).collect()


def test_resolve_text_shapes(spark):
    lines = ['{"text":"a"}', '{"text":"a","extended_tweet":{"full_text":"b"}}',
             '{"text":"a","extended_tweet":{"full_text":"b"},"retweeted_status":{"text":"c"}}',
             '{"text":"a","retweeted_status":{"text":"c","extended_tweet":{"full_text":"d"}}}', '{oops']
    df = spark.read.schema(schemas.STATUS).json(spark.sparkContext.parallelize(lines, 1))
    assert [r[0] for r in df.select(resolve_text()).collect()] == ["a", "b", "c", "d", None]


def test_envelope_lines(spark):
    lines = ["feed\ta sunny day\t2024-01-01", "feed \tcalm\t nodate", "feed\t\t2024-01-01", "no tabs here",
             "feed\tcalm\tday\t2024-01-01", "", "x\ty\t 2026-3-5\r", "x\ty\t2026-02-30"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    valid, rejected = split_envelopes(df)
    got = [(r.tag, r.text, str(r.ingest_date) if r.ingest_date else None) for r in valid.collect()]
    assert got == [("feed", "a sunny day", "2024-01-01"), ("feed ", "calm", None), ("feed", "", "2024-01-01"),
                   ("x", "y", "2026-03-05"), ("x", "y", None)]
    assert sorted((r.value, r.reason) for r in rejected.collect()) == sorted([
        ("no tabs here", "too_few_fields"), ("feed\tcalm\tday\t2024-01-01", "too_many_fields"), ("", "empty")])


def test_mentions_and_hashtags(spark):
    # Made-up handles for the test.
    df = spark.createDataFrame([("RT @Alpha_1: hi @beta @@gamma x@delta #SpringMelt! #a#b",)], "text string")
    r = df.select(mentioned_handles("text").alias("m"), hashtags("text").alias("h")).first()
    assert r.m == ["alpha_1", "beta", "gamma", "delta"]
    assert r.h == ["#springmelt", "#a", "#b"]
