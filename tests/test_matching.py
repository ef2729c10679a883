"""The substring-matching plans return the same (row, term) pairs."""

from __future__ import annotations

from sentiscope.functions.text import char_grams
from sentiscope.operators import matching
from tests.compare import bag

TEXTS = ["night market tonight", "the Night Market", "a", "", "rent and parent", "bus bus", "#SpringMelt!",
         "café lumen", "ab abc abcd"]
TERMS = ["night", "Night Market", "a", "ab", "abc", "rent", "bus", "#SpringMelt", "x", "café", "t t"]


def test_plans_agree(spark, monkeypatch):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id long, text string")
    terms = spark.createDataFrame([(t,) for t in TERMS], "topic string")
    expected = [(i, t, term) for i, t in enumerate(TEXTS) for term in TERMS if term in t]
    nested = matching.match_terms(rows, terms).select("id", "text", "topic").collect()
    monkeypatch.setattr(matching, "MAX_NESTED_LOOP_TERMS", 3)
    sent = matching.match_terms(rows, terms).select("id", "text", "topic").collect()
    shuffled = matching.match_terms(rows, terms, limit=2).select("id", "text", "topic").collect()
    assert bag(nested) == bag(sent) == bag(shuffled) == bag(expected)
    monkeypatch.setattr(matching, "MAX_NESTED_LOOP_TERMS", 2)  # fewer than there are short terms
    sent = matching.match_terms(rows, terms).select("id", "text", "topic").collect()
    shuffled = matching.match_terms(rows, terms, limit=2).select("id", "text", "topic").collect()
    assert bag(sent) == bag(shuffled) == bag(expected)


def test_few_short_terms_do_not_add_keys_for_each_letter(spark, monkeypatch):
    monkeypatch.setattr(matching, "MAX_NESTED_LOOP_TERMS", 3)
    rows = spark.createDataFrame([("night market",)], "text string")
    terms = spark.createDataFrame([(t,) for t in ("a", "ht", "night", "market")], "topic string")
    found = matching.match_terms(rows, terms)
    assert {r.topic for r in found.collect()} == {"a", "ht", "night", "market"}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "(?=(...))" in plan and "(?=(.))" not in plan and "(?=(..))" not in plan


def test_char_grams_of_odd_texts(spark):
    texts = ["", "ab", "abc", "aaaa", "a\nb\r\n", "é🔥🔥xé🔥🔥", "\0\0 \u2028z", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for n in (1, 2, 3):
        got = [r[0] for r in df.select(char_grams("text", n)).collect()]
        assert got == [None if t is None else [*dict.fromkeys(t[i:i + n] for i in range(len(t) - n + 1))] for t in texts]
