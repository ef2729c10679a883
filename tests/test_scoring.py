"""The lexicon score: hand-worked cases, laws, and agreement of the two plans."""

from __future__ import annotations

import random

import pytest

from sentiscope.functions.lexicon import InlineLexicon, effective_lexicon, validate_lexicon
from sentiscope.functions.scoring import score_by_join, score_column, score_sql, with_token_bag
from sentiscope.functions.text import normalize
from sentiscope.operators.posts import Scorer

# Invented lexicon and posts for the tests.
LEXICON = [(1, "sunny", 3), (2, "calm", 1), (3, "gloomy", -2), (4, "awful", -4), (5, "not sunny", -3), (6, "café", 2)]
POSTS = [
    (1, "a sunny day", 3.0), (2, "sunny sunny", 12.0), (3, "Sunny sunny!", 0.0), (4, "not sunny", 3.0),
    (5, "gloomy gloomy gloomy day", -18.0), (6, "sunny, calm day", 1.0), (7, "calm\ncalm awful", 0.0),
    (8, "café sun☀ny", 3.0), (9, "", 0.0), (10, "a sunny day", 3.0), (11, "awful Day", -4.0), (12, None, 0.0),
    (13, "  sunny\t\tsunny \x0b sunny  ", 27.0), (14, "\x1csunny\x1f", 3.0),
]


@pytest.fixture(scope="module")
def lexicon_df(spark):
    return spark.createDataFrame(LEXICON, "line_no int, token string, weight int")


@pytest.fixture(scope="module")
def posts_df(spark):
    rows = [(i, t) for i, t, _ in POSTS]
    return spark.createDataFrame(rows, "post_id long, raw string").withColumn("text", normalize("raw"))


def test_expression_plan_matches_hand_worked_scores(posts_df, lexicon_df):
    scorer = Scorer(lexicon_df)
    got = {r.post_id: r.score for r in scorer.add_score(posts_df, "text").collect()}
    assert got == {i: s for i, _, s in POSTS}


def test_join_plan_matches_expression_plan(posts_df, lexicon_df):
    joined = {r.post_id: r.score for r in score_by_join(posts_df, lexicon_df).collect()}
    assert joined == {i: s for i, _, s in POSTS}


def test_forced_join_plan_used_for_large_lexicons(posts_df, lexicon_df):
    scorer = Scorer(lexicon_df, inline_limit=2)
    assert scorer.inline is None
    got = {r.post_id: r.score for r in scorer.add_score(posts_df, "text", id_col="post_id").collect()}
    assert got == {i: s for i, _, s in POSTS}


def test_token_order_and_repeats(spark):
    lex = InlineLexicon({"good": 2, "bad": -3, "meh": 0})
    words = ["good"] * 4 + ["bad"] * 3 + ["x", "y", "meh"]
    texts = []
    rnd = random.Random(5)
    for _ in range(5):
        rnd.shuffle(words)
        texts.append(" ".join(words))
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    scores = {r[0] for r in df.select(score_column("text", lex)).collect()}
    assert scores == {2 * 16 - 3 * 9}


def test_sql_function_body_equals_dataframe_expression(spark, posts_df):
    lex = InlineLexicon({t: w for _, t, w in LEXICON})
    posts_df.createOrReplaceTempView("score_law_posts")
    via_sql = spark.sql(f"SELECT post_id, {score_sql('text', lex)} AS s FROM score_law_posts").collect()
    assert {r.post_id: r.s for r in via_sql} == {i: s for i, _, s in POSTS}


def test_lexicon_rules(spark):
    rows = [(1, "cool", 2), (2, "cool", 1), (3, None, 3), (4, "drizzle", None), (5, "", 1), (6, "no fun", -3),
            (7, "café", 2), (8, "ok", 0), (9, "late", -1), (10, "late", -2)]
    lex = spark.createDataFrame(rows, "line_no int, token string, weight int")
    eff = {r.token: r.weight for r in effective_lexicon(lex).collect()}
    assert eff == {"cool": 1, "": 1, "no fun": -3, "café": 2, "ok": 0, "late": -2}
    status = {r.line_no: (r.status, r.effective) for r in validate_lexicon(lex).collect()}
    assert status == {1: ("shadowed", False), 2: ("ok", True), 3: ("null", False), 4: ("null", False),
                      5: ("empty", True), 6: ("phrase", True), 7: ("non_ascii", True), 8: ("ok", True),
                      9: ("shadowed", False), 10: ("ok", True)}


def test_token_bag_counts_add_up(spark):
    texts = ["b a b c a b", "", None, "x  x\nx"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "post_id long, text string")
    bags = {r.post_id: {e.token: e.tf for e in r.bag} for r in with_token_bag(df).collect()}
    assert bags == {0: {"a": 2, "b": 3, "c": 1}, 1: {}, 2: {}, 3: {"x": 3}}


def test_score_is_repartition_invariant(spark, sf001):
    from sentiscope.plans.statuses import score_posts

    a = {r.post_id: r.score for r in score_posts(spark, sf001).collect()}
    b = {r.post_id: r.score for r in score_posts(spark, sf001).repartition(3).collect()}
    assert a == b and len(a) > 0


def test_both_plans_agree_on_landed_statuses(spark, sf001):
    from sentiscope.plans.common import posts
    from sentiscope.sources.tables import read_table

    lex = read_table(spark, sf001, "lexicon")
    p = posts(spark, sf001, ())
    expr = {r.post_id: r.score for r in Scorer(lex).add_score(p, "text").collect()}
    join = {r.post_id: r.score for r in score_by_join(p, lex).collect()}
    assert expr == join
    assert any(v != 0 for v in expr.values())


def test_unusable_lexicon_is_rejected_before_scoring(spark):
    rows = [(1, None, 3), (2, "cool", None)]
    lex = spark.createDataFrame(rows, "line_no int, token string, weight int")
    with pytest.raises(ValueError):
        Scorer(lex)
    with pytest.raises(ValueError):
        Scorer(lex, inline_limit=0)


def test_large_lexicons_score_rows_without_an_id_alike(spark, sf001):
    from sentiscope.operators.posts import Scorer
    from sentiscope.sources.tables import read_table

    rows, lexicon = read_table(spark, sf001, "compact_archive").select("batch_dir", "text"), read_table(spark, sf001, "lexicon")
    inline, joined = Scorer(lexicon).add_score(rows), Scorer(lexicon, inline_limit=10).add_score(rows)
    assert inline.exceptAll(joined).isEmpty() and joined.exceptAll(inline).isEmpty()
