"""Approximate answers within their stated bounds, and PageRank against a direct computation."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import functions as F
from sentiscope.operators.sketches import frequent_items, reduce_summary
from sentiscope.plans import social, tokens, topics
from sentiscope.plans.common import posts, scored


def test_reduce_summary_keeps_at_most_k():
    s = pd.Series({"a": 5, "b": 3, "c": 3, "d": 1})
    assert dict(reduce_summary(s, 2)) == {"a": 2}
    assert dict(reduce_summary(s, 4)) == dict(s)


def test_frequent_items_error_bound(spark):
    rows = [("hot",)] * 500 + [(f"w{i % 50}",) for i in range(1000)] + [(f"r{i}",) for i in range(300)]
    df = spark.createDataFrame(rows, "item string").repartition(7)
    k = 20
    rows_out = frequent_items(df, "item", k, fan_in=3).collect()
    est = {r.item: r["count"] for r in rows_out if r.item is not None}
    assert [r["count"] for r in rows_out if r.item is None] == [len(rows)]
    exact = Counter(r[0] for r in rows)
    n = len(rows)
    assert len(est) <= k
    for item, c in exact.items():
        e = est.get(item, 0)
        assert c - n / (k + 1) <= e <= c


def test_quantiles_within_rank_error(spark, sf01):
    got = {r.lang: r for r in tokens.approx_score_quantiles_by_language(spark, sf01).collect()}
    p = scored(spark, sf01, ("lang",)).toPandas()
    for lang, g in p.groupby(p.lang.fillna("<null>")):
        row = got[None if lang == "<null>" else lang]
        assert row.posts == len(g)
        s = g.score
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in set(s)
            assert (s <= v).sum() >= (q - 0.01) * len(s)
            assert (s < v).sum() <= (q + 0.01) * len(s)


def test_distinct_authors_within_five_percent(spark, sf01):
    from sentiscope.operators.matching import match_terms, tracked_topics
    from sentiscope.sources.tables import read_table

    got = {r.topic: r for r in topics.approx_distinct_authors_by_topic(spark, sf01).collect()}
    tp = match_terms(posts(spark, sf01, ("author_id",)), tracked_topics(read_table(spark, sf01, "topics")))
    exact = {r.topic: (r.posts, r.authors) for r in tp.groupBy("topic").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("author_id").alias("authors")).collect()}
    assert set(got) == set(exact)
    for t, (p, a) in exact.items():
        assert got[t].posts == p
        assert abs(got[t].authors_estimate - a) <= 0.05 * a


def _pagerank_direct(edges: list[tuple[str, str]], steps: int = 20, d: float = 0.85) -> dict[str, float]:
    nodes = sorted({u for e in edges for u in e})
    n = len(nodes)
    out = Counter(u for u, _ in edges)
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(steps):
        dangling = sum(rank[v] for v in nodes if out[v] == 0)
        incoming = Counter()
        for u, v in edges:
            incoming[v] += rank[u] / out[u]
        rank = {v: (1 - d) / n + d * (incoming[v] + dangling / n) for v in nodes}
    return rank


def test_mention_rank_on_landed_statuses(spark, sf001):
    import re

    from sentiscope.sources.tables import read_table

    s = read_table(spark, sf001, "statuses").select("id", F.lower("user.screen_name").alias("u"), "text") \
        .distinct().toPandas()
    edges = set()
    for u, t in zip(s.u, s.text.fillna("")):
        if u is None:
            continue
        for h in re.findall(r"@([A-Za-z0-9_]+)", t):
            if h.lower() != u:
                edges.add((u, h.lower()))
    want = _pagerank_direct(sorted(edges))
    got = {r.handle: r.rank for r in social.mention_rank(spark, sf001).collect()}
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9
