"""Jobs without reference SQL, checked against direct pandas computations."""

from __future__ import annotations

import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sentiscope.operators import search
from sentiscope.plans import archive, searches


def _table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _clean_topic(t: str) -> str:
    return re.sub(r"[^\x00-\x7f]", "", t.strip(" "))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_keyword_topic_report_matches_pandas(spark, request, folder):
    data = request.getfixturevalue(folder)
    wide = _table(data, "wide_archive")
    wide = wide[wide.score.notna()].assign(text=lambda d: d.text.fillna(""))
    topics = _table(data, "topics")
    names = {_clean_topic(t) for r, t in zip(topics["rank"], topics.topic) if 1 <= r <= 9} - {""}

    def counts(rows):
        return [int((rows.score > 0).sum()), int((rows.score < 0).sum()), int((rows.score == 0).sum())]

    kw = "Night Market"
    hits = wide[wide.text.str.contains(kw, regex=False)]
    neg = hits[hits.score < 0].sort_values(["score", "text"], ascending=[True, True])
    pos = hits[hits.score > 0].sort_values(["score", "text"], ascending=[False, False])
    got = archive.keyword_topic_polarity_report(spark, data, kw).first()
    assert got.topics == {t: counts(wide[wide.text.str.contains(t, regex=False)]) for t in names}
    assert got.keyword == {kw: counts(hits)}
    assert got.most_negative == (neg.text.iloc[0] if len(neg) else None)
    assert got.most_positive == (pos.text.iloc[0] if len(pos) else None)


def _report(rows: pd.DataFrame, k: int = 5):
    ordered = sorted(zip(rows.score, rows.text), key=lambda x: (x[0], x[1].encode()), reverse=True)
    stats = (float(rows.score.sum()) if len(rows) else 0.0, len(rows), float(rows.score.mean()) if len(rows) else None)
    return ordered[:k], ordered[-k:] if ordered else [], stats


def test_web_search_answers_for_plain_patterns(spark, sf001):
    compact = _table(sf001, "compact_archive")
    compact = compact[compact.score.notna()].assign(text=lambda d: d.text.fillna(""))
    reqs = _table(sf001, "search_requests").assign(p=lambda d: d.query_str.fillna(""))
    got = {r.request_id: r for r in searches.web_search_answers(spark, sf001).collect()}
    assert set(got) == set(reqs.request_id)
    checked = 0
    for rid, p in zip(reqs.request_id, reqs.p):
        if not re.fullmatch(searches.LITERAL_PATTERN.strip("^$"), p) or not p.isascii():
            continue
        rows = compact[compact.text.str.lower().str.contains(p.lower(), regex=False)]
        top, bottom, stats = _report(rows)
        r = got[rid]
        assert r.valid
        assert [(e.score, e.text) for e in r.top] == top
        assert [(e.score, e.text) for e in r.bottom] == bottom
        assert (r.stats.score_sum, r.stats.post_count) == stats[:2]
        checked += 1
    assert checked > 10


def test_web_search_answers_for_regular_expressions(spark, sf001, scratch):
    """Made-up requests: expressions that mean the same in Java and in Python, invalid ones, and none."""
    patterns = ["sun+y", "gr.at", "win$", "^rt", "(rain|snow)", "\\bha\\b", "[a-c]{3}", "zq+x", None, "(", "[a-", "*", "a{"]
    requests = pd.DataFrame({"request_id": range(2 * len(patterns)), "requested_at": pd.Timestamp("2026-03-02", tz="UTC"),
                             "session_id": "s", "query_str": patterns * 2})
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    requests.to_parquet(os.path.join(folder, "search_requests.parquet"), index=False, coerce_timestamps="us")
    spark.read.parquet(f"{sf001}/compact_archive.parquet").write.parquet(f"{folder}/compact_archive.parquet")
    compact = _table(sf001, "compact_archive")
    compact = compact[compact.score.notna()].assign(text=lambda d: d.text.fillna(""))
    got = {r.request_id: r for r in searches.web_search_answers(spark, folder).collect()}
    assert len(got) == len(requests)
    for i, p in enumerate(patterns * 2):
        if p in ("(", "[a-", "*", "a{"):
            assert got[i].valid is False and got[i].top is None and got[i].bottom is None and got[i].stats is None
            continue
        rows = compact[compact.text.str.contains(p or "", case=False, regex=True)]
        top, bottom, stats = _report(rows)
        assert got[i].valid and [tuple(e) for e in got[i].top] == top and [tuple(e) for e in got[i].bottom] == bottom
        assert tuple(got[i].stats) == stats


def test_searches_that_differ_only_in_case_are_matched_once(spark, scratch, monkeypatch):
    """Made-up requests and posts."""
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    patterns = ["win", "WIN", "Win", " win", "WIN$", "win$", "\\Bin", "\\bin", "", None]
    pd.DataFrame({"request_id": range(len(patterns)), "requested_at": pd.Timestamp("2026-03-02", tz="UTC"), "session_id": "s",
                  "query_str": patterns}).to_parquet(f"{folder}/search_requests.parquet", index=False, coerce_timestamps="us")
    spark.createDataFrame([("Tweets.2026-03-02_00_00_00.csv", s, t) for s, t in (
        (1.0, "a Win"), (2.0, "WINTER"), (2.0, "WINTER"), (None, "win"), (3.0, None), (-1.0, "w\u0130n"))],
        "batch_dir string, score double, text string").write.parquet(f"{folder}/compact_archive.parquet")
    searched, match_terms = [], searches.match_terms

    def noting(rows, terms, **columns):
        searched.extend(r[0] for r in terms.collect())
        return match_terms(rows, terms, **columns)

    monkeypatch.setattr(searches, "match_terms", noting)
    got = {r.request_id: tuple(r.stats)[:2] for r in searches.web_search_answers(spark, folder).collect()}
    assert sorted(searched) == [" win", "win"]
    assert [got[i] for i in range(len(patterns))] == [(5.0, 3)] * 3 + [(1.0, 1)] * 3 + [(5.0, 3), (0.0, 0), (7.0, 5), (7.0, 5)]


def test_summaries_with_ties_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(search, "HELD_KEYS", 2)
    rows = [(key, float(i % 4 - 1), text) for key in "abc" for i in range(30) for text in ("x", "é", "x")] + [("d", -0.0, "z")]
    df = spark.createDataFrame(rows, "key string, score double, text string").repartition(7)
    for k in (2, 100):
        got = {r.key: (r.top, r.bottom, r.score_sum, r.post_count) for r in search.summaries(df, k, ("key",)).collect()}
        assert set(got) == set("abcd")
        for key, (top, bottom, total, n) in got.items():
            part = pd.DataFrame([r[1:] for r in rows if r[0] == key], columns=["score", "text"])
            assert ([tuple(x) for x in top], [tuple(x) for x in bottom], (total, n)) == (*_report(part, k)[:2], _report(part)[2][:2])
    assert tuple(search.search_report(df.limit(0)).first()) == ([], [], (0.0, 0, None))


def test_reports_read_the_archive_once_for_each_question(spark, sf001):
    def scans(df, table):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return sum("FileScan" in line and table in line for line in plan.splitlines())

    assert scans(archive.archive_search_report(spark, sf001), "compact_archive") == 1
    assert scans(archive.keyword_topic_polarity_report(spark, sf001), "wide_archive") == 2


def test_search_term_popularity_folds_case_and_space(spark, sf001):
    reqs = _table(sf001, "search_requests")
    reqs = reqs.assign(term=reqs.query_str.map(lambda q: None if q is None else q.strip().lower()),
                       day=reqs.requested_at.dt.tz_convert("UTC").dt.date)
    reqs = reqs[reqs.term.notna() & (reqs.term != "")]
    want = {(d, t): (len(g), g.session_id.nunique()) for (d, t), g in reqs.groupby(["day", "term"])}
    got = {(r.day, r.term): (r.requests, r.sessions) for r in searches.search_term_popularity(spark, sf001).collect()}
    assert got == want


def test_session_summary_counts_invalid_patterns(spark, scratch):
    import datetime as dt

    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # Made-up requests for the test.
    pd.DataFrame({"request_id": [1, 2, 3, 4, 5], "requested_at": [t0 + dt.timedelta(minutes=i) for i in range(5)],
                  "session_id": ["s1", "s1", "s1", "s2", "s2"], "query_str": ["(", "rain", "rain", None, "a{1,"]}
                 ).to_parquet(os.path.join(folder, "search_requests.parquet"), index=False, coerce_timestamps="us")
    got = {r.session_id: (r.requests, r.distinct_terms, r.invalid) for r in
           searches.search_session_summary(spark, folder).collect()}
    assert got == {"s1": (3, 2, 1), "s2": (2, 1, 1)}


def test_archive_preview_takes_rows_of_one_batch(spark, sf001):
    compact = _table(sf001, "compact_archive")
    key = compact.batch_dir.iloc[0][len("Tweets."):-len(".csv")]
    rows = archive.archive_preview(spark, sf001, batch_key=key, n=3).collect()
    m = (compact.batch_dir == f"Tweets.{key}.csv").sum()
    assert len(rows) == min(3, m) and all(r.batch_dir == f"Tweets.{key}.csv" for r in rows)
    assert archive.archive_preview(spark, sf001, batch_key="1999-01-01_00_00_00").count() == 0


def test_shift_drivers_add_up_to_the_move_of_the_mean(spark, sf001):
    from sentiscope.plans.tokens import sentiment_shift_drivers
    from sentiscope.plans.topics import sentiment_shift_alert

    moves = {(r.topic, r.day): r.change for r in sentiment_shift_alert(spark, sf001, 0.0, 1).collect()}
    added = {(r.topic, r.day): r.total for r in sentiment_shift_drivers(spark, sf001).groupBy("topic", "day").agg(
        F.sum("change").alias("total")).collect()}
    assert added and added.keys() <= moves.keys()
    assert all(abs(move - added.get(key, 0.0)) < 1e-9 for key, move in moves.items())
