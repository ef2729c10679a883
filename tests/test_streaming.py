"""Streams: restarts from the checkpoint, and stream results against batch computations."""

from __future__ import annotations

import os
import shutil

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sentiscope.functions.timefmt import interval_end
from sentiscope.operators.posts import Scorer
from sentiscope.plans.common import scored
from sentiscope.sources.archive import CSV_WRITE, read_compact
from sentiscope.sources.tables import read_table
from sentiscope.streaming import jobs
from sentiscope.streaming.runner import run, start_append
from sentiscope.streaming.sessions import merge_sessions
from tests.compare import bag


def _split_feed(src_dir: str, dst: str, parts: int) -> list[str]:
    """Copy feed_lines into several Parquet files, in arrival order, in a private folder."""
    table = pq.read_table(os.path.join(src_dir, "feed_lines.parquet")).to_pandas()
    table = table.sort_values("arrived_at", kind="stable").reset_index(drop=True)
    chunks = [table.iloc[i::parts] for i in range(parts)]
    os.makedirs(dst, exist_ok=True)
    paths = []
    for i, c in enumerate(chunks):
        p = os.path.join(dst, f"part{i}")
        os.makedirs(p, exist_ok=True)
        c.to_parquet(os.path.join(p, "feed_lines.parquet"), index=False)
        paths.append(p)
    return paths


def test_compact_scorer_restart_neither_loses_nor_repeats(spark, sf001, scratch):
    parts = _split_feed(sf001, os.path.join(scratch, "src"), 2)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    scorer = Scorer(read_table(spark, sf001, "lexicon"))

    def run_once():
        lines = (spark.readStream.schema("value string, arrived_at timestamp")
                 .option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").parquet(landing))
        archive, _ = jobs.envelope_streams(lines, scorer, "compact")
        run(start_append(archive.repartition("batch_key"), f"{scratch}/archive", f"{scratch}/ckpt", fmt="csv",
                         partition_by=("batch_key",), options=CSV_WRITE))

    shutil.copytree(parts[0], os.path.join(landing, "a"))
    run_once()
    first = read_compact(spark, f"{scratch}/archive").count()
    run_once()
    assert read_compact(spark, f"{scratch}/archive").count() == first
    shutil.copytree(parts[1], os.path.join(landing, "b"))
    run_once()
    streamed = read_compact(spark, f"{scratch}/archive")
    batch = jobs.envelope_streams(read_table(spark, sf001, "feed_lines"), scorer, "compact")[0]
    key = ["score", "text", "batch_key"]
    assert bag(streamed.select(*key).collect()) == bag(batch.select(*key).collect())


def test_wide_stream_equals_file_scoring(spark, sf001):
    from sentiscope.plans.feed import envelope_file_scoring

    streamed = jobs.envelope_stream_scoring_wide(spark, sf001).select("tag", "text", "score", "ingest_date")
    batch = envelope_file_scoring(spark, sf001)
    assert bag(streamed.collect()) == bag(batch.collect())


def test_status_dedup_stream_passes_each_id_once(spark, sf001):
    out = jobs.status_dedup_stream(spark, sf001)
    ids = [r.post_id for r in out.collect()]
    assert len(ids) == len(set(ids)) == read_table(spark, sf001, "statuses").select("id").distinct().count()


def test_status_scorer_keeps_english_topic_posts(spark, sf001):
    out = jobs.status_stream_scoring(spark, sf001).toPandas()
    assert out.post_id.is_unique and len(out) > 0
    assert not out.text.str.contains(",").any()
    assert (out.batch_time.dt.second % 2 == 0).all()


def _windowed_reference(spark, data):
    p = scored(spark, data, ("created_at", "received_at")).toPandas()
    start = p.created_at.dt.floor("10min")
    p = p[p.received_at <= start + pd.Timedelta(minutes=70)]
    g = p.assign(w=start.loc[p.index]).groupby("w")
    return {(k.to_pydatetime()): (len(v), int((v.score > 0).sum()), int((v.score < 0).sum()),
                                  int((v.score == 0).sum()), float(v.score.sum())) for k, v in g}


def test_windowed_stream_matches_batch_rule(spark, sf001):
    got = {r.window_start: (r.posts, r.positive, r.negative, r.neutral, r.score_sum)
           for r in jobs.windowed_sentiment_stream(spark, sf001).collect()}
    assert got == _windowed_reference(spark, sf001)


def test_sessions_match_brute_force(spark, sf001):
    p = scored(spark, sf001, ("author_id", "created_at", "received_at")).toPandas()
    p = p[p.received_at <= p.created_at + pd.Timedelta(hours=1)].sort_values(["author_id", "created_at"])
    expected = set()
    for author, g in p.groupby("author_id"):
        start = last = None
        n, s = 0, 0.0
        for t, sc in zip(g.created_at, g.score):
            if last is not None and (t - last) >= pd.Timedelta(minutes=30):
                expected.add((author, start, last + pd.Timedelta(minutes=30), n, s))
                start, n, s = None, 0, 0.0
            start = start if start is not None else t
            last, n, s = t, n + 1, s + sc
        expected.add((author, start, last + pd.Timedelta(minutes=30), n, s))
    got = jobs.author_sessions_stream(spark, sf001).toPandas()
    got_set = {(r.author_id, pd.Timestamp(r.session_start), pd.Timestamp(r.session_end), r.posts, r.score_sum)
               for r in got.itertuples()}
    norm = {(a, pd.Timestamp(b).tz_localize(None) if pd.Timestamp(b).tzinfo else pd.Timestamp(b),
             pd.Timestamp(c).tz_localize(None) if pd.Timestamp(c).tzinfo else pd.Timestamp(c), d, e)
            for a, b, c, d, e in got_set}
    assert norm == expected


def test_merge_sessions_bridges_and_splits():
    gap = 30
    merged = merge_sessions([(0, 0, 1, 1.0), (40, 50, 2, 2.0), (20, 20, 1, 0.5), (100, 100, 1, 3.0)], gap)
    assert merged == [(0, 50, 4, 3.5), (100, 100, 1, 3.0)]
    assert merge_sessions([(0, 0, 1, 0.0), (30, 30, 1, 0.0)], gap) == [(0, 0, 1, 0.0), (30, 30, 1, 0.0)]


def test_running_topic_counts_include_zero_rows(spark, sf001):
    from sentiscope.operators.matching import tracked_topics

    out = {r.topic: (r.positive, r.negative, r.neutral) for r in jobs.running_topic_polarity_stream(spark, sf001).collect()}
    topics = {r.topic for r in tracked_topics(read_table(spark, sf001, "topics")).collect()}
    assert set(out) == topics
    assert (0, 0, 0) in out.values()


def test_rejected_line_monitor_matches_batch(spark, sf001):
    from sentiscope.operators.envelopes import rejection_reason
    from sentiscope.functions.timefmt import hour_of

    lines = read_table(spark, sf001, "feed_lines")
    batch = (lines.withColumn("reason", rejection_reason("value")).where(F.col("reason").isNotNull())
             .groupBy(hour_of("arrived_at").alias("hour"), "reason").count())
    got = bag(jobs.rejected_line_monitor_stream(spark, sf001).select("hour", "reason", "lines").collect())
    assert got == bag(batch.collect())


def test_keyword_alerts_match_batch(spark, sf001):
    from sentiscope.operators.envelopes import split_envelopes

    lines = read_table(spark, sf001, "feed_lines")
    valid, _ = split_envelopes(lines, keep=("arrived_at",))
    s = Scorer(read_table(spark, sf001, "lexicon")).add_score(valid, "text")
    hits = s.where(F.col("text").contains("the") & (F.col("score") < 0))
    batch = (hits.groupBy(F.window("arrived_at", "10 minutes").start.alias("w")).count()
             .where(F.col("count") >= 2))
    got = jobs.keyword_alert_stream(spark, sf001, keyword="the", threshold=2)
    assert bag(got.select("window_start", "negative_posts").collect()) == \
        bag(batch.collect())


def test_sliding_windows_match_batch_rule(spark, sf001):
    from sentiscope.operators.matching import match_terms, tracked_topics
    from sentiscope.plans.common import posts

    p = posts(spark, sf001, ("created_at", "received_at"))
    m = match_terms(p, tracked_topics(read_table(spark, sf001, "topics")))
    w = m.select(F.window("created_at", "1 hour", "10 minutes").alias("w"), "topic", "received_at")
    batch = (w.where(F.col("received_at") <= F.col("w.end") + F.expr("INTERVAL 60 MINUTES"))
             .groupBy(F.col("w.start").alias("s"), "topic").count())
    got = jobs.sliding_topic_mentions_stream(spark, sf001).select("window_start", "topic", "posts")
    assert bag(got.collect()) == bag(batch.collect())
    assert interval_end is not None


def test_append_mode_emits_each_closed_window_once(spark, sf001, scratch):
    base = scratch
    posts = jobs._scored_distinct(spark, sf001, base, Scorer(read_table(spark, sf001, "lexicon")))
    run(start_append(jobs.windowed_sentiment_stream_df(posts), f"{base}/windows", f"{base}/ckpt_w"))
    emitted = spark.read.parquet(f"{base}/windows").collect()
    final = {r.window_start: tuple(r) for r in jobs.windowed_sentiment_stream(spark, sf001).collect()}
    starts = [r.window_start for r in emitted]
    assert len(starts) == len(set(starts)) and len(starts) > 0
    last_created = read_table(spark, sf001, "statuses").agg(F.max("created_at")).first()[0]
    for r in emitted:
        assert tuple(r) == final[r.window_start]
        assert r.window_end + pd.Timedelta(minutes=70) <= last_created


def test_bad_batch_does_not_stop_the_stream(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(landing, "a"))
    # Made-up feed lines for the test: the first file holds only malformed lines.
    bad = pd.DataFrame({"value": ["no tabs", "", "a\tb\tc\td"],
                        "arrived_at": pd.to_datetime(["2026-03-02 00:00:01"] * 3, utc=True)})
    bad.to_parquet(os.path.join(landing, "a", "feed_lines.parquet"), index=False, coerce_timestamps="us")
    scorer = Scorer(read_table(spark, sf001, "lexicon"))

    def run_once():
        lines = (spark.readStream.schema("value string, arrived_at timestamp")
                 .option("recursiveFileLookup", "true").parquet(landing))
        archive, rejected = jobs.envelope_streams(lines, scorer, "wide")
        run(start_append(archive, f"{scratch}/archive", f"{scratch}/ck_a", fmt="csv",
                         partition_by=("batch_key",), options=CSV_WRITE))
        run(start_append(rejected, f"{scratch}/rejected", f"{scratch}/ck_r"))

    run_once()
    assert spark.read.parquet(f"{scratch}/rejected").count() == 3
    good = pd.DataFrame({"value": ["tw\ta sunny day\t2026-03-02"],
                         "arrived_at": pd.to_datetime(["2026-03-02 00:00:07"], utc=True)})
    os.makedirs(os.path.join(landing, "b"))
    good.to_parquet(os.path.join(landing, "b", "feed_lines.parquet"), index=False, coerce_timestamps="us")
    run_once()
    from sentiscope.sources.archive import read_wide

    rows = read_wide(spark, f"{scratch}/archive").collect()
    assert [(r.tag, r.text, r.batch_key) for r in rows] == [("tw", "a sunny day", "2026-03-02_00_00_10")]
    assert spark.read.parquet(f"{scratch}/rejected").count() == 3


def test_sessions_of_many_authors_share_a_state():
    from sentiscope.streaming.sessions import _sessionizer

    class State:
        exists, hasTimedOut, value = False, False, None

        def getCurrentWatermarkMs(self):
            return 0

        def update(self, value):
            self.exists, self.value = True, value

        def setTimeoutTimestamp(self, ms):
            self.timeout = ms

        get = property(lambda self: self.value)

    def posts(*rows):
        return iter([pd.DataFrame(rows, columns=["author_id", "created_us", "score"])])

    state, update = State(), _sessionizer(30)
    first = pd.concat(update((0,), posts((1, 100, 1.0), (2, 100, 2.0), (1, 150, 1.0)), state))
    assert sorted(zip(first.author_id, first.posts, first.score_sum)) == [(1, 1, 1.0), (1, 1, 1.0), (2, 1, 2.0)]
    second = pd.concat(update((0,), posts((1, 125, 4.0)), state))  # joins the two sessions of author 1
    assert sorted(zip(second.author_id, second.posts, second.score_sum)) == [(1, 0, 0.0), (1, 3, 6.0)]
    assert sorted(zip(*state.value)) == [(1, 100, 150, 3, 6.0), (2, 100, 100, 1, 2.0)]


def test_sessionizer_retires_merged_starts(spark, scratch):
    import datetime as dt

    from sentiscope.streaming.sessions import author_sessions

    landing = os.path.join(scratch, "posts")
    t0 = pd.Timestamp("2026-03-02 10:00:00", tz="UTC")

    def land(name, minutes):
        os.makedirs(os.path.join(landing, name))
        df = pd.DataFrame({"author_id": [1] * len(minutes),
                           "created_at": [t0 + pd.Timedelta(minutes=m) for m in minutes],
                           "score": [1.0] * len(minutes)})
        df["received_at"] = df["created_at"] + pd.Timedelta(minutes=1)
        df.to_parquet(os.path.join(landing, name, "p.parquet"), index=False, coerce_timestamps="us")

    def run_once():
        s = (spark.readStream.schema("author_id long, created_at timestamp, score double, received_at timestamp")
             .option("recursiveFileLookup", "true").parquet(landing))
        from sentiscope.streaming.runner import start_published
        run(start_published(author_sessions(s), f"{scratch}/pub", f"{scratch}/ck"))

    land("a", [0, 50])      # two sessions: starts 10:00 and 10:50
    run_once()
    land("b", [25])         # bridges them into one session starting 10:00
    run_once()
    from sentiscope.streaming.runner import latest_per_key

    final = latest_per_key(spark, f"{scratch}/pub", ["author_id", "session_start"]).where("posts > 0").collect()
    assert [(r.posts, r.session_start.replace(tzinfo=None)) for r in final] == [(3, dt.datetime(2026, 3, 2, 10, 0))]
    assert dt is not None


def test_published_batches_are_cached_only_to_be_transformed(spark, scratch, monkeypatch):
    """Counts of made-up rows in two micro-batches; the second one must find the state of all partitions of the first."""
    from sentiscope.streaming import runner

    cached, evaluated_once = [], runner.evaluated_once
    monkeypatch.setattr(runner, "evaluated_once", lambda batch: cached.append(True) or evaluated_once(batch))
    for number in range(2):
        spark.range(40).write.mode("append").parquet(f"{scratch}/rows")
        for name, transform in (("plain", None), ("changed", lambda rows: rows.where("n > 0"))):
            counts = spark.readStream.schema("id long").parquet(f"{scratch}/rows").groupBy("id").agg(F.count(F.lit(1)).alias("n"))
            runner.run(runner.start_published(counts, f"{scratch}/{name}", f"{scratch}/ck_{name}", transform=transform))
            assert len(cached) == number + (transform is not None)
    for name in ("plain", "changed"):
        latest = runner.latest_per_key(spark, f"{scratch}/{name}", ["id"])
        assert bag(latest.select("id", "n").collect()) == bag((i, 2) for i in range(40))


def test_windowed_counts_hold_across_micro_batches(spark, sf01, scratch):
    from sentiscope import schemas
    from sentiscope.functions.text import normalize, resolve_text
    from sentiscope.streaming.runner import latest_per_key, start_published

    table = pq.read_table(os.path.join(sf01, "statuses.parquet")).to_pandas()
    table = table.sort_values("received_at", kind="stable").reset_index(drop=True)
    landing = os.path.join(scratch, "statuses")
    scorer = Scorer(read_table(spark, sf01, "lexicon"))
    chunks = [table.iloc[k * len(table) // 4:(k + 1) * len(table) // 4] for k in range(4)]
    for i, chunk in enumerate(chunks):
        d = os.path.join(landing, f"f{i}")
        os.makedirs(d)
        chunk.to_parquet(os.path.join(d, "statuses.parquet"), index=False, coerce_timestamps="us")
        # Each round: the dedup stream takes the new file, then the window stream takes
        # that whole dedup batch, as a live pipeline would.
        raw = spark.readStream.schema(schemas.STATUS).option("recursiveFileLookup", "true").parquet(landing)
        run(jobs.start_distinct(raw, f"{scratch}/distinct", f"{scratch}/ck_d"))
        posts = (spark.readStream.schema(schemas.STATUS).parquet(f"{scratch}/distinct")
                 .select("created_at", "received_at", normalize(F.coalesce(resolve_text(), F.lit(""))).alias("text")))
        posts = scorer.add_score(posts, "text")
        run(start_published(jobs.windowed_sentiment_stream_df(posts), f"{scratch}/pub", f"{scratch}/ck_w"))
    got = {r.window_start: (r.posts, r.positive, r.negative, r.neutral, r.score_sum)
           for r in latest_per_key(spark, f"{scratch}/pub", ["window_start"]).collect()}
    assert got == _windowed_reference(spark, sf01)


def test_streams_read_single_files_and_folders_of_part_files_alike(spark, sf001, scratch):
    for name in ("statuses", "feed_lines", "lexicon", "topics"):
        read_table(spark, sf001, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.status_dedup_stream, jobs.rejected_line_monitor_stream, jobs.running_topic_polarity_stream):
        one_file = bag(job(spark, sf001).toPandas())
        assert one_file and one_file == bag(job(spark, scratch).toPandas())


def _land(spark, source, folder, part):
    """Add every second status of a table to another one: those with odd or even ids; the late half may come last."""
    rows = read_table(spark, source, "statuses").where(F.pmod("id", F.lit(2)) == part)
    rows.write.mode("append").parquet(f"{folder}/statuses.parquet")


def test_jobs_go_on_where_they_stopped_and_keep_late_statuses(spark, sf001, scratch):
    for name in ("lexicon", "topics"):
        read_table(spark, sf001, name).write.parquet(f"{scratch}/{name}.parquet")
    for part in (1, 0):
        _land(spark, sf001, scratch, part)
        _land(spark, sf001, scratch, 1)  # delivered again
        ids = jobs.status_dedup_stream(spark, scratch, work_dir=f"{scratch}/dedup")
        topics = jobs.running_topic_polarity_stream(spark, scratch, work_dir=f"{scratch}/topics")
        archive = jobs.status_stream_scoring(spark, scratch, work_dir=f"{scratch}/scoring")
    assert bag(ids.toPandas()) == bag(jobs.status_dedup_stream(spark, sf001).toPandas())
    assert bag(topics.toPandas()) == bag(jobs.running_topic_polarity_stream(spark, sf001).toPandas())
    assert bag(archive.toPandas()) == bag(jobs.status_stream_scoring(spark, sf001).toPandas())


def test_only_statuses_on_a_topic_are_scored(spark, sf001):
    """The score stands above the join with the topics, and is the one of all posts."""
    scorer = jobs.scorer_for(spark, sf001)
    archive, _ = jobs.scored_status_stream(read_table(spark, sf001, "statuses").dropDuplicates(["id"]),
                                           read_table(spark, sf001, "topics"), scorer)
    plan = archive._jdf.queryExecution().optimizedPlan().toString()
    above, _, below = plan.partition("Join LeftSemi")
    assert "aggregate(" in above and below and "aggregate(" not in below
    assert bag(archive.select("post_id", "score").collect()) == bag(
        jobs.status_stream_scoring(spark, sf001).select("post_id", "score").collect())


def test_time_range_of_new_rows_is_read_only_if_there_are_stored_ones(spark, scratch):
    """Made-up rows; copies of an id share their time."""
    from sentiscope.operators.posts import merge_new_keys

    asked = []

    def same_time():
        asked.append(True)
        return F.col("at").between(2, 3) | F.col("at").isNull()

    batches = [([(1, 1), (2, 2), (2, 2), (None, 3)], 3), ([(2, 2), (3, None), (None, 3)], 2), ([(3, None), (4, 3)], 1), ([(4, 3)], 0)]
    for number, (rows, added) in enumerate(batches):
        new = spark.createDataFrame(rows, "id long, at long")
        assert merge_new_keys(spark, new, f"{scratch}/table", "id", same_time) == added
        assert len(asked) == number
    stored = spark.read.parquet(f"{scratch}/table").select("id").collect()
    assert bag(stored) == bag([(1,), (2,), (3,), (4,), (None,), (None,)])  # no null equals another one


def test_statuses_without_text_are_set_aside_in_every_language(spark, odd, scratch):
    from sentiscope.functions.text import resolve_text

    jobs.status_stream_scoring(spark, odd, work_dir=scratch)
    expected = read_table(spark, odd, "statuses").where(resolve_text().isNull()).select("id").distinct().count()
    assert expected and spark.read.parquet(f"{scratch}/no_text").count() == expected


def test_live_search_sees_stored_and_new_posts(spark, sf001, scratch):
    got = jobs.live_archive_search(spark, sf001, pattern="", work_dir=scratch).first()
    stored = read_table(spark, sf001, "compact_archive").where("score is not null").count()
    assert got.stats.post_count == stored + jobs.envelope_stream_scoring_compact(spark, sf001).count()
    again = jobs.live_archive_search(spark, sf001, pattern="", work_dir=scratch).first()
    assert again == got


def test_large_lexicons_score_streams_alike(spark, sf001, scratch, monkeypatch):
    """Below and above the limit for inlined lexicons, and when the work folder is used again after more posts came."""
    data = os.path.join(scratch, "data")
    for name in ("lexicon", "topics"):
        read_table(spark, sf001, name).write.parquet(f"{data}/{name}.parquet")
    landed = read_table(spark, sf001, "statuses").repartition(1).persist()
    early = F.pmod(F.col("id"), F.lit(3)) > 0
    landed.where(early).write.parquet(f"{data}/statuses.parquet")
    inline = jobs.scorer_for
    monkeypatch.setattr(jobs, "scorer_for", lambda *a: Scorer(read_table(spark, data, "lexicon"), inline_limit=10))
    jobs.status_stream_scoring(spark, data, f"{scratch}/work")
    landed.where(~early).unionAll(landed.where(early).limit(50)).write.mode("append").parquet(f"{data}/statuses.parquet")
    joined = jobs.status_stream_scoring(spark, data, f"{scratch}/work").collect()
    windows = jobs.running_topic_polarity_stream(spark, data).collect()
    monkeypatch.setattr(jobs, "scorer_for", inline)
    assert bag(joined) == bag(jobs.status_stream_scoring(spark, sf001).collect())
    assert bag(windows) == bag(jobs.running_topic_polarity_stream(spark, sf001).collect())


def test_statuses_without_an_arrival_time_pass_once(spark, sf001, scratch):
    rows = read_table(spark, sf001, "statuses").limit(3).withColumn("received_at", F.lit(None).cast("timestamp"))
    for _ in range(2):
        rows.write.mode("append").parquet(f"{scratch}/data/statuses.parquet")
        found = jobs.status_dedup_stream(spark, f"{scratch}/data", f"{scratch}/work")
    assert found.count() == found.select("post_id").distinct().count() == rows.select("id").distinct().count()


def _feed_of_many_batches(spark, sf001, folder, n=3000):
    """A made-up feed with a line every five seconds, so that each is a batch of its own, over two days."""
    read_table(spark, sf001, "lexicon").write.parquet(f"{folder}/lexicon.parquet")
    at = F.timestamp_seconds(F.lit(1772445600) + F.col("id") * 5)  # 2026-03-02 10:00 and later
    value = F.format_string("tw\tgood, day %d\t2026-03-02", F.col("id") % 10)
    spark.range(n * 4).where("id < 1500 or id >= 10500").select(value.alias("value"), at.alias("arrived_at")).write.parquet(
        f"{folder}/feed_lines.parquet")


def _assert_few_files_hold_whole_batches(rows, n=3000):
    per_batch = rows.withColumn("file", F.input_file_name()).groupBy("batch_key").agg(F.count_distinct("file").alias("files"))
    assert tuple(per_batch.agg(F.count(F.lit(1)), F.max("files")).first()) == (n, 1)
    assert len(rows.inputFiles()) <= 2 * rows.sparkSession.sparkContext.defaultParallelism


def test_compact_archive_of_many_batches_has_few_files(spark, sf001, scratch):
    _feed_of_many_batches(spark, sf001, scratch)
    rows = jobs.envelope_stream_scoring_compact(spark, scratch, f"{scratch}/work")
    _assert_few_files_hold_whole_batches(rows)
    first = rows.orderBy("batch_time").first()
    assert (first.text, first.batch_key) == ("good  day 0", "2026-03-02_10_00_02")


def test_wide_archive_of_many_batches_has_few_files(spark, sf001, scratch):
    _feed_of_many_batches(spark, sf001, scratch)
    rows = jobs.envelope_stream_scoring_wide(spark, scratch, f"{scratch}/work")
    _assert_few_files_hold_whole_batches(rows)
    first = rows.orderBy("batch_time").first()
    assert (first.tag, first.text, first.batch_key) == ("tw", "good, day 0", "2026-03-02_10_00_05")


def test_live_search_reads_few_files_for_many_batches(spark, sf001, scratch):
    _feed_of_many_batches(spark, sf001, scratch)
    read_table(spark, sf001, "compact_archive").limit(0).write.parquet(f"{scratch}/compact_archive.parquet")
    found = jobs.live_archive_search(spark, scratch, pattern="day 7", work_dir=f"{scratch}/work").first()
    assert found.stats.post_count == 300
    _assert_few_files_hold_whole_batches(read_compact(spark, f"{scratch}/work/archive"))


def test_status_archive_has_a_folder_for_each_day(spark, sf001, scratch):
    keys = {r.batch_key for r in jobs.status_stream_scoring(spark, sf001, scratch).collect()}
    folders = {name for name in os.listdir(f"{scratch}/archive") if "=" in name}
    assert folders == {f"day={key[:10]}" for key in keys} and len(folders) < len(keys)
