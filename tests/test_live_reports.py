"""Reports and archives that follow growing tables: the same results as a batch job, also after stops and failures."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sentiscope.plans.archive import keyword_topic_polarity_report
from sentiscope.plans.trends import captured_topic_report, write_topic_list
from sentiscope.streaming import jobs, trends
from sentiscope.streaming.opinion import topic_polarity_report_stream
from tests.compare import bag


def _growing(source: str, scratch: str, name: str, parts: int = 3) -> tuple[str, list]:
    """A data folder like the source whose table `name` is still empty, and the table's rows in several parts."""
    data = Path(scratch) / "data"
    (data / f"{name}.parquet").mkdir(parents=True)
    for file in Path(source).glob("*.parquet"):
        if file.stem != name:
            os.symlink(file, data / file.name)
    table = pq.read_table(f"{source}/{name}.parquet")
    step = -(-len(table) // parts)
    return str(data), [table.slice(i, step) for i in range(0, len(table), step)]


def _land(part, data: str, name: str, number: int) -> None:
    pq.write_table(part, f"{data}/{name}.parquet/part-{number}.parquet")


def _forget_last_commit(checkpoint: str) -> None:
    """Make a stream run its last batch again, as after a failure between its output and its commit."""
    last = max((p for p in Path(checkpoint, "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    (last.parent / f".{last.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_report_grows_with_the_archive(spark, request, scratch, tables):
    source = request.getfixturevalue(tables)
    data, parts = _growing(source, scratch, "wide_archive")
    work = f"{scratch}/work"
    for number, part in enumerate(parts):
        _land(part, data, "wide_archive", number)
        for _ in range(2):
            live = topic_polarity_report_stream(spark, data, work_dir=work).collect()
            assert [r.asDict(True) for r in live] == [r.asDict(True) for r in keyword_topic_polarity_report(spark, data).collect()]
            _forget_last_commit(f"{work}/_checkpoints/report")
    assert spark.read.parquet(f"{work}/published").select("_batch").distinct().count() == len(parts)


def test_report_on_a_keyword_that_is_a_topic_and_one_without_posts(spark, sf001):
    topic = pq.read_table(f"{sf001}/topics.parquet").to_pylist()[0]["topic"]
    for keyword in (topic, "zqzqzq"):
        live, stored = (job(spark, sf001, keyword).first().asDict(True) for job in (topic_polarity_report_stream, keyword_topic_polarity_report))
        assert live == stored and list(live["keyword"]) == [keyword]


def test_report_reads_a_saved_topic_list(spark, sf001, scratch):
    write_topic_list(spark.createDataFrame([(7, 1, " the "), (7, 2, "the"), (7, 3, " "), (8, 4, "the"), (8, 5, "zqzqzq")],
                                           "place_id long, rank int, topic string"), f"{scratch}/list")
    rows = sorted(captured_topic_report(spark, sf001, f"{scratch}/list").collect())
    assert [r[:3] for r in rows] == [(7, 1, "the"), (8, 4, "the"), (8, 5, "zqzqzq")]
    assert rows[0][3:] == rows[1][3:] and rows[0].positive > 0
    assert rows[2][3:] == (0, 0, 0, None, None)


@pytest.mark.parametrize("job", [trends.live_topic_report, trends.trend_following_stream])
def test_archiving_streams_resume_without_lost_or_repeated_posts(spark, sf001, scratch, job):
    data, parts = _growing(sf001, scratch, "statuses", 2)
    work = f"{scratch}/work"
    for number, part in enumerate(parts):
        _land(part, data, "statuses", number)
        job(spark, data, work_dir=work).collect()
        _forget_last_commit(f"{work}/_checkpoints/archive")
    assert bag(job(spark, data, work_dir=work).collect()) == bag(job(spark, sf001).collect())


def test_list_in_force(spark):
    def at(day, hour=0):
        return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)

    # Made-up trend lists: two fetched at the same time, one of null and one that holds for several days.
    lists = spark.createDataFrame([(1, 1, at(2), [(" Rain ",), ("Rain",), ("",), (None,)]), (2, 1, at(2), [("Sun",)]),
                                   (3, 1, at(2, 6), None), (4, 1, at(3), [(str(i),) for i in range(12)])],
                                  "response_id long, place_id long, fetched_at timestamp, trends array<struct<name string>>")
    saved = lists.select("response_id", "place_id", lists.fetched_at.alias("holds_from"), trends.tracked_names("trends").alias("names"))
    assert saved.where("response_id = 1").first().names == ["Rain"]
    posts = spark.createDataFrame([(n, t) for n, t in enumerate([at(1), at(2), at(2, 5), at(2, 6), at(2, 23), at(3), at(9)])],
                                  "post_id int, created_at timestamp")
    found = {r.post_id: r.names for r in trends.with_list_in_force(posts, saved, at(1), at(9)).collect()}
    nine = [str(i) for i in range(9)]
    assert found == {1: ["Sun"], 2: ["Sun"], 3: [], 4: [], 5: nine, 6: nine}


def test_a_running_stream_follows_new_lists(spark, sf001, scratch):
    data, (lists,) = _growing(sf001, scratch, "trend_responses", 1)
    here = lists.filter([p == 1 for p in lists["place_id"].to_pylist()]).sort_by("fetched_at")
    _land(here.slice(0, 0), data, "trend_responses", 0)
    work = f"{scratch}/work"
    assert trends.trend_following_stream(spark, data, work_dir=work).count() == 0
    _land(here, data, "trend_responses", 1)
    # The same statuses are delivered again once the lists have been fetched.
    os.unlink(f"{data}/statuses.parquet")
    os.mkdir(f"{data}/statuses.parquet")
    _land(pq.read_table(f"{sf001}/statuses.parquet"), data, "statuses", 0)
    assert bag(trends.trend_following_stream(spark, data, work_dir=work).collect()) == bag(trends.trend_following_stream(spark, sf001).collect())


@pytest.mark.parametrize("job, key", [(jobs.windowed_sentiment_stream, ["window_start"]),
                                      (jobs.sliding_topic_mentions_stream, ["window_start", "topic"])])
def test_closed_windows_are_published_once(spark, sf001, scratch, job, key):
    data, (table,) = _growing(sf001, scratch, "statuses", 1)
    table = table.sort_by("received_at")
    work, closed = f"{scratch}/work", []
    for number in range(3):
        step = -(-len(table) // 3)
        _land(table.slice(number * step, step), data, "statuses", number)
        result = job(spark, data, work_dir=work)
        closed.append(bag(spark.read.parquet(f"{work}/closed").collect()))
        assert result.count() == result.select(key).distinct().count() > sum(closed[-1].values()) > 0
    assert closed[0] < closed[1] < closed[2]
    _forget_last_commit(f"{work}/_checkpoints/closed")
    assert bag(job(spark, data, work_dir=work).collect()) == bag(job(spark, sf001).collect())
    assert bag(spark.read.parquet(f"{work}/closed").collect()) == closed[2]


def test_report_totals_are_not_added_up_in_one_task(spark, sf001, scratch, monkeypatch):
    from sentiscope.streaming import opinion

    plans, publisher = [], opinion.batch_publisher

    def noting(path, *transform):
        publish = publisher(path, *transform)

        def noted(rows, number):
            plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
            publish(rows, number)
        return noted

    monkeypatch.setattr(opinion, "batch_publisher", noting)
    opinion.topic_polarity_report_stream(spark, sf001, work_dir=scratch)
    assert any("Repartition 1, true" in plan for plan in plans) and not any("Repartition 1, false" in plan for plan in plans)
