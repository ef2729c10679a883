"""Archive storage round trips, keyed merges, compaction, and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from sentiscope.plans import archive, maintenance, statuses, topics, trends
from sentiscope.sources.archive import read_compact, read_legacy_batches, read_wide, write_compact, write_wide
from sentiscope.sources.tables import read_table
from tests.compare import bag


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_wide_csv_round_trip_keeps_odd_text(spark, scratch):
    # Made-up rows with quotes, commas, backslashes, CR/LF and outer spaces.
    rows = [("tw", '  q "x", y\\ ', 1.0, dt.date(2026, 3, 2), "2026-03-02_00_00_02"),
            ("", "", -0.0, None, "2026-03-02_00_00_02"), ("tw ", "a\r\nb\rc", 2.0, None, "2026-03-02_00_00_04")]
    df = spark.createDataFrame(rows, "tag string, text string, score double, ingest_date date, batch_key string")
    write_wide(df, f"{scratch}/wide")
    back = read_wide(spark, f"{scratch}/wide").select("tag", "text", "score", "ingest_date", "batch_key")
    assert bag(back.collect()) == bag(rows)
    write_compact(df.select("score", "text", "batch_key"), f"{scratch}/compact")
    back = read_compact(spark, f"{scratch}/compact").select("score", "text", "batch_key")
    assert bag(back.collect()) == bag([(r[2], r[1], r[4]) for r in rows])


def test_legacy_batch_folders(spark, scratch):
    for key, lines in {"2020-04-28_07_51_30": ['3.0,a sunny day\n'], "2020-04-28_07_51_32": ['-1.0,meh\n', '0.0,x\n']}.items():
        d = os.path.join(scratch, f"Tweets.{key}.csv")
        os.makedirs(d)
        with open(os.path.join(d, "part-00000"), "w") as f:
            f.writelines(lines)
        open(os.path.join(d, "_SUCCESS"), "w").close()
    got = read_legacy_batches(spark, scratch).collect()
    assert sorted((r.batch_dir, r.score, r.text) for r in got) == [
        ("Tweets.2020-04-28_07_51_30.csv", 3.0, "a sunny day"),
        ("Tweets.2020-04-28_07_51_32.csv", -1.0, "meh"), ("Tweets.2020-04-28_07_51_32.csv", 0.0, "x")]


def test_legacy_folders_keep_quoted_text(spark, scratch):
    # Made-up text, written as Spark writes CSV by default.
    rows = [("tw", 'say "hi", friend', 2.0, "2020-04-28"), ("tw", "plain", -1.0, "2020-04-28")]
    df = spark.createDataFrame(rows, "tag string, text string, score double, ingest_date string")
    df.write.csv(f"{scratch}/Tweets.2020-04-28_07_51_30.csv")
    back = read_legacy_batches(spark, scratch, "wide").select("tag", "text", "score", "ingest_date")
    assert bag(back.collect()) == bag(rows)


def test_lost_batches_are_recovered_once(spark, sf001, scratch):
    for name in ("lexicon", "compact_archive", "feed_lines"):
        read_table(spark, sf001, name).write.parquet(f"{scratch}/{name}.parquet")
    assert maintenance.lost_batch_recovery(spark, scratch).count() > 0
    maintenance.recover_lost_batches(spark, scratch, f"{scratch}/compact_archive.parquet", f"{scratch}/rejected")
    assert maintenance.lost_batch_recovery(spark, scratch).count() == 0
    set_aside = spark.read.parquet(f"{scratch}/rejected").count()
    maintenance.recover_lost_batches(spark, scratch, f"{scratch}/compact_archive.parquet", f"{scratch}/rejected")
    assert spark.read.parquet(f"{scratch}/rejected").count() == set_aside > 0


def test_merge_into_keyed_table_is_idempotent(spark, sf001, scratch):
    table = f"{scratch}/scored"
    first = statuses.merge_scored_posts(spark, sf001, table)
    again = statuses.merge_scored_posts(spark, sf001, table)
    assert first > 0 and again == 0
    t = spark.read.parquet(table)
    assert t.count() == t.select("post_id").distinct().count() == first


def test_compaction_keeps_every_row(spark, odd, scratch):
    rows = maintenance.compact_archive_rows(spark, odd)
    maintenance.compact_archive(spark, rows, f"{scratch}/v1", rows_per_file=500)
    v1 = spark.read.parquet(f"{scratch}/v1").select("day", "batch_key", "score", "text")
    assert bag(v1.collect()) == bag(rows.collect())
    maintenance.compact_archive(spark, v1, f"{scratch}/v2", rows_per_file=500)
    v2 = spark.read.parquet(f"{scratch}/v2").select("day", "batch_key", "score", "text")
    assert bag(v2.collect()) == bag(v1.collect())
    days = v1.select("day").distinct().count()
    files = [f for _, _, fs in os.walk(f"{scratch}/v1") for f in fs if f.endswith(".parquet")]
    assert len(files) <= days * (rows.count() // 500 + 2)
    pruned = spark.read.parquet(f"{scratch}/v1").where(F.col("day") == dt.date(2026, 3, 3))
    assert "PartitionFilters: [isnotnull(day" in pruned._jdf.queryExecution().executedPlan().toString()


def test_published_compaction_table(spark, sf001, scratch):
    out = maintenance.archive_compaction(spark, sf001, table="compaction_test_table")
    assert out.count() == read_table(spark, sf001, "compact_archive").count()
    # A next version without some of the days shows exactly its own rows.
    rows = maintenance.compact_archive_rows(spark, sf001).where(F.dayofmonth("day") % 2 == 0)
    maintenance.compact_archive(spark, rows, f"{scratch}/next")
    maintenance.publish_table(spark, "compaction_test_table", f"{scratch}/next")
    assert spark.table("compaction_test_table").count() == rows.count()


def test_backfill_job_writes_partitioned_archive(spark, sf001, scratch):
    n = maintenance.run_rescore_backfill(spark, sf001, f"{scratch}/backfill", dt.date(2026, 4, 1))
    assert n == read_table(spark, sf001, "compact_archive").count()
    assert any(d.startswith("batch_key=") for d in os.listdir(f"{scratch}/backfill"))
    assert maintenance.run_rescore_backfill(spark, sf001, f"{scratch}/backfill", dt.date(2026, 4, 2)) == n


def test_topic_list_json_round_trip(spark, sf001, scratch):
    got = trends.trend_topic_capture(spark, sf001)
    trends.write_topic_list(got, f"{scratch}/topics")
    assert bag(trends.read_topic_list(spark, f"{scratch}/topics").collect()) == bag(got.collect())


def test_union_scan_prunes_by_batch_time(spark, sf001):
    start, end = dt.datetime(2026, 3, 3), dt.datetime(2026, 3, 4)
    df = archive.archive_union_scan(spark, sf001, start, end)
    assert "PushedFilters: [IsNotNull(batch_dir), GreaterThanOrEqual(batch_dir" in _plan(df)
    rows = df.collect()
    assert rows and all(start <= r.batch_time <= end for r in rows)


def test_scoring_stays_in_the_jvm_without_shuffle(spark, sf001):
    df = maintenance.score_sql_function(spark, sf001)
    plan = _plan(df)
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_topic_matching_broadcasts_the_topic_list(spark, sf001):
    plan = _plan(topics.hourly_topic_polarity(spark, sf001))
    assert "BroadcastNestedLoopJoin" in plan and "EvalPython" not in plan


def test_top_k_uses_bounded_sort(spark, sf001):
    plan = _plan(archive.top_positive_keyword_matches(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_ranked_positions_are_dense(spark, sf001):
    rows = archive.ranked_posts(spark, sf001).collect()
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda r: r.position)
    keys = [(r.score, r.text) for r in ordered]
    assert keys == sorted(keys, reverse=True)


def test_column_pruning_reaches_the_scan(spark, sf001):
    plan = _plan(statuses.arrival_lag_report(spark, sf001))
    assert "ReadSchema: struct<created_at:timestamp,received_at:timestamp>" in plan


def test_envelope_file_job_round_trips_its_csv(spark, odd, scratch):
    from pyspark.sql import types as T

    from sentiscope.functions.timefmt import strict_date
    from sentiscope.plans import feed
    from sentiscope.sources.archive import CSV_READ

    feed.score_envelope_file(spark, odd, f"{scratch}/wide", f"{scratch}/rejected")
    schema = T.StructType([T.StructField(n, t) for n, t in [("tag", T.StringType()), ("text", T.StringType()),
                                                             ("score", T.DoubleType()), ("ingest_date", T.StringType())]])
    back = (spark.read.schema(schema).options(**CSV_READ).csv(f"{scratch}/wide")
            .select(F.coalesce("tag", F.lit("")).alias("tag"), F.coalesce("text", F.lit("")).alias("text"),
                    "score", strict_date("ingest_date").alias("ingest_date")))
    assert bag(back.collect()) == bag(feed.envelope_file_scoring(spark, odd).collect())
    lines = read_table(spark, odd, "feed_lines").count()
    assert back.count() + spark.read.parquet(f"{scratch}/rejected").count() == lines
