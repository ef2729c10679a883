"""Outputs jobs promise to write: JSON reports, envelope text files, saved models."""

from __future__ import annotations

import glob
import json
import os


from sentiscope.plans import archive, learning, statuses
from sentiscope.sources.archive import CSV_WRITE
from sentiscope.sources.files import read_envelope_stream
from sentiscope.sources.tables import read_table
from sentiscope.streaming import jobs
from sentiscope.streaming.runner import run, start_append
from sentiscope.operators.posts import Scorer


def _json_objects(folder: str) -> list[dict]:
    out = []
    for f in glob.glob(os.path.join(folder, "part-*.json")):
        out += [json.loads(line) for line in open(f) if line.strip()]
    return out


def test_search_report_json_keeps_numbers(spark, sf001, scratch):
    archive.archive_search_report(spark, sf001, output=f"{scratch}/report")
    [obj] = _json_objects(f"{scratch}/report")
    assert isinstance(obj["stats"]["post_count"], int) and isinstance(obj["stats"]["score_sum"], float)
    assert all(isinstance(e["score"], float) for e in obj["top"] + obj["bottom"])


def test_polarity_report_json_is_one_typed_object(spark, sf001, scratch):
    archive.keyword_topic_polarity_report(spark, sf001, output=f"{scratch}/polarity")
    [obj] = _json_objects(f"{scratch}/polarity")
    assert set(obj) <= {"topics", "keyword", "most_negative", "most_positive"}
    assert all(len(v) == 3 and all(isinstance(x, int) for x in v) for v in obj["topics"].values())


def test_envelope_files_feed_the_stream_scorer(spark, sf001, scratch):
    statuses.write_envelopes(spark, sf001, f"{scratch}/envelopes")
    lines = read_envelope_stream(spark, f"{scratch}/envelopes")
    archive_rows, rejected = jobs.envelope_streams(lines, Scorer(read_table(spark, sf001, "lexicon")), "wide")
    run(start_append(archive_rows, f"{scratch}/wide", f"{scratch}/ck", fmt="csv", partition_by=("batch_key",),
                     options=CSV_WRITE))
    run(start_append(rejected, f"{scratch}/rej", f"{scratch}/ck_r"))
    from sentiscope.sources.archive import read_wide

    assert read_wide(spark, f"{scratch}/wide").count() == statuses.build_envelopes(spark, sf001).count()
    assert spark.read.parquet(f"{scratch}/rej").count() == 0


def test_saved_model_labels_new_posts(spark, sf001, scratch):
    learning.polarity_classifier(spark, sf001, model_path=f"{scratch}/model").count()
    # Made-up posts for the test.
    new = spark.createDataFrame([(1, "great great win"), (2, "awful scam worst")], "post_id long, text string")
    got = learning.predict_polarity(spark, f"{scratch}/model", new).collect()
    assert len(got) == 2 and all(r.predicted in {"positive", "negative", "neutral"} for r in got)
