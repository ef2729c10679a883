"""An archive moves to a revised lexicon: only affected parts are written anew, and each version stays whole."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sentiscope.operators import posts as scoring
from sentiscope.plans.rollout import ScoredArchive, lexicon_revision_rollout
from tests.compare import bag

LEXICON = "line_no int, token string, weight int"


def _lexicon(spark, **weights):
    return spark.createDataFrame([(n, *entry) for n, entry in enumerate(weights.items())], LEXICON)


@pytest.fixture()
def archive(spark, scratch):
    # Made-up posts: a part for each batch of two.
    rows = [("compact", f"Tweets.2026-03-0{day}_00_00_00.csv", text) for day, texts in enumerate(
        [("good day", "good good"), ("bad day", "plain"), ("fine bad", None), ("", "plain")], 1) for text in texts]
    stored = ScoredArchive(spark, scratch)
    stored.create(spark.createDataFrame(rows, "layout string, batch_dir string, text string").coalesce(1),
                  _lexicon(spark, good=2, bad=-1, fine=1), part_rows=2)
    return stored


def _scores(archive, version):
    return {(r.batch_dir[15:17], r.text): (r.previous, r.score) for r in archive.read(version).collect()}


def test_only_affected_parts_are_written_anew(spark, archive):
    before, first = archive.read(0).inputFiles(), _scores(archive, 0)
    assert first["01", "good good"] == (8, 8) and len(first) == 8
    assert archive.revise(_lexicon(spark, good=3, bad=-1, fine=1)) == 1
    after = archive.read(1).inputFiles()
    changed = {r.batch_dir for r in archive.read(1).where("previous != score").collect()}
    assert changed == {"Tweets.2026-03-01_00_00_00.csv"}
    assert len(set(before) - set(after)) == 1 and len(before) == len(after)
    assert _scores(archive, 1)["01", "good good"] == (8, 12)
    assert _scores(archive, 0) == first
    # A change that evens out in every post of a part leaves that part alone; an equal lexicon makes no version.
    assert archive.revise(_lexicon(spark, good=3, bad=-2, fine=2)) == 2
    evened = archive.read(2).where(F.col("text") == "fine bad").first()
    assert (evened.previous, evened.score) == (0, 0)
    assert archive.revise(_lexicon(spark, good=3, bad=-2, fine=2)) == 2
    assert sorted(f.since for f in archive.files(2).collect()) == [0, 0, 1, 2]


def test_a_failed_revision_leaves_the_archive_as_it_was(spark, archive, monkeypatch):
    first = bag(archive.read(0).collect())
    with monkeypatch.context() as broken:
        broken.setattr(ScoredArchive, "_commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            archive.revise(_lexicon(spark, good=5))
    assert archive.version() == 0 and bag(archive.read(0).collect()) == first
    assert archive.revise(_lexicon(spark, good=5)) == 1
    assert _scores(archive, 1)["02", "bad day"] == (-1, 0)


def test_swapped_versions_and_lexicons_too_large_to_inline(spark, sf001, monkeypatch):
    there = lexicon_revision_rollout(spark, sf001, part_rows=50)
    back = lexicon_revision_rollout(spark, sf001, "lexicon_revision", "lexicon", part_rows=50)
    columns = ["day", "posts", "changed", "flipped"]
    result = bag(there.select(*columns, "old_mean", "new_mean").collect())
    assert result == bag(back.select(*columns, "new_mean", "old_mean").collect())
    inline = scoring.load_inline
    monkeypatch.setattr(scoring, "load_inline", lambda lexicon: inline(lexicon, 3))
    assert bag(lexicon_revision_rollout(spark, sf001, part_rows=500).collect()) == result
