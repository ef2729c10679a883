"""The quality model by its accuracy on held-out documents, and its parts by their laws."""

import zlib

import numpy as np
import pytest

from sentiscope.llm import quality
from sentiscope.llm.groups import corpus_table


def area(scores, labels):
    """Chance that a document of label 1 has a higher score than one of label 0; ties count half."""
    good, bad = (np.array([s for s, x in zip(scores, labels) if x == k]) for k in (1, 0))
    return ((good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2).item()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_held_out_accuracy(spark, folder):
    from ..conftest import data_root

    data = str(data_root() / folder)
    labels = {r.doc_id: r.quality for r in corpus_table(spark, data, "labels").collect()}
    rows = quality.document_quality(spark, data).collect()
    assert len(rows) == corpus_table(spark, data, "documents").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    tested = [(r.score, labels[r.doc_id], r.predicted) for r in rows if r.held_out and labels.get(r.doc_id) in (0, 1)]
    scores, truth, predicted = zip(*tested)
    assert area(scores, truth) > 0.93
    assert np.mean(np.array(truth) == np.array(predicted)) > 0.9


def test_statistics_of_a_text_do_not_depend_on_its_neighbours():
    texts = [b"One word.", b"", b"two words", b" ends blank ", b"$"]
    together = quality.statistics(np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum([0, *map(len, texts)]))
    alone = [quality.statistics(np.frombuffer(t, dtype=np.uint8), np.array([0, len(t)]))[0] for t in texts]
    assert np.array_equal(together, alone)


def test_isotonic_levels_ascend_and_keep_the_mean():
    draw = np.random.default_rng(2)
    scores, labels, weights = np.sort(draw.random(200)), draw.random(200), draw.integers(1, 9, 200)
    steps, levels = quality.isotonic(scores, labels, weights)
    assert (np.diff(levels) > 0).all() and (np.diff(steps) > 0).all()
    assert quality.isotonic(np.arange(3.0), np.array([0.0, 1.0, 0.0]), np.ones(3))[1].tolist() == [0, 0.5]


def test_odd_rows(spark):
    rows = [(None, "a text"), (1, None), (2, ""), (3, "x" * 300000), (4, "plain words."), (4, "plain words.")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 0), (3, None), (4, 1), (None, 1), (2, 7)], "doc_id long, quality int")
    assert len(quality.quality_scores(docs, labels).collect()) == 6
    assert {r.score for r in quality.quality_scores(docs, labels.limit(0)).collect()} == {1.0}
    assert quality.quality_scores(docs.limit(0), labels).count() == 0
