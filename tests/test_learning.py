"""The learned models: classifier quality on held-out posts, near-duplicate groups, themes."""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F
from sentiscope.plans import learning


def test_classifier_quality_on_held_out_posts(spark, sf01, scratch):
    out = learning.polarity_classifier(spark, sf01, model_path=f"{scratch}/model").toPandas()
    assert (out.post_id % 10 == 0).all()
    ok = out.label == out.predicted
    assert ok.mean() >= 0.80
    for label, g in out.groupby("label"):
        assert (g.label == g.predicted).mean() >= 0.60, label
    from pyspark.ml import PipelineModel

    assert PipelineModel.load(f"{scratch}/model") is not None


def test_classifier_keeps_its_length_with_many_words(spark):
    """Made-up posts with ten words each that no other post has: the model stays as short, and all words count in it."""
    rows = [(f"{'good' if i % 2 else 'bad'} " + " ".join(f"w{i}x{j}" for j in range(10)), "positive" if i % 2 else "negative")
            for i in range(1200)]
    train = spark.createDataFrame(rows, "text string, label string")
    assert set(learning.telling_words(train, 2)) == {"good", "bad"}
    model, to_label = learning.train_polarity_model(train)
    assert model.stages[-1].numFeatures == learning.OWN_FEATURES + learning.SHARED_FEATURES < 12_002
    found = to_label.transform(model.transform(train))
    assert found.where("label = predicted").count() == 1200
    own, shared, tokens = (F.aggregate(F.col(c), F.lit(0.0), lambda a, x: a + x) for c in ("own_n", "shared_n", "tokens_n"))
    from pyspark.ml.functions import vector_to_array

    counted = found.select(vector_to_array("own").alias("own_n"), vector_to_array("shared").alias("shared_n"),
                           F.transform("tokens", lambda _: F.lit(1.0)).alias("tokens_n"))
    assert counted.where(own + shared != tokens).count() == 0


def _near(a: set, b: set) -> bool:
    return len(a & b) >= 0.75 * len(a | b)
