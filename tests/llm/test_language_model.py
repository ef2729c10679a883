"""Cross-entropy differences against a plain computation, and by how they tell good documents from bad."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from sentiscope.llm import language_model
from sentiscope.llm.groups import corpus_table
from sentiscope.session import work_root

from .test_quality import area


def word_pairs(text):
    words = (text or "").encode().lower().decode().split()  # only ASCII letters change
    return list(zip(["<s>", *words], [*words, "</s>"])) if words else []


def plain_scores(docs, target, background):
    """Mean difference of the log probabilities of each text's word pairs, from plain counts."""
    one, two = (Counter(p for t in texts for p in word_pairs(t)) for texts in (target, background))
    tokens = len({b for _, b in [*one, *two]})
    scale = one.total() / two.total() if two else 1

    def log_probability(counts, pair, scale):
        first = sum(n for (a, _), n in counts.items() if a == pair[0])
        return np.log((counts[pair] * scale + 0.1) / (first * scale + 0.1 * tokens))

    return [np.mean([log_probability(one, p, 1) - log_probability(two, p, scale) for p in word_pairs(t)])
            if word_pairs(t) else None for t in docs]


@pytest.mark.parametrize("frequent", [1_000_000, 12, 0.5])
def test_scores_equal_a_plain_computation(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    target, rest = ["the cat sat", "The dog ran the cat", None, ""], ["Öl & $$$", "x", "the end", "zz " * 4000]
    texts = [*target, *rest, "the cat", "unseen words", " \n"]
    docs = [(i, t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([(*d, "clash") for d in [*docs, docs[0]]], "doc_id long, text string, score string")
    few, others = frame.where("doc_id between 1 and 3"), frame.where("doc_id between 4 and 7")
    rows = language_model.loss_differences(frame, few, others).collect()
    assert sorted(r.doc_id for r in rows) == [0, *range(len(texts))]
    expected = plain_scores(texts, target[1:], rest)
    for r in rows:
        assert r.n_tokens == len(word_pairs(texts[r.doc_id]))
        assert r.score == (None if expected[r.doc_id] is None else pytest.approx(expected[r.doc_id], abs=1e-9))


def test_empty_corpora(spark):
    frame = spark.createDataFrame([(1, "a b"), (None, "a"), (3, None)], "doc_id long, text string")
    nothing = frame.limit(0)
    assert language_model.loss_differences(nothing, frame, nothing).count() == 0
    assert {r.score for r in language_model.loss_differences(frame, nothing, frame).collect()} == {0.0, None}
    assert {r.score for r in language_model.loss_differences(frame, nothing, nothing).collect()} == {0.0, None}
    assert language_model.loss_differences(frame, frame, nothing).count() == 3


def test_bad_documents_have_lower_scores(spark, sf01):
    labels = {r.doc_id: r.quality for r in corpus_table(spark, sf01, "labels").collect()}
    rows = [r for r in language_model.document_loss_differences(spark, sf01).collect() if r.doc_id in labels]
    assert area([r.score for r in rows], [labels[r.doc_id] for r in rows]) > 0.85


@pytest.mark.parametrize("together", [1_000_000, 5])
def test_target_named_by_ids(spark, monkeypatch, together):
    monkeypatch.setattr(language_model, "FREQUENT", together)
    texts = ["the cat sat", "a dog ran", None, "the cat ran", "the dog sat", "", "the cat sat on the cat"]
    docs = spark.createDataFrame([*enumerate(texts), (0, "one more"), (None, "the end")], "doc_id long, text string")
    chosen = spark.createDataFrame([(0,), (0,), (3,), (2,), (None,), (99,)], "doc_id long")
    rows = language_model.loss_differences(docs, chosen, docs).collect()
    every = [*texts, "one more", "the end"]
    expected = plain_scores(every, [texts[0], texts[3], "one more"], every)
    wanted = sorted((i, round(x, 9)) for i, x in zip([*range(len(texts)), 0, -1], expected) if x is not None)
    assert sorted((-1 if r.doc_id is None else r.doc_id, round(r.score, 9)) for r in rows if r.n_tokens) == wanted
    assert sorted(r.doc_id for r in rows if r.score is None) == [2, 5]


def test_work_files_are_smaller_than_the_texts(spark, scratch):
    """Most pairs of words occur once, so files with a row for each pair would be larger than the texts."""
    folder = Path(work_root(spark).removeprefix("file:")) / "sentiscope"
    rng = np.random.default_rng(5)
    texts = [" ".join(f"{n:x}" for n in rng.integers(0, 20_000, 400)) for _ in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.coalesce(1).write.parquet(f"{scratch}/docs")  # one file, so that the texts are counted together
    docs = spark.read.parquet(f"{scratch}/docs")
    before = set(folder.rglob("*.parquet"))
    assert language_model.loss_differences(docs, docs.where("doc_id % 3 = 0"), docs).count() == len(texts)
    written = sum(f.stat().st_size for f in set(folder.rglob("*.parquet")) - before)
    assert 0 < written < sum(map(len, texts))
