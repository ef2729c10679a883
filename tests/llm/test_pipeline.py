"""The stages one after the other: what goes, what stays, and odd rows."""

import re

import pytest

import corpus_pipeline
from sentiscope.llm.groups import corpus_table, written

from .test_decontamination import brute_force as passages
from .test_near_copies import brute_force as near_copies


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages(spark, folder):
    from ..conftest import data_root

    data = str(data_root() / folder)
    docs = corpus_table(spark, data, "documents")
    labels = {r.doc_id: r.quality for r in corpus_table(spark, data, "labels").collect()}
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(written(stage(spark, results[-1], data), "test"))
    assert all(r.columns == docs.columns for r in results[:-1])
    start, good, clean, single, apart, encoded = ({r.doc_id: r for r in x.collect()} for x in results)
    judged = [i for i in start if labels.get(i) in (0, 1)]
    assert sum((i in good) == (labels[i] == 1) for i in judged) > 0.9 * len(judged)
    assert set(clean) == set(good) and all(r.n_chars == len(r.text) for r in clean.values() if r.text is not None)
    groups = near_copies([(i, r.text) for i, r in clean.items()])
    assert set(single) == {i for i, (_, _, kept) in groups.items() if kept}
    items = [(r.item_id, r.text) for r in corpus_table(spark, data, "benchmark").collect()]
    hits = passages([(i, r.text) for i, r in single.items()], items)
    assert set(apart) == {i for i, (_, hit, _) in hits.items() if not hit}
    assert set(encoded) == set(apart) and all(r.exact and (r["ids"] or not r.text) for r in encoded.values())


def test_odd_rows(spark, sf001):
    text = "These are plain words in a row, and some more of them. "
    rows = [(None, text * 3), (1, None), (2, ""), (3, text * 20000), (4, text), (4, text), (5, text)]
    docs = spark.createDataFrame([(*r, None, None, None, 1, "x") for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, ids int, score string")
    for table in (docs, docs.limit(0)):
        kept = table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = written(stage(spark, kept, sf001), "test")
            assert kept.columns == docs.columns
        last = corpus_pipeline.encode(spark, kept, sf001).collect()
        assert {r.doc_id for r in last} <= {r[0] for r in rows} - {5} and re.match("x*$", "".join(r.score for r in last))


def test_rows_that_share_an_id_are_judged_by_their_own_texts(spark, sf001):
    passage = max((r.text for r in corpus_table(spark, sf001, "benchmark").collect() if r.text), key=len)
    text, other = "one two three four five six seven", "quite another text with its own few words"
    rows = [(4, text), (4, text), (4, other), (2, text), (None, other), (None, text), (1, None), (1, None), (5, passage), (5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    single = corpus_pipeline.keep_one_of_near_copies(spark, docs, sf001)
    expected = [(2, text), (4, other), (1, None), (1, None), (5, passage), (5, "x")]
    assert sorted(map(str, single.collect())) == sorted(map(str, spark.createDataFrame(expected, docs.schema).collect()))
    clean = corpus_pipeline.drop_benchmark_passages(spark, docs, sf001)
    assert clean.columns == docs.columns and sorted(map(str, map(tuple, clean.collect()))) == sorted(
        str(r) for r in rows if r[1] != passage)
