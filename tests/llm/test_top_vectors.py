"""Top vectors against all inner products."""

import math

import numpy as np
import pytest

from sentiscope.llm import top_vectors
from sentiscope.llm.groups import corpus_table


def brute_force(rows, queries, k):
    """The k best (score, id) of each query, ties to the smaller id."""
    return {q: sorted(((-int(np.dot(v, w)), i) for i, w in rows if i != q))[:k] for q, v in queries}


def found(df):
    result = {}
    for r in sorted(df.collect(), key=lambda r: (r[0], r[1])):
        result.setdefault(r[0], []).append((-r[3], r[2]))
        assert r[1] == len(result[r[0]])
    return result


@pytest.mark.parametrize("folder,block", [("sf0.01", 8192), ("odd", 100)])
def test_embeddings(spark, folder, block, monkeypatch):
    from ..conftest import data_root

    monkeypatch.setattr(top_vectors, "BLOCK_ROWS", block)
    monkeypatch.setattr(top_vectors, "BLOCK_QUERIES", 4)
    data = str(data_root() / folder)
    rows = [(r.vec_id, [math.floor(256 * x) for x in r.embedding]) for r in corpus_table(spark, data, "embeddings").collect()
            if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    expected = brute_force(rows, [r for r in rows if r[0] % 50 == 0], 5)
    assert found(top_vectors.embedding_neighbours(spark, data)) == expected


def test_ties_few_rows_and_none(spark):
    rows = [(i, [1, 2, 0]) for i in range(50)] + [(100, [-5, 3, 9]), (101, [0, 0, 0])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, vector array<int>, score string")
    queries = frame.where("vec_id in (0, 3, 100, 101)")
    assert found(top_vectors.top_vectors(frame, queries)) == brute_force(rows, [r for r in rows if r[0] in (0, 3, 100, 101)], 5)
    # The query's own row, many times over, leaves room for the others.
    repeated = [(7, [9, 9, 9])] * 40 + rows
    copies = spark.createDataFrame(repeated, "vec_id long, vector array<int>").where("vec_id <> 7 or vector[0] = 9").coalesce(1)
    expected = {7: sorted((-int(np.dot([9, 9, 9], w)), i) for i, w in repeated if i != 7)[:5]}
    assert found(top_vectors.top_vectors(copies, copies.where("vec_id = 7").limit(1))) == expected
    few = frame.where("vec_id >= 100")
    assert found(top_vectors.top_vectors(few, few)) == brute_force(rows[-2:], rows[-2:], 5)
    assert top_vectors.top_vectors(frame.limit(0), queries).count() == 0
    assert top_vectors.top_vectors(frame, queries.limit(0)).count() == 0


def test_a_search_stops_only_when_no_other_row_can_be_among_the_best():
    draw = np.random.default_rng(1)
    for spread in (1, 5, 200):
        vectors = (draw.normal(size=(3000, 12)) * spread * np.geomspace(20, 1, 12)).astype(np.int64)
        index = top_vectors.ImpactIndex(vectors)
        for query, (rows, scores) in zip(vectors[:20], index.search(vectors[:20], 5), strict=True):
            exact = vectors @ query
            assert set(np.flatnonzero(exact >= np.sort(exact)[-5])) <= set(rows.tolist())
            assert (exact[rows] == scores).all()
