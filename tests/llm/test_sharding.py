"""Shards: even shares, gapless places, and movement confined to what changed."""

from collections import Counter
from dataclasses import replace

from pyspark.sql import functions as F

from sentiscope.llm import sharding
from sentiscope.llm.groups import corpus_table
from sentiscope.llm.sharding import Node, shard_of


def test_documents(spark, sf01):
    rows = sharding.document_shards(spark, sf01).collect()
    assert len({r.doc_id for r in rows}) == len(rows) == 1000
    places = {}
    for r in rows:
        places.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 40)
    assert set(places) == set(range(40)) and any(r.grown_shard == 40 for r in rows)
    assert all(sorted(x) == list(range(len(x))) for x in places.values())


def test_whole_documents_are_placed(spark, sf01, monkeypatch):
    given, placed = [], sharding.placed
    monkeypatch.setattr(sharding, "placed", lambda docs, *more: given.append(docs) or placed(docs, *more))
    sharding.document_shards(spark, sf01)
    assert given[0].columns == corpus_table(spark, sf01, "documents").columns


def test_rows_follow_weights_and_move_only_with_them(spark):
    tree = sharding.storage_tree(40)
    heavier = replace(tree, children=(replace(tree.children[0], children=(
        replace(tree.children[0].children[0], children=(Node("shard0", shard=0, own_weight=5.0),
                                                         *tree.children[0].children[0].children[1:])),
        *tree.children[0].children[1:])), *tree.children[1:]))
    key = F.col("id")
    grown = sharding.with_new_region(tree, 40)
    rows = spark.range(100_000).select(shard_of(key, tree), shard_of(key, heavier), shard_of(key, grown),
                                       shard_of(key, sharding.with_new_region(grown, 41))).collect()
    assert all(2200 < n < 2800 for n in Counter(r[0] for r in rows).values())
    assert 10_500 < sum(r[1] == 0 for r in rows) < 12_200
    assert all(r[0] == r[1] or r[1] < 8 for r in rows)  # only into the region that holds the heavier shard
    assert all(r[2] in (r[0], 40) and r[3] in (r[2], 41) for r in rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, 1), (None, 2), (5, 3), (5, 3), (6, None)], "doc_id long, slot int")
    rows = sharding.placed(docs, sharding.storage_tree(1)).collect()
    assert sorted(r.slot for r in rows) == [0, 1, 2, 3, 4] and {r.shard for r in rows} == {0}
    spread = sharding.placed(docs, sharding.storage_tree(7)).collect()
    assert len({r.shard for r in spread if r.doc_id == 5}) == len({r.shard for r in spread if r.doc_id is None}) == 1
    assert sharding.placed(docs.limit(0), sharding.storage_tree(7)).count() == 0
