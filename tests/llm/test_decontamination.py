"""Benchmark passages against a direct search for every window."""

import hashlib
import re

import pytest

from sentiscope.llm import decontamination
from sentiscope.llm.groups import corpus_table


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    """Words, hit words and items of each document."""
    windows = {}
    for item, text in items:
        words = split(text)
        for s in range(max(1, len(words) - 9)) if words else ():
            windows.setdefault(tuple(words[s:s + 10]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    result = {}
    for doc, text in docs:
        words, hit, held = split(text), set(), set()
        for s in range(len(words)):
            for n in lengths:
                if s + n <= len(words) and tuple(words[s:s + n]) in windows:
                    hit |= set(range(s, s + n))
                    held |= windows[tuple(words[s:s + n])]
        result[doc] = (len(words), len(hit), sorted(held))
    return result


def found(df):
    return {r.doc_id: (r.n_words, sum(s["end"] - s["start"] for s in r.spans), r["items"]) for r in df.collect()}


@pytest.mark.parametrize("folder,block", [("sf0.01", 1_000_000), ("odd", 700)])
def test_passages_equal_those_of_a_direct_search(spark, folder, block, monkeypatch):
    from ..conftest import data_root

    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", block)
    data = str(data_root() / folder)
    docs, items = corpus_table(spark, data, "documents"), corpus_table(spark, data, "benchmark")
    expected = brute_force([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert sum(bool(x[1]) for x in expected.values()) > 3
    assert found(decontamination.benchmark_passages(docs, items)) == expected
    digests = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated)
               for r in decontamination.contaminated_documents(spark, data).collect()}
    assert digests == {k: (n, h, len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), h > 0)
                       for k, (n, h, i) in expected.items()}


def test_odd_rows(spark):
    ten = "one two three four five six seven eight nine ten"
    items = [(1, ten), (2, "Short, ITEM!"), (3, None), (4, "..."), (11, ten + " eleven"), (2, "short item")]
    docs = [(1, f"x {ten.upper()} eleven y"), (2, ten[:-4]), (3, None), (4, ""), (5, "a short-item, short item"),
            (6, f"{ten}{ten}"), (7, ten + "é"), (8, ("w " * 200000) + ten), (9, "short"), (10, "item short")]
    frame = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, item string")
    listed = spark.createDataFrame(items, "item_id long, text string")
    assert found(decontamination.benchmark_passages(frame, listed)) == brute_force(docs, items)
    assert decontamination.benchmark_passages(frame.limit(0), listed).count() == 0
    assert all(not r.spans for r in decontamination.benchmark_passages(frame, listed.limit(0)).collect())
    same = spark.createDataFrame([(None, ten), (None, ten), (1, "no")], "doc_id long, text string")
    assert sorted(len(r.spans) for r in decontamination.benchmark_passages(same, listed).collect()) == [0, 1, 1]
