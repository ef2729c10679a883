"""Near copies against all pairs compared directly."""

import math
import re

import numpy as np
import pytest

from sentiscope.llm import near_copies
from sentiscope.llm.groups import components, corpus_table


def brute_force(rows):
    """Component and size of each document, from every pair of full shingle sets."""
    sets = {}
    for i, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i
    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    for i in sorted(sets):
        shared = {}
        for x in sets[i]:
            for j in holders[x]:
                if j < i:
                    shared[j] = shared.get(j, 0) + 1
        for j, n in shared.items():
            if 100 * n >= 75 * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_groups_equal_those_of_all_pairs(spark, folder, request):
    from ..conftest import data_root

    docs = corpus_table(spark, str(data_root() / folder), "documents")
    assert found(near_copies.near_copy_groups(docs)) == brute_force(
        [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def varied(n, changes):
    """Made-up texts of 60 words; text i differs from the first in a few words that depend on i."""
    rows = []
    for i in range(n):
        words = [f"w{k}" for k in range(60)]
        for c in range(changes):
            words[(7 * i + 19 * c) % 60] = f"x{i}-{c}"
        rows.append((i, " ".join(words)))
    return rows


def test_large_families_are_dealt_out_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "GROUP_ROWS", 8)
    rows = [(500 + i, t) for i, t in varied(60, 1)] + [(100, " ".join(f"w{k}" for k in range(60)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(near_copies.near_copy_groups(docs)) == brute_force(rows)


def test_estimates_lose_fewer_links_than_bands():
    n, least = near_copies.REGISTERS, near_copies.LEAST_PERCENT / 100
    others = np.full((n + 1, n), 1000)
    for equal in range(n + 1):  # of the other registers, half are larger and half are smaller
        others[equal, equal:] += np.where(np.arange(n - equal) % 2, 1, -1)
    passed = near_copies.likely_similar(np.full(n, 1000), 100, others, np.full(n + 1, 100))
    lost = sum(math.comb(n, k) * least**k * (1 - least) ** (n - k) for k in np.flatnonzero(~passed).tolist())
    assert lost < (1 - least**near_copies.BAND_REGISTERS) ** near_copies.BANDS / 10


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "ONE  two"), (6, "one two three"),
            (7, "a " * 50000), (8, "a a a a a"), (9, "é É ü x y z"), (10, "É É ü x y z")]
    docs = spark.createDataFrame([(*r, "kept out", 3) for r in rows], "doc_id long, text string, size string, id int")
    assert found(near_copies.near_copy_groups(docs)) == brute_force(rows)
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0
    twice = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "q r s t u v")],
                                  "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id) for r in near_copies.near_copy_groups(twice).collect())
    assert got == [(0, 1), (1, 1), (1, 1), (2, 2)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components(links, "test").collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}
