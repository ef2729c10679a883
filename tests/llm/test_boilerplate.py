"""Boilerplate lines against direct counts per site."""

import re
from collections import Counter

import pytest

from sentiscope.llm import boilerplate
from sentiscope.llm.groups import corpus_table


def brute_force(rows, ratio=0.1, least=2):
    """Cleaned text and dropped lines of each (host, text)."""
    pages, on = Counter(h for h, _ in rows), Counter()

    def bare(line):
        return re.sub(r"[\t\r\f\x0b]+", " ", line).strip(" ")
    for host, text in rows:
        on.update((host, x) for x in {bare(x) for x in (text or "").split("\n")} if x)
    result = []
    for host, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if host is None or not (
            bare(x) and on[host, bare(x)] >= least and on[host, bare(x)] > ratio * pages[host])]
        result.append((None if text is None else "\n".join(kept), len(lines) - len(kept)))
    return result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, folder):
    from ..conftest import data_root

    data = str(data_root() / folder)
    rows = corpus_table(spark, data, "documents").collect()
    expected = dict(zip([r.doc_id for r in rows], brute_force([(r.source, r.text) for r in rows])))
    assert sum(n for _, n in expected.values()) > 10
    assert {r.doc_id: (r.text, r.n_dropped) for r in boilerplate.document_boilerplate(spark, data).collect()} == expected


def test_odd_rows(spark):
    rows = [("a", f"Menu\r\npage {i}\n\n Menu \nMenu") for i in range(30)] + [("a", None), ("a", ""), ("b", "Menu\nx")]
    rows += [(None, "Menu\npage")] * 8 + [("c", "\n" * 50000)] * 6
    docs = spark.createDataFrame([(*r, i, "kept", 5) for i, r in enumerate(rows)],
                                 "source string, text string, id int, lines string, n_dropped int")
    got = sorted(boilerplate.without_boilerplate(docs).collect(), key=lambda r: r.id)
    assert [(r.text, r.n_dropped) for r in got] == brute_force(rows)
    assert got[0].lines == "kept" and got[0].text == "page 0\n"
    assert boilerplate.without_boilerplate(docs.limit(0)).count() == 0
