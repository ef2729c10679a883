"""Spelling variants against all pairs of words compared directly."""

import random

from sentiscope.llm import spelling


def distance_is_one(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    i = next((k for k, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return long[i + 1:] == short[i + (len(short) == len(long)):]


def brute_force(counts, ratio=spelling.RATIO):
    near = {w: [x for x in counts if distance_is_one(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def invented_words():
    """Words of few letters, so that many are near, with doubled letters, accents, long words and one-letter words."""
    r = random.Random(5)
    words = {"".join(r.choice("abé") for _ in range(r.randint(1, 9))) for _ in range(250)}
    for size in (30, 31, 32, 33, 34, 200):
        long = "".join(r.choice("xyz") for _ in range(size))
        i = r.randrange(size)
        words |= {long, long[:i] + long[i + 1:], long[:i] + "q" + long[i + 1:], long + "z", "w" + long, long[:i] + "v" + long[i:]}
    words |= {"a" * n for n in range(28, 37)}
    return {w: 10 ** r.randint(0, 4) + r.randint(0, 3) for w in sorted(words)}


def test_equals_all_pairs(spark):
    counts = invented_words()
    rows = spark.createDataFrame([*counts.items(), (None, 7)], "word string, n long")
    found = spelling.spelling_forms(rows)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(brute_force(counts), key=str)


def test_counts_whole_texts(spark):
    docs = spark.createDataFrame([(1, "Überall überall UMBRELLA umbrella9umbrella", "x"), (None, None, None),
                                  (1, "", "x"), (2, "Umbrella,\numbrell", None)], "doc_id long, text string, word string")
    assert {tuple(r) for r in spelling.word_counts(docs).collect()} == {("umbrella", 4)}
    assert {tuple(r) for r in spelling.word_counts(docs, least_count=1).collect()} == {
        ("umbrella", 4), ("umbrell", 1), ("Überall", 1), ("überall", 1)}


def test_no_words(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0
