"""Removed repeats against a dictionary of all strings."""

import random

import pytest

from sentiscope.llm import repeats


def brute_force(rows):
    """Removed spans of each text; rows come in order."""
    seen, found = set(), []
    for i, text in rows:
        data, gone = (text or "").encode(), []
        for p in range(len(data) - 99):
            string = data[p:p + 100]
            if string in seen:
                if gone and p <= gone[-1][1]:
                    gone[-1][1] = p + 100
                else:
                    gone.append([p, p + 100])
            seen.add(string)
        ends = [0, *(x for span in gone for x in span), len(data)]
        found.append((i, len(data), [tuple(x) for x in gone], b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2]))))
    return found


def invented_texts():
    r = random.Random(11)

    def prose(n):
        return " ".join(r.choice(["über", "the", "of", "stone", "river", "ça", "walked", "on"]) + r.choice("abcdefgh") for _ in range(n))

    passage, texts = prose(40), [prose(r.randint(0, 300)) for _ in range(60)]
    for i in range(60):  # copies with changes, shared passages with other surroundings, and repeats within a text
        text = r.choice(texts[:60])
        at = r.randint(0, len(text))
        texts.append(r.choice([text, text[:at] + "#" + text[at:], text[at:], prose(9) + passage + prose(9), text + text,
                               passage[3:] + prose(3), text[:at] + passage]))
    return [*texts, "", None, "a" * 99, "a" * 100, "a" * 101, "ab" * 300, "x" * 700, "é" * 60, passage[:99], passage[-100:]]


@pytest.mark.parametrize("held, piece, sample", [(1 << 20, 1 << 20, 2000), (50, 500, 100)])
def test_equals_a_dictionary(spark, monkeypatch, held, piece, sample):
    monkeypatch.setattr(repeats, "_HELD", held)
    monkeypatch.setattr(repeats, "_PIECE", piece)
    monkeypatch.setattr(repeats, "_SAMPLE", sample)
    rows = [(7 * i - 100, text) for i, text in enumerate(invented_texts())]
    shuffled = random.Random(1).sample(rows, len(rows))
    docs = spark.createDataFrame([(i, t, "extra", 1) for i, t in shuffled], "doc_id long, text string, spans string, doc int")
    found = repeats.without_repeats(docs.repartition(5)).collect()
    assert sorted((r[0], r[1], [tuple(s) for s in r[2]], bytes(r[3])) for r in found) == brute_force(rows)


def test_shared_and_missing_ids(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(150)) * 2
    rows = [(None, text), (None, text + "!"), (3, text), (3, text), (3, None), (1, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeats.without_repeats(docs).collect()
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    key = lambda r: (str(r[0]), r[1], r[3])
    assert sorted(((r[0], r[1], [tuple(s) for s in r[2]], bytes(r[3])) for r in found), key=key) == sorted(brute_force(order), key=key)
    assert repeats.without_repeats(docs.limit(0)).count() == 0
