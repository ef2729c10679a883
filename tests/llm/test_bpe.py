"""Token ids, decoded texts and counts against the tokenizers library."""

import hashlib
import random

import pytest
from tokenizers import Tokenizer

from sentiscope.llm import bpe
from sentiscope.llm.groups import corpus_table


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_vocabulary())


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(bpe.default_vocabulary())


def odd_texts():
    """Made-up texts of characters that are easily split or merged wrongly."""
    draw = random.Random(5)
    marks = ["a", "aa", "the", "'s", "'S", "'ll", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", " ", "é", "ß", "中文",
             "👍🏽", "́", "٣", "½", "<|endoftext|>", "<|endoftext", "0", "12", "!", "...", "՘", "\U000323b0", "Ⅷ", "\0"]
    return ["".join(draw.choices(marks, k=draw.randint(1, 30))) for _ in range(3000)]


def test_ids_equal_the_librarys(vocabulary, library):
    texts = [*odd_texts(), "", "a" * 5001, " " * 3000, "ab" * 20000]
    ids, first = bpe.Encoder(vocabulary).encode(texts)
    for text, a, b in zip(texts, first, first[1:]):
        assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids, text[:200]


def test_all_characters_are_split_as_by_the_library(vocabulary, library):
    known = bpe.PreTokens(vocabulary)
    text = "".join(f"a{c}1{c} {c}!" for c in map(chr, range(0x80, 0x110000, 7)) if not 0xD800 <= ord(c) < 0xE000)
    for at in range(0, len(text), 7000):
        part = text[at : at + 7000]
        numbers = known.split(part)
        names = list(known)
        assert [names[i] for i in numbers] == [part[a:b] for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(part)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, library, folder):
    from ..conftest import data_root

    data = str(data_root() / folder)
    rows = corpus_table(spark, data, "documents").select("doc_id", "text").collect()
    expected = {}
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        expected[row.doc_id] = (len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (
            ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))))
    got = {r.doc_id: tuple(r)[1:] for r in bpe.document_tokens(spark, data).collect()}
    assert got == expected
    counts = {r.doc_id: tuple(r)[1:] for r in bpe.document_token_counts(spark, data).collect()}
    assert counts == {r.doc_id: (len((r.text or "").encode()), n := expected[r.doc_id][0], n > 1024) for r in rows}


def test_odd_rows(spark, vocabulary, library, monkeypatch):
    monkeypatch.setattr(bpe, "RUN_CHARACTERS", 50)
    monkeypatch.setattr(bpe, "REMEMBERED", 5)
    texts = [None, "", "x", "x", *odd_texts()[:200]]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    rows = bpe.decoded(bpe.encoded(docs, vocabulary), vocabulary).collect()
    assert [r["ids"] for r in rows] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [r.decoded for r in rows] == [t or "" for t in texts]
    assert [r.n_tokens for r in bpe.token_counts(docs, vocabulary).collect()] == [len(r["ids"]) for r in rows]
    assert bpe.encoded(docs.limit(0), vocabulary).count() == bpe.token_counts(docs.limit(0), vocabulary).count() == 0
    broken = spark.createDataFrame([([vocabulary.of_byte[0xC3].item()],), (None,)], "ids array<int>")
    assert [r.decoded for r in bpe.decoded(broken, vocabulary).collect()] == ["�", ""]
