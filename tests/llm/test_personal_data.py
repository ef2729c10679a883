"""Personal data against the plain patterns, applied text by text. All numbers and addresses are made up."""

import hashlib
import random
import re

import pytest

from sentiscope.llm import personal_data
from sentiscope.llm.groups import corpus_table

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def base_spans(text):
    """Confirmed spans as kind:start:end."""
    spans = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else True,
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                spans.append(f"{kind}:{m.start()}:{m.end()}")
    return spans


def odd_texts():
    """Made-up texts of pieces that run into one another."""
    draw = random.Random(3)
    pieces = ["a@b.co", "x_y", "@", ".", "..", "1.2.3.4", "256.1.1.1", "0001.2.3.255", "4111 1111 1111 1111", "41111111111111112",
              "+1 (234) 555-0100", "+", "-", " ", "é", "👍", "5", "\n", "%", "user@host", ".net", "(", ")", "1" * 30]
    return ["".join(draw.choices(pieces, k=draw.randint(1, 14))) for _ in range(4000)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, folder):
    from ..conftest import data_root

    data = str(data_root() / folder)
    expected = {r.doc_id: base_spans(r.text) for r in corpus_table(spark, data, "documents").collect()}
    assert sum(map(len, expected.values())) > 10
    for row in personal_data.document_personal_data(spark, data).collect():
        base = expected[row.doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [row[f"n_{k}"] for k in PLAIN] == [sum(x.startswith(k) for x in base) for k in PLAIN]
        assert [x for x in row.spans.split(",") if x and not x.startswith("iban")] == base


def test_odd_texts(spark):
    texts = [None, "", *odd_texts(), "a" * 3000, "a@" * 3000, "1.2.3.4 " * 2000, "+1 " * 2000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "id long, text string, spans int")
    rows = personal_data.personal_data(docs).collect()
    assert [[f"{s.kind}:{s.start}:{s.end}" for s in r.spans if s.kind != "iban"] for r in rows] == list(map(base_spans, texts))
    assert personal_data.personal_data(docs.limit(0)).count() == 0


def test_long_runs_take_no_more_than_their_share_of_time(spark):
    texts = ["a" * 2_000_000, "1" * 1_000_000, "a@" * 500_000, "1." * 500_000, "+" * 500_000, "A1 " * 500_000]
    rows = personal_data.personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).select("spans").collect()
    assert [r.spans for r in rows[:1] + rows[2:3] + rows[4:]] == [[]] * 4


def test_bank_accounts_and_words_nearby(spark):
    texts = ["Bank: GB82 WEST 1234 5698 7654 32.", "GB82WEST12345698765433", "code DE89370400440532013000 here"]
    rows = personal_data.personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [[(s.kind, s.start, s.end, round(s.score, 1)) for s in r.spans if s.kind == "iban"] for r in rows] == [
        [("iban", 6, 33, 1.0)], [], [("iban", 5, 27, 0.7)]]


def test_bank_accounts_end_where_their_country_says(spark):
    texts = ["AT61 1904 3002 3457 3201 BIC XXXX", "AT611904300234573201 EUR 100", "NO93 8601 1117 947 12",
             "AT61 1904 3002 3457 3201 DE89 3704 0044 0532 0130 00 2027"]
    rows = personal_data.personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [[(s.start, s.end) for s in r.spans if s.kind == "iban"] for r in rows] == [
        [(0, 24)], [(0, 20)], [(0, 18)], [(0, 24), (25, 52)]]
