"""Personal data: fixed patterns against Python's re, added spans against made-up cases."""

from __future__ import annotations

import hashlib
import os
import random
import re

from streamtally.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, value):
    digits = [int(d) for d in value if d.isascii() and d.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def base(text):
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if passes(k, m.group())]


def fixed(row):
    return [(pd.KINDS[s.kind], s.start, s.end) for s in row.spans if s.kind < pd.N_FIXED]


def test_fixed_patterns_equal_plain_ones(spark):
    draw = random.Random(3)
    signs = ["@", ".", "-", "+", " ", "(", ")", "0", "1", "25", "4111 1111 1111 1111", "a", "b_", "é", "🙂", "\n", "%", "1.2.3.4", "a@b.c"]
    texts = [None, "", "9" * 5000, "a." * 4000, "+" + "1 " * 4000, "4" * 20, "1.2.3.4.5.6.7.8.9", "256.1.1.1 001.002.003.255",
             *("".join(draw.choices(signs, k=draw.randrange(1, 60))) for _ in range(1500))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for row in pd.find_personal_data(docs).collect():
        assert fixed(row) == base(texts[row.doc_id]), texts[row.doc_id]


def test_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = pd.documents_personal_data(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = base(texts[row.doc_id])
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == kind for k, _, _ in want) for kind in PLAIN]
        assert row.base_sha256 == hashlib.sha256(",".join(f"{k}:{s}:{e}" for k, s, e in want).encode()).hexdigest()


def test_added_spans(spark):
    # invented people, numbers and addresses, next to numbers that are nobody's
    private = ["Call me: phone (030) 555-1234 today", "write to jane.roe [at] example [dot] org please", "account DE89 3704 0044 0532 0130 00 is mine",
               "contact Dr. Maria Muster by phone", "my ssn 219-09-9999 leaked", "reach Peter Beispiel, mail p@example.org"]
    public = ["order 12 34567890 of item 4", "chapter 12 pages 100 200 and 300", "DE12 3456 7890 1234 5678 90 is a part number", "Then The End came", "version 4.0.1", ""]
    filler = [f"mail user{i}@example.com or {i} 4111111111111112 and tel +49 (030) 555-{1000 + i}" for i in range(60)]
    texts = private + public + filler
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    more = {r.doc_id: [pd.KINDS[s.kind] for s in r.spans if s.kind >= pd.N_FIXED] for r in pd.find_personal_data(docs).collect()}
    assert [more[i] for i in range(len(private))] == [["national_phone"], ["spelled_email"], ["account"], ["person"], ["identity_number"], ["person"]]
    assert not any(more[i] for i in range(len(private), len(texts)))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a@b.c"), (1, "a@b.c"), (1, "a@b.c")], "doc_id long, text string")
    assert [len(r.spans) for r in pd.find_personal_data(docs).collect()] == [1, 1, 1]
    assert pd.find_personal_data(docs.limit(0)).count() == 0
    many = "10.0.0.1 " * 20000
    row = pd.find_personal_data(spark.createDataFrame([(1, many)], "doc_id long, text string")).first()
    assert len(row.spans) == 20000 and row.spans[-1].end == len(many) - 1
