"""Personal data against a plain Python reading of the patterns.

All addresses and numbers here are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re

from aerotally.llm import jobs, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(
            d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))
        ) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    found = [
        (m.start(), rank, m.end(), kind)
        for rank, kind in enumerate(personal_data.KINDS)
        for m in re.finditer(PATTERNS[kind], text or "", re.ASCII)
        if valid(kind, m[0])
    ]
    return sorted(found)


def invented_texts():
    rng = random.Random(11)
    parts = ["a@b.c", "x.y_z@mail.example.com", "@", ".", "_d@e.f", "1.2.3.4", "255.256.1.1", "0001.2.3.004", "+", " ", "-",
             "4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1112", "+1 (555) 555-0100", "+49 30 1234567", "é",
             "\U0001f600", "word ", "\n", "7", "00", "(", ")", "5500005555555559 "]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(500)]
    return texts + [None, "", "a" * 2000, "1" * 2000, "a@b" + ".c" * 9000, "+1" * 2000, "1-" * 2000]


def test_strict_spans_and_digests(spark, tmp_path):
    rows = list(enumerate(invented_texts()))
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, spans string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in jobs.personal_data_spans(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        spans = expected(text)
        written = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        assert got[i].base_sha256 == hashlib.sha256(written.encode()).hexdigest(), text
        assert set(filter(None, written.split(","))) <= set(got[i].spans.split(","))
        assert got[i].n_email == sum(s[3] == "email" for s in spans)


def test_model_adds_what_patterns_miss(spark):
    """Invented contacts in words, among plain numbers that are none."""
    rows = [(k, f"email: anna{k} (at) example (dot) com now") for k in range(40)]
    rows += [(100 + k, f"the total of {10**15 + 7919 * k} units") for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = personal_data.train_span_model(docs)
    texts = {r.doc_id: r.text for r in personal_data.redact(docs, model).collect()}
    assert all(texts[k] == "email: [EMAIL] now" for k in range(40))
    assert sum(texts[100 + k] != rows[40 + k][1] for k in range(200)) <= 30


def test_redaction_keeps_the_rest(spark):
    text = "é a@b.cd, +1 (555) 555-0100 and 1.2.3.4.\nend"
    docs = spark.createDataFrame([(1, text, "src"), (2, None, "src"), (None, "plain", None)], "doc_id long, text string, source string")
    model = personal_data.train_span_model(docs.limit(0))
    got = {r.doc_id: r.text for r in personal_data.redact(docs, model).collect()}
    assert got == {1: "é [EMAIL], [PHONE] and [IP].\nend", 2: None, None: "plain"}


def test_very_long_runs_take_linear_time(spark):
    texts = ["a" * 1_000_000, "1" * 1_000_000, "a@b" + ".c" * 300_000, "+1" * 300_000, "1-" * 300_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = personal_data.train_span_model(docs)
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.with_spans(docs, model).collect()}
    assert spans == {0: [], 1: [], 2: [("email", 0, 600_003)], 3: [], 4: []}
