"""Spans against plain regular expressions, and rows that share an id.

All texts, addresses, numbers and credentials are made up for the tests.
"""

import re

import numpy as np
from pyspark.sql import functions as F

from caselens.llm import mixing, neighbours, pii, quality, secrets


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PERSONAL = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
SECRET = [
    ("assign", r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
     lambda m: len(re.search(r"[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)$", m).group(1)) >= 12),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m) >= 18), ("hex", r"[0-9a-f]+", lambda m: len(m) >= 16)]


def spans_of(text, formats):
    return [(kind, m.start(), m.end()) for kind, pattern, good in formats
            for m in re.finditer(pattern, text or "") if good(m.group())]


def random_texts(parts, count=400, seed=1):
    pick = np.random.default_rng(seed)
    return [None, ""] + ["".join(pick.choice(parts, pick.integers(1, 30))) for _ in range(count)]


def test_base_formats_match_plain_expressions(spark):
    parts = ["a.b@c.de", "@", ".", "x-1@y", "4539 1488 0343 6467", "4539148803436467", "1.2.3.4", "300.1.1.1", "+49 (30)",
             "123-45", "67", " ", "-", "é", "\n", "+", "0", "95.7", "A"]
    texts = random_texts(parts) + [" ".join(f"a{k}@b.cc 1.2.3.{k}" for k in range(700))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in pii.find_personal_data(docs).collect():
        assert [(s.kind, s.start, s.stop) for s in row.base_spans] == spans_of(texts[row.doc_id], PERSONAL)
        assert set(row.base_spans) <= set(row.spans)
    parts = ["password", "Token", "api_key", "APIKEY", "=", ":", " ", "'", '"', "abcdef0123456789", "AKIA", "ABCD1234EFGH5678",
             "xyz_", "0f", "é", "\n", "passwd = hunter", "secret"]
    texts = random_texts(parts, seed=2) + [" ".join(f"token=abcdefgh{k:06d}" for k in range(700))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    order = [kind for kind, _, _ in SECRET]
    for row in secrets.find_secrets(docs).collect():
        want = sorted(spans_of(texts[row.doc_id], SECRET), key=lambda s: (s[1], order.index(s[0])))
        assert [(s.kind, s.start, s.stop) for s in row.base_spans] == want


def test_trees_add_what_resembles_the_fixed_formats(spark):
    texts = [f"write to ann{chr(97 + k % 26)}@site.org or see page 10 20 30 {k:03d}" for k in range(60)]
    texts += ["write to joe (at) site.org", "nothing here"]
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = {r.doc_id: r for r in pii.find_personal_data(docs).collect()}
    assert rows[60].base_spans == [] and [(s.kind, s.start, s.stop) for s in rows[60].spans] == [("email", 9, 26)]
    assert all(len(rows[k].spans) == 1 for k in range(60)) and rows[61].spans == []
    clean = {r.doc_id: r for r in pii.redact_documents(docs).collect()}
    assert clean[60].text == "write to [EMAIL]" and {r.spans for r in clean.values()} == {"own"}


def test_redaction_of_many_and_overlapping_spans(spark):
    text = "é" + " ".join(f"a{k}@b.cc" for k in range(1500)) + " end"
    spans = [("email", m.start(), m.end()) for m in re.finditer(r"\S+@\S+", text)]
    rows = [(text, spans), ("0123456789", [("ip", 2, 5), ("card", 2, 4), ("phone", 4, 7), ("email", 7, 8)]),
            ("0123456789", [("card", 0, 10), ("ip", 2, 3)]), ("x", []), (None, [])]
    frame = spark.createDataFrame(rows, f"text string, spans array<{pii.SPAN}>")
    got = [r[0] for r in frame.select(pii.redact(F.col("text"), F.col("spans"))).collect()]
    assert got == [re.sub(r"é?\S+@\S+", "[EMAIL]", text), "01[CARD][EMAIL]89", "[CARD]", "x", None]


def test_mix_with_two_texts_under_one_id(spark):
    rows = [(k, "w " * n, s) for k in range(40) for n, s in ((20 + k, "a"), (90 + k, "a"), (30, "b"), (70, "c"))]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(mixed) == 160 and max(r.copies for r in mixed) <= 2
    for source in "abc":
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 0.02 * own[0].target + 140


def test_nearest_vectors_of_every_length(spark):
    rows = [(k, [1.0, float(k)]) for k in range(60)] + [(100, [1.0, 0.0, 0.0]), (101, [1.0, 0.1, 0.0]), (150, [5.0])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                          F.col("vec_id") % 50 == 0).collect()
    best = {r.query_id: r.vec_id for r in found if r["rank"] == 1}
    assert best == {0: 1, 50: 51, 100: 101}


def test_quality_of_two_texts_under_one_id(spark):
    good, bad = "plain words that read quite well " * 4, "$$$ BUY!!! NOW!!! ### *** FREE!!! @@@ " * 4
    rows = [(k, good if k % 2 else bad, "s", "en") for k in range(200)] + [(500, good, "s", "en"), (500, bad, "s", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(150)], "key long, good int")
    kept = quality.keep_good_documents(docs, labels).collect()
    assert {r.text for r in kept} == {good} and len(kept) == 101 and {500} <= {r.doc_id for r in kept}
