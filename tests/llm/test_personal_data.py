"""Personal data in texts that are made up for the test; no name, number or address is real."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from haulkpi.llm import personal_data as pd

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid_card(pick, digits=16):
    number = pick.choice("45") + "".join(pick.choice("0123456789") for _ in range(digits - 2))
    total = sum(sum(map(int, str(int(d) * (2 - k % 2)))) for k, d in enumerate(reversed(number)))
    return number + str(-total % 10)


def plain_spans(text):
    """Strict finds by a direct search with the patterns as they are stated."""
    def fits(kind, found):
        digits = re.sub("[^0-9]", "", found)
        luhn = sum(sum(map(int, str(int(d) * (1 + k % 2)))) for k, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in found.split(".")),
                "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]
    return [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if fits(kind, m[0])]


def test_strict_finds_match_a_direct_search():
    pick = random.Random(6)
    parts = ["a@b.c", "_x@y-z.org", "@", ".", "1.2.3.4", "300.1.1.1", "0007.1.2.3", " ", "-", "+49 (30) 123-4567", "+", "12", "é", "\n", "a.b@c", "x" * 90,
             valid_card(pick), valid_card(pick, 19), "4111 1111 1111 1111", "1234567890123456"]
    for _ in range(4000):
        text = "".join(pick.choices(parts, k=pick.randrange(12)))
        assert [(pd.KINDS[k], a, b) for k, a, b in pd.strict_spans(text)] == plain_spans(text), text


def test_long_runs_take_no_long_time():
    for text in ("a" * 10**6, "a" * 10**6 + "@", "1" * 10**6, "1." * 10**5, "a@" * 10**5, "+1" * 10**5, "(at)" * 10**5, "1:" * 10**5, "1-" * 10**5):
        assert pd.loose_spans(text, pd.strict_spans(text)) is not None


def made_up(seed):
    """A text, and the data in it that no strict pattern finds."""
    pick = random.Random(seed)
    words = lambda: " ".join(pick.choices("the of and to in road river stone paper light green at dot".split(), k=pick.randrange(3, 9)))
    area, line = pick.randrange(200, 990), pick.randrange(1000, 9999)
    name, host = pick.choice(["ann", "bo.li", "c_d"]), pick.choice(["mail", "post-7"])
    loose = {"email": f"{name} (at) {host} dot {pick.choice(['org', 'com', 'de'])}", "phone": f"({area}) 555-{line}",
             "card": f"{valid_card(pick)} {valid_card(pick)}", "ip": f"10[.]{pick.randrange(256)}[.]{pick.randrange(256)}[.]7"}
    strict = {"email": f"{name}@{host}.com", "phone": f"+1 ({area}) 555-{line}", "card": valid_card(pick), "ip": f"192.168.{pick.randrange(256)}.1"}
    other = [f"order {pick.randrange(10**15, 10**16)}", f"dated {pick.randrange(1990, 2030)}-0{pick.randrange(1, 9)}-{pick.randrange(10, 28)}",
             f"lines {pick.randrange(10, 99)} {pick.randrange(100, 999)}", f"token={pick.randrange(10**15, 10**16)}"]
    announce = {"email": "mail", "phone": "call", "card": "card", "ip": "host"}
    text, planted = words(), []
    for _ in range(pick.randrange(4)):
        kind, way = pick.choice(pd.KINDS), pick.random()
        found = strict[kind] if way < 0.4 else loose[kind] if way < 0.7 else pick.choice(other)
        text += f" {announce[kind]} " if way < 0.7 and pick.random() < 0.6 else " "
        if 0.4 <= way < 0.7:
            ends = [len(text), len(text) + 17] if kind == "card" else [len(text)]
            planted += [(kind, start, start + (16 if kind == "card" else len(found))) for start in ends]
        text += found + " " + words()
    return text, planted


@pytest.fixture(scope="module")
def found(spark):
    rows = [(k, made_up(k)[0]) for k in range(1500)] + [(None, None), (7, ""), (7, made_up(7)[0]), (9000, "word " * 300000 + "+49 30 1234567")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, id string, kind int").repartition(4)
    return rows, pd.personal_data(table).collect()


def test_strict_finds_stay_and_texts_are_whole(found):
    rows, got = found
    key = lambda r: (r[0] is None, r[0] or 0, repr(r[1]))
    assert sorted(((r.doc_id, [(s.kind, s.start, s.end) for s in r.spans if s.strict]) for r in got), key=key) \
        == sorted(((k, plain_spans(text or "")) for k, text in rows), key=key)


def test_loosely_written_data_is_found_and_other_numbers_are_not(found):
    rows, got = found
    truth = {(k, *span) for k in range(1500) if k != 7 for span in made_up(k)[1]}
    claimed = {(r.doc_id, s.kind, s.start, s.end) for r in got for s in r.spans if not s.strict and r.doc_id not in (None, 7, 9000)}
    assert len(truth) > 300
    assert len(truth & claimed) >= 0.9 * len(truth), sorted(truth - claimed)[:5]
    assert len(truth & claimed) >= 0.9 * len(claimed), sorted(claimed - truth)[:5]


def test_the_table_of_documents_gets_counts_and_a_digest(spark, tmp_path):
    text = "é +49 30 1234567, a@b.org and 1.2.3.4"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    one, two = sorted(pd.document_spans(spark, str(tmp_path)).collect())
    written = ",".join(f"{kind}:{a}:{b}" for kind, a, b in plain_spans(text))
    assert tuple(one) == (1, 1, 1, 0, 1, hashlib.sha256(written.encode()).hexdigest(), written)
    assert tuple(two) == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


def test_no_documents_have_no_spans(spark):
    assert pd.personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
