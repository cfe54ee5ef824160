"""Phrase collocations against a plain count of every n-gram, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from haulkpi.llm import phrases


def plain_collocations(rows, least, most):
    """The same result from a dictionary of all n-grams."""
    counts, words = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            counts.update((lang, tuple(w[i : i + k])) for k in range(1, 6) for i in range(len(w) - k + 1))
    found = {key: f for key, f in counts.items() if f >= least and len(key[1]) > 1}
    inside = {}
    for (lang, p), f in found.items():
        for k in range(2, len(p)):
            for i in range(len(p) - k + 1):
                key = lang, p[i : i + k]
                inside[key] = max(f, inside.get(key, 0))
    out = {}
    for (lang, p), a in found.items():
        if inside.get((lang, p), 0) < a:
            n = words[lang]
            cut = min((1000 * a * n // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p)))
            out.setdefault(lang, []).append((-cut[0], -a, " ".join(p).encode(), counts[lang, p[: cut[1]]], counts[lang, p[cut[1] :]], n))
    return {(lang, rank, p.decode(), -a, l, r, n, -score) for lang, got in out.items()
            for rank, (score, a, p, l, r, n) in enumerate(sorted(got)[:most], 1)}


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(4)
    vocabulary = ["the", "The", "cat", "sat", "über", "x y", "new", "york", "city", "a'b", "\x00", "–"]
    fixed = ["new york city hall today", "the cat sat", "ping ping ping ping ping ping ping"]
    texts = []
    for _ in range(300):
        parts = [pick.choice(fixed) if pick.random() < 0.2 else " ".join(pick.choices(vocabulary, k=pick.randrange(9))) for _ in range(pick.randrange(6))]
        texts.append((pick.choice([" ", ", ", ".", "\n", "\t"]).join(parts), pick.choice(["en", "de", None, "und"])))
    return texts + [(None, "en"), ("", None), (" . ", "en"), ("alone", "xx"), ("one long text " * 5000, "de")] + texts[:20]


@pytest.mark.parametrize("least, most", [(3, 2000), (20, 7)])
def test_phrases_match_a_count_of_all_ngrams(spark, rows, least, most, monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 3000)
    table = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, n long, phrase string").repartition(3)
    got = phrases.collocations(table, least, most).collect()
    assert {tuple(r) for r in got} == plain_collocations(rows, least, most)
    assert len(got) == len({(r.lang, r.rank) for r in got}) > 10


def test_no_texts_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
