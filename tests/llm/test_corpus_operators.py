"""Corpus operators on small tables made up for the tests, against plain Python versions, with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import time
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from haulkpi.llm import decontaminate, exact_search, licenses, main_text, mixing, sharding, simhash, substring_dedup, toxicity, url_filter
from haulkpi.llm.components import connected_components

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, source string, size long, id string, shard int"  # with names that clash


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(seed, count, vocabulary=400):
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}é" if pick.random() < 0.1 else f"W{pick.randrange(vocabulary)}" for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: repeated passages, copies, near copies, blanks, nulls and a very long one."""
    passage, line = " ".join(words(1, 60)), " ".join(words(2, 36))
    out = [None, "", " \n\t ", "one", "two words", " ".join(words(3, 30000, 10**6))]
    out += [" ".join(words(k, 50)) + "\n" + passage + " " + " ".join(words(k + 99, 5)) for k in range(10, 20)]
    out += [" ".join(words(k, 20)) + "  " + line for k in range(20, 40)] + [passage] * 12
    near = words(5, 900)
    for k in range(60):
        copy = list(near)
        copy[k] = f"changed{k}"
        out.append(" ".join(copy))
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(k, text, None if k % 7 == 0 else "big" if k % 3 else "small", k, "x", 1) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_leaks_match_a_search_of_every_window(spark, documents, texts, nothing):
    items = [(1, " ".join(words(1, 60)[5:40])), (2, "TWO, Words"), (3, None), (4, "..."), (10, " ".join(words(2, 36)[:12])),
             (11, " ".join(words(2, 36)[:12])), (None, "absent text of more than ten words that nobody has ever written down")]
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.find_leaks(documents, tests).collect()}
    windows = defaultdict(set)
    for item, text in items:
        w = ALNUM.findall(lower(text))
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[i : i + n])].add(str(item))
    for k, text in enumerate(texts):
        w, hit, found = ALNUM.findall(lower(text)), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        assert (got[k].n_words, got[k].n_hit, got[k].items) == (len(w), len(hit), sorted(found)), k
    assert got[16].longest_match == 12 or got[10].longest_match == 35
    kept = decontaminate.without_leaks(documents, tests)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, r in got.items() if not r.n_hit}
    assert decontaminate.find_leaks(nothing, tests).count() == 0
    assert decontaminate.without_leaks(documents, tests.limit(0)).count() == len(texts)


def test_test_sets_in_parts_give_the_same_leaks(spark, documents, monkeypatch):
    tests = spark.createDataFrame([(k, " ".join(words(1, 60)[k : k + 12])) for k in range(40)], "item_id long, text string")
    whole = sorted((r.doc_id, r.n_hit, r.items) for r in decontaminate.find_leaks(documents, tests).collect())
    monkeypatch.setattr(decontaminate, "PART_BYTES", 1000)
    assert sorted((r.doc_id, r.n_hit, r.items) for r in decontaminate.find_leaks(documents, tests).collect()) == whole


def test_repeated_passages_match_a_count_of_every_run(documents, texts, nothing):
    split = [SPACED.findall(text or "") for text in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    got = {r.doc_id: r for r in substring_dedup.without_repeats(documents).collect()}
    for k, w in enumerate(split):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        assert (got[k].n_words, got[k].n_removed) == (len(w), len(gone))
        assert got[k].kept == " ".join(x for j, x in enumerate(w) if j not in gone)
    assert substring_dedup.without_repeats(nothing).count() == 0


@pytest.mark.parametrize("block_bytes", [substring_dedup.BLOCK_BYTES, 3000])
def test_factors_stand_word_for_word_in_their_sources(documents, texts, monkeypatch, block_bytes):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", block_bytes)
    split = [SPACED.findall(text or "") for text in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    kept = substring_dedup.without_repeats(documents, digest=True).cache()
    gone = defaultdict(set)
    for r in substring_dedup.passage_sources(kept).collect():
        assert (r.doc_id, r.at) != (r.source_id, r.source_at) and r.words >= 35
        assert split[r.doc_id][r.at : r.at + r.words] == split[r.source_id][r.source_at : r.source_at + r.words]
        gone[r.doc_id].update(range(r.at, r.at + r.words))
    for r in kept.collect():
        w = split[r.doc_id]
        assert gone[r.doc_id] == {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        left = " ".join(x for j, x in enumerate(w) if j not in gone[r.doc_id])
        assert (r.n_removed, r.kept) == (len(gone[r.doc_id]), hashlib.sha256(left.encode()).hexdigest())
    assert len(gone) > 90


@pytest.mark.parametrize("crowded", [simhash.CROWDED, -100])
def test_simhash_groups_match_all_pairs(documents, texts, nothing, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)  # below zero, every fingerprint takes the way of single flips
    prints = []
    for text in texts:
        w = SPACED.findall(lower(text))
        shingles = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    got = {r.doc_id: (r.print % 2**64, r.component_id) for r in simhash.near_duplicates(documents).collect()}
    assert got == {k: (prints[k], root[k]) for k in range(len(texts))}
    assert {r.doc_id for r in simhash.one_per_group(documents).collect()} == set(root)
    assert simhash.near_duplicates(nothing).count() == 0


def test_one_row_stays_of_repeated_rows_and_ids(spark):
    long, other = " ".join(words(7, 300)), " ".join(words(8, 300))
    rows = [(1, long), (1, long), (2, long), (2, other), (3, other), (None, other), (None, "alone here now"), (4, None), (5, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = simhash.one_per_group(frame)
    assert Counter(map(tuple, got.collect())) == Counter([(1, long), (2, other), (None, "alone here now"), (4, None)])


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3), (100, 101)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 160)}}


def test_exact_search_matches_all_products(spark):
    pick = np.random.default_rng(3)
    rows = [(k, [float(x) for x in pick.normal(size=6).astype(np.float32)]) for k in range(700)]
    rows += [(k, rows[0][1]) for k in range(700, 760)] + [(50, rows[1][1]), (50, rows[50][1]), (800, None), (850, [1.0, None]),
                                                          (900, [float("nan")]), (950, [float("inf")]), (1000, []), (1100, [3e5]), (1050, [2.3e5, 1.0]), (1101, [1e7, -1e7, 3.5])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in exact_search.nearest(frame, lambda one: one % 50 == 0).collect())
    usable = [(k, [int(np.floor(256 * x)) for x in v]) for k, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    wanted = []
    for at, (k, query) in enumerate(usable):
        if k % 50 == 0:
            best = sorted((-sum(a * b for a, b in zip(query, v)), j) for i, (j, v) in enumerate(usable) if i != at)[:5]
            wanted += [(k, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    assert got == sorted(wanted)
    assert exact_search.nearest(frame.limit(0), lambda one: one % 50 == 0).count() == 0


def test_scores_beyond_64_bits_are_an_error_and_not_left_out():
    queries = np.array([[3 * 10**9, 1], [2**40, 5]])
    ids, vectors = np.arange(3), np.array([[10**9, 7], [-(10**9), 7], [1, 10**15]])
    assert [(s, k) for _, best in exact_search.top_scores(queries, ids, vectors[:, ::1] // [1000, 1], 2) for s, k in best] \
        == [(3 * 10**15 + 7, 0), (10**15, 2), (2**40 * 10**6 + 35, 0), (5 * 10**15, 2)]
    wide = exact_search.top_scores(queries[:1] + [[0, 9]], ids, vectors, 1)
    assert next(wide) == (0, [(3 * 10**18 + 70, 0)])
    with pytest.raises(OverflowError):
        list(exact_search.top_scores(queries * 1000, ids, vectors, 1))


def test_shards_are_even_and_keep_copies_together(documents, texts, nothing):
    got = sharding.balanced_shards(documents, shards=7).collect()
    assert sorted(r.id for r in got) == list(range(len(texts)))
    slots = defaultdict(list)
    for r in got:
        raw = (texts[r.id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 16, zlib.crc32(raw))
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert len({r.shard for r in got if texts[r.id] == texts[36]}) == 1
    assert sharding.balanced_shards(nothing).count() == 0


@pytest.mark.parametrize("size, shards", [(30, 10), (7, 13)])
def test_groups_that_fit_stay_whole(spark, size, shards):
    rows = spark.range(100 * size).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 100).alias("text"))
    held = defaultdict(set)
    for r in sharding.balanced_shards(rows, shards=shards).collect():
        held[r.id % 100].add(r.shard)
    assert sum(len(x) > 1 for x in held.values()) < shards


def test_a_group_of_a_third_of_all_rows_is_spread_evenly(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same").otherwise(F.col("id").cast("string")).alias("text"))
    sizes = [r["count"] for r in sharding.balanced_shards(rows, shards=11).groupBy("shard").count().collect()]
    assert len(sizes) == 11 and sum(sizes) == 3000 and max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("weights", [[0.9, 0.1], [5, 3, 1, 1e-9], [1 / 3, 0.25, 0.41, 0.007], [1 + k % 7 for k in range(1500)]])
def test_no_source_is_ever_a_block_away_from_its_target(weights):
    total, count = sum(map(Fraction, weights)), 30000
    done = Counter()
    for source, block, release, deadline, slot in islice(mixing.block_schedule(weights, [10**9] * len(weights)), count):
        assert release <= slot < deadline and block == done[source]
        done[source] += 1
        if len(weights) < 9 or slot % 1000 == 999:
            assert all(abs(done[k] - (slot + 1) * Fraction(weight) / total) < 1 for k, weight in enumerate(weights))
    assert sum(done.values()) == slot + 1 == count


def test_every_block_is_placed_once_when_sources_run_out():
    blocks = [3, 400, 0, 50, 7, 1]
    order = list(mixing.block_schedule([0.9, 0.05, 0.5, 0.05, 0, 1e-12], blocks))
    assert sorted(x[:2] for x in order) == [(k, block) for k, count in enumerate(blocks) for block in range(count)]
    assert all(release <= slot < deadline for _, _, release, deadline, slot in order)
    slots = [x[4] for x in order]
    assert slots == sorted(set(slots)) and slots[-1] < 3 * sum(blocks) and {x[0] for x in order[-7:]} == {4}
    with pytest.raises(ValueError, match="negative"):
        next(mixing.block_schedule([1, -1], [1, 1]))


def test_every_document_has_a_slot_of_its_source(spark, documents, texts, nothing):
    got = mixing.schedule(documents, {"big": 0.5}, block_rows=4).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    assert all(len({r.source for r in got if r.slot == slot}) == 1 for slot in {r.slot for r in got})
    mixed = mixing.mixed(documents)
    assert mixed.columns == documents.columns and mixed.count() == len(texts)
    assert mixing.mixed(nothing).count() == 0


INSULTS = ["blockhead", "nitwit", "dunderhead"]  # mild ones, made up for the test


def test_toxicity_learns_insults_and_tolerates_changes():
    pick = random.Random(11)
    rows = []
    for k in range(600):
        w = ["".join(pick.choices(("ra", "lo", "mi", "te", "su", "ve"), k=pick.randrange(1, 4))) for _ in range(40)]
        if k % 4 == 0:
            w[pick.randrange(40)] = w[pick.randrange(40)] = pick.choice(INSULTS)
        rows.append((" ".join(w), int(k % 4 == 0)))
    model = toxicity.fit([r[0] for r in rows[:400]], [r[1] for r in rows[:400]])
    scores = model.scores(pa.array([r[0] for r in rows[400:]]))
    assert np.mean((scores >= toxicity.THRESHOLD) == [r[1] == 1 for r in rows[400:]]) > 0.98
    odd = model.scores(pa.array(["you B-L-O-C-K-H-E-A-D", "you blockxhead", "you nitwits", None, "", "lomi rate " * 50000]))
    assert (odd[:3] > 0.5).all() and (odd[3:] < 0.1).all()
    assert 0 < toxicity.fit([], []).scores(pa.array(["any"]))[0] < 1
    assert toxicity.fit(["a", None], [1, 1]).scores(pa.array(["a", None])).tolist() == pytest.approx([5 / 6] * 2, abs=0.1)


def test_toxic_documents_go_and_columns_stay(spark, documents, nothing):
    labels = spark.createDataFrame([(10, 1), (11, 0), (None, 1), (12, None)], "doc_id long, toxic int")
    model = toxicity.labelled_sample(documents, labels, "doc_id", "text", "toxic")
    assert toxicity.toxicity_scores(documents, model).count() == documents.count()
    assert toxicity.without_toxic(documents, model).columns == documents.columns
    assert toxicity.toxicity_scores(nothing, toxicity.labelled_sample(nothing, labels.limit(0), "doc_id", "text", "toxic")).count() == 0


def test_notices_are_found_with_coverage_and_span(spark, nothing):
    mit, gone = licenses.TEMPLATES["MIT"], "This work is licensed under the brand new GNU General Public License, version 3."
    rows = [(1, f"É some text. {mit} More.\n{mit}"), (2, "RELEASED   under the\nmit license"), (3, gone), (4, "released a licence under it"), (5, None), (6, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.license, r.start, r.stop, r.coverage) for r in licenses.find_notices(frame).collect())
    assert [x[:2] for x in got] == [(1, "MIT"), (1, "MIT"), (2, "MIT"), (3, "GPL-3.0")]
    assert [rows[0][1][x[2] : x[3]] for x in got[:2]] == [mit[:-1]] * 2 and got[3][4] == 1.0
    assert licenses.find_notices(nothing).count() == 0


def test_notices_are_whole_and_told_apart(spark):
    apart = {"Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under CC BY 3.0": "CC-BY-3.0",
             "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0", "Licensed under CC BY-XY 9.9.": None,
             "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0"}
    whole = [(name, text) for name, known in licenses.TEMPLATES.items() for text in ([known] if isinstance(known, str) else known)]
    opening = [(None, " ".join(text.split()[: len(text.split()) // 2])) for name, text in whole if len(text) > 500 and name != "Apache-2.0 header"]
    cases = [(name, text) for text, name in apart.items()] + whole + opening
    frame = spark.createDataFrame([(k, f"Before it. {text} Behind.") for k, (_, text) in enumerate(cases)], "doc_id long, text string")
    got = defaultdict(list)
    for r in licenses.find_notices(frame).collect():
        got[r.doc_id].append((r.license, r.start, r.stop))
    for k, (name, text) in enumerate(cases):
        assert got[k] == ([(name, 11, 11 + len(text.rstrip("./>")))] if name else []), text


def test_longest_written_rule_decides(spark):
    urls = ["https://A.Example.COM/en/1?x#y", "http://www.example.com/en/", "http://example.com/fr", "http://x.net/es/1", "http://x.net",
            "http://badexample.com/en/", "nothing", None, "http://y.org/en/", "http://a.com?u=http://b.net/es/"]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(frame).collect()}
    assert got == {0: ("a.example.com", "/en/1", "example.com/en/", "block"), 1: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
                   2: ("example.com", "/fr", "com/", "allow"), 3: ("x.net", "/es/1", "net/es/", "block"), 4: ("x.net", "", None, "allow"),
                   5: ("badexample.com", "/en/", "com/", "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
                   8: ("y.org", "/en/", None, "allow"), 9: ("a.com", "", None, "allow")}
    assert url_filter.judge_urls(frame.limit(0)).count() == 0


def test_a_blocked_section_stays_blocked_on_a_mirror(spark):
    urls = [f"http://site{k % 20}.com/{'shop' if k % 2 else 'news'}/{k}" for k in range(400)]
    urls += ["http://site1.org/shop/9", "http://site1.org/news/9", "http://other.org/shop/9"]
    rules = (("com/", "allow"), *((f"site{k}.com/shop/", "block") for k in range(1, 20, 2)))
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(frame, rules).collect()}
    assert [got[k] for k in (400, 401, 402)] == ["block", "allow", "allow"]


def test_a_section_of_a_very_common_site_stays_blocked_on_a_mirror(spark):
    urls = [f"http://www.big.com/{'shop' if k % 4 == 0 else 'news'}/{k}" for k in range(300)] + [f"http://site{k}.com/news/" for k in range(100)]
    urls += ["http://m.big.co.uk:80/shop/9", "http://big.org/news/9", "http://www.other.org/shop/9", "http://big.other.org/shop/9", "http://10.0.0.1/shop/"]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(frame, (("com/", "allow"), ("big.com/shop/", "block"))).collect()}
    assert [got[k] for k in range(400, 405)] == ["block", "allow", "allow", "allow", "allow"]


def test_mined_rules_equal_a_count_of_every_site_and_section(spark):
    pick, rows = random.Random(9), []
    for _ in range(1500):
        site, sections = pick.choice(["a", "b", "c", None]), sorted({f"/{pick.choice('pqrs')}", f"/{pick.choice('pqrs')}/x", "m/p"})
        rows.append((site, sections, pick.random() < (0.97 if site == "a" or "/q" in sections else 0.5)))
    fits, blocked = Counter(), Counter()
    for site, sections, verdict in rows:
        for section in sections if site else ():
            fits[site, section] += 1
            blocked[site, section] += verdict
    wanted = {rule: n / fits[rule] for rule, n in blocked.items() if n >= 0.06 * len(rows) and n / fits[rule] >= 0.9}
    got = url_filter.mined_rules(spark.createDataFrame(rows, "site string, sections array<string>, blocked boolean"), 0.06, 0.9).collect()
    assert {(r.site, r.section): pytest.approx(r.confidence) for r in got} == wanted and 3 < len(got) < len(fits)


def test_deep_paths_are_judged(spark):
    deep = "/".join(f"part{k}" for k in range(30))
    urls = [f"http://big.com/{deep}/{k}" for k in range(60)] + [f"http://site{k}.com/news/" for k in range(300)] + [f"http://big.org/{deep}", "http://big.org/"]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(frame, (("com/", "allow"), ("big.com/part0/", "block"))).collect()}
    assert (got[0], got[100], got[360], got[361]) == ("block", "allow", "block", "allow")


# A page made up for the test.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies.</div><div id=content><h1>A&amp;B</h1><p>First, long  enough,
paragraph &eacute; with <b>bold</b>text.<p>Second<br>line, too.<script>var t="</p>";</script><ul><li>One<li>Two</ul>
<div class="share">Share!</div><form>Name</form></div><div id="comments"><p>Great, thanks, really, a lot!</p></div><footer>End</footer>"""


def test_main_text_keeps_the_article_alone(spark):
    wanted = "A&B First, long enough, paragraph é with boldtext. Second line, too. One Two"
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<nav>menu</nav>"), (5, "u", "plain &lt; text"),
            (6, "u", "<article><header><h1>Head</h1></header><p>Body.</p><aside>Ad</aside></article><p>Outside, of, it.</p>"),
            (7, "u", "<div>" * 3000 + "deep" + "</b></p>")]
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: (wanted, len(wanted)), 2: ("", 0), 3: ("", 0), 4: ("", 0), 5: ("plain < text", 12), 6: ("Head Body.", 10), 7: ("deep", 4)}


def test_names_alone_do_not_drop_parts_of_an_article():
    body = "<p>" + "Plain words, and more of them. " * 30 + "</p>"
    page = f"""<article><section id="related-work"><p>Earlier work.</p></section><h2 id="menu">Options</h2><div class="content no-sidebar">
        <p>Inner text.</p></div><div class="widget"><article>{body}</article></div><div class="share-social">Share!</div><div class="menu">{"<a href=/>Link text</a> " * 90}</div>
        <div class="comment-list">{body}</div></article>"""
    assert main_text.main_text(page) == "Earlier work. Options Inner text. " + " ".join(["Plain words, and more of them."] * 30)


def test_surroundings_go_however_long_they_are():
    long = "<p>" + "We use cookies, as all do, and ask for consent. " * 110 + "</p>"
    for name in ('class="cookie-notice"', 'id="sidebar"', 'class="widget-area"'):
        assert main_text.main_text(f"<div {name}>{long}</div><div><h1>Title</h1><p>A short article.</p></div>") == "Title A short article."
        assert main_text.main_text(f"<article><p>A short article.</p><div {name}>{long}</div></article>") == "A short article."


def test_pages_that_close_nothing_take_no_long_time():
    for page in ("<div>" * 100000, "<div><p>text, " * 50000, "<b></i>" * 50000, "<ul><li>" * 50000, "<article><span>x" * 50000):
        start = time.process_time()
        main_text.main_text(page)
        assert time.process_time() - start < 20


def test_a_long_section_does_not_hide_short_ones():
    def section(count):
        return "<section>" + "<p>Words of a paragraph, in a row.</p>" * count + "</section>"
    links = "<section>" + "<p><a href=/>Another page, with a long title.</a></p>" * 9 + "</section>"
    page = f"<div>{section(3)}{section(50)}{links}<table><tr><td>1<td>2</table><div>Short end.</div></div>"
    assert main_text.main_text(page) == "Words of a paragraph, in a row. " * 53 + "1 2 Short end."
