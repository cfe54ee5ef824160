"""The hash tree against a plain one, with odd rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from haulkpi.llm.manifest import checked, leaf_hash, manifest

FIELDS = ["doc_id", "source", "n_chars", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(fields):
    return sha("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields))


def plain_tree(digests):
    """The root, and for each leaf the siblings on its way up, as pairs of left and right."""
    paths, place, level = [[] for _ in digests], list(range(len(digests))), digests
    while len(level) > 1:
        for leaf, at in enumerate(place):
            start = at - at % 16
            paths[leaf].append(("".join(level[start:at]), "".join(level[at + 1 : start + 16])))
        level = [sha("".join(level[k : k + 16])) for k in range(0, len(level), 16)]
        place = [at // 16 for at in place]
    return level[0], paths


@pytest.fixture(scope="module")
def rows():
    """Made-up documents in sources of 1 to 600 rows, some of them null, repeated or long."""
    pick = random.Random(2)
    sizes = {None: 17, "": 16, "=": 1, "one": 1, "big": 600, "über": 33, "z": 257} | {f"s{k}": 2 for k in range(30)}
    out = []
    for source, size in sizes.items():
        out += [(pick.randrange(10**6), source, None if pick.random() < 0.1 else k, pick.choice([None, "", "Text é", "x" * k])) for k in range(size)]
    out += [(None, "big", 1, "no id"), (5, "z", 1, "same"), (5, "z", 1, "same"), (5, "z", 2, "other"), (6, "z", 3, "long text " * 200000)]
    pick.shuffle(out)
    return out


def test_paths_lead_from_every_leaf_to_the_root(spark, rows):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, source string, n_chars int, text string, tree string, at int").repartition(5)
    changed = F.when(F.col("n_chars") % 3 == 1, F.lower("text")).otherwise(F.col("text"))
    received = leaf_hash(F.col("doc_id"), F.col("source"), F.col("n_chars"), changed)
    got = sorted((r.doc_id is not None, r.doc_id or 0, r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root, r.verified)
                 for r in checked(manifest(table, FIELDS, received=received)).collect())
    by_source = {}
    for r in rows:
        by_source.setdefault(r[1], []).append(r)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    for found in by_source.values():
        found.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
    trees = {s: plain_tree([leaf_of(r) for r in by_source[s]]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    expected = []
    for s, higher in zip(order, above):
        for r, path in zip(by_source[s], trees[s][1]):
            path = path + higher
            now = leaf_of((*r[:3], r[3].lower() if r[2] and r[2] % 3 == 1 and r[3] else r[3]))
            for left, right in path:
                now = sha(left + now + right)
            expected.append((r[0] is not None, r[0] or 0, leaf_of(r), trees[s][0], root, sha("".join(a + b for a, b in path)), now, now == root))
    assert got == sorted(expected)
    assert 0 < sum(not r[-1] for r in got) < len(rows)


def test_a_lone_document_is_its_own_root(spark):
    [row] = checked(manifest(spark.createDataFrame([(1, "a", 2, None)], "doc_id long, source string, n_chars int, text string"), FIELDS)).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf_of((1, "a", 2, None)) and row.verified
    assert row.proof_sha256 == sha("")


def test_an_empty_table_has_no_leaves(spark):
    assert checked(manifest(spark.createDataFrame([], "doc_id long, source string, n_chars int, text string"), FIELDS)).count() == 0
