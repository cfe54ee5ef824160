"""Near-duplicate documents by SimHash, with generalised pigeonhole search.

Fingerprints within ``most_bits`` bits of each other are linked. The 64 bits are
cut into parts, correlated bits together. If two fingerprints differ in at most
``t`` bits and the thresholds of the parts sum to ``t - parts + 1``, at least
one part differs by no more than its own threshold. Each fingerprint picks its
thresholds by dynamic programming over the number of candidates that every part
would bring, so parts with crowded values are skipped (threshold -1) in favour
of a wider search in a sparse one. Candidates are verified on all 64 bits.

Where every choice is crowded, as inside a large family of near copies, no
pairs are formed: each such fingerprint visits all values one flip away and is
linked to the smallest fingerprint met there. Two fingerprints within two bits
always meet, and at most 65 of them share a value.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulkpi.llm.arrays import text_slices
from haulkpi.llm.components import connected_components
from haulkpi.llm.saving import saved

SEED = 42
SLICE_BYTES = 1 << 20
PARTS = 3
CROWDED = 48  # expected candidates from which a fingerprint takes the way of single flips


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the word shingles of ``text``; 0 without words, all words when they are too few."""
    words = text.lower().split()
    if not words:
        return 0
    line, ends, at = b" ".join(words), [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0, *(end + 1 for end in ends[:-shingle])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends[shingle - 1 :] or [len(line)])], np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = []
        for _, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
            raw = data.tobytes()
            prints += [fingerprint(raw[a:b], shingle) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))],
                                         ["id", "print"])


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often two bits are set together, for all pairs of bits, in one partition."""
    both = np.zeros((64, 64), np.int64)
    for batch in batches:
        values = batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
        both += (bits.T @ bits).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(4096)), pa.array(both.ravel())], ["pair", "n"])


def correlated_parts(both: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Cut 64 bits into parts of near equal width that keep correlated bits together."""
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    link = np.abs(both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(link, 0)
    free, cut = list(range(64)), []
    for k in range(parts, 0, -1):
        part = [max(free, key=lambda bit: link[bit, free].max())]
        free.remove(part[0])
        while len(part) < -(-(len(free) + len(part)) // k):
            part.append(max(free, key=lambda bit: link[bit, part].sum()))
            free.remove(part[-1])
        cut.append(sorted(part))
    return cut


def thresholds(exact: np.ndarray, widths: list[int], near: list[float], most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Cheapest thresholds per fingerprint: one column per part, and the expected cost.

    ``exact`` holds the fingerprints that share each part's value; ``near`` the mean number per other value.
    A probe costs as much as a candidate. Dynamic programming runs over the parts and the sum still to give away.
    """
    rows, parts = exact.shape
    budget = most_bits - parts + 1
    choices = range(-1, most_bits + 1)
    best = {0: (np.zeros(rows), np.zeros((rows, 0), np.int8))}
    for part in range(parts):
        probes, cost = 0, {-1: np.zeros(rows)}
        ring = 1
        for t in range(most_bits + 1):
            probes += ring
            cost[t] = probes + exact[:, part] + (probes - 1) * near[part]
            ring = ring * (widths[part] - t) // (t + 1)
        following: dict[int, tuple] = {}
        for used, (before, chosen) in best.items():
            for t in choices:
                now = before + cost[t]
                picked = np.column_stack([chosen, np.full(rows, t, np.int8)])
                if used + t in following:
                    old, kept = following[used + t]
                    better = now < old
                    now, picked = np.where(better, now, old), np.where(better[:, None], picked, kept)
                following[used + t] = now, picked
        best = following
    return best[budget][1], best[budget][0]


def _flips(bits: list[int], radius: int) -> list[int]:
    """All masks that flip at most ``radius`` of ``bits``."""
    masks = {0}
    for _ in range(radius):
        masks |= {mask ^ (1 << bit) for mask in masks for bit in bits if not mask >> bit & 1}
    return sorted(masks)


def _probes(batches: Iterator[pa.RecordBatch], cut: list[list[int]], total: int, most_bits: int) -> Iterator[pa.RecordBatch]:
    """The part values that each fingerprint looks up; part -1 marks the way of single flips."""
    widths = [len(part) for part in cut]
    near = [total / 2.0**width for width in widths]
    masks = [np.uint64(sum(1 << bit for bit in part)) for part in cut]
    flips = [[np.array(_flips(part, t), np.uint64) for t in range(most_bits + 1)] for part in cut]
    single = np.array(_flips(list(range(64)), most_bits - most_bits // 2), np.uint64)
    for batch in batches:
        prints = batch.column(0).to_numpy().view(np.uint64)
        exact = np.column_stack([column.to_numpy() for column in batch.columns[1:]]).astype(float)
        picked, cost = thresholds(exact, widths, near, most_bits)
        crowded = cost > CROWDED + sum(widths)
        for part in range(-1, len(cut)):
            for t in range(most_bits + 1) if part >= 0 else [0]:
                own = prints[crowded if part < 0 else ~crowded & (picked[:, part] == t)]
                flip = single if part < 0 else flips[part][t]
                values = own if part < 0 else own & masks[part]
                for k in range(0, len(own), 4096):
                    keys = values[k : k + 4096, None] ^ flip
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(keys.size, part, np.int32)), pa.array(keys.ravel().view(np.int64)),
                         pa.array(np.repeat(own[k : k + 4096], len(flip)).view(np.int64))], ["part", "value", "print"])


def close_links(prints: DataFrame, most_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``most_bits`` bits, directly or by others."""
    total = prints.count()
    both = np.zeros(4096, np.int64)
    for row in prints.select("print").mapInArrow(_pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        both[row[0]] = row[1]
    cut = correlated_parts(both.reshape(64, 64), total, PARTS)
    values = [F.col("print").bitwiseAND(F.lit(int(np.uint64(sum(1 << b for b in part)).view(np.int64)))) for part in cut]
    index = prints.select("print", F.posexplode(F.array(*values)).alias("part", "value"))
    sizes = index.groupBy("part", "value").agg(F.count("*").alias("n"))
    exact = (index.join(sizes, ["part", "value"]).groupBy("print")
             .agg(*(F.max(F.when(F.col("part") == k, F.col("n"))).alias(f"n{k}") for k in range(PARTS))))
    probes = saved(exact.mapInArrow(partial(_probes, cut=cut, total=total, most_bits=most_bits),
                                    "part int, value long, print long"))
    pairs = (probes.where("part >= 0").withColumnRenamed("print", "a")
             .join(index.withColumnRenamed("print", "b"), ["part", "value"])
             .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits)))
    met = F.min("print").over(Window.partitionBy("value"))
    stars = probes.where("part = -1").select(F.col("print").alias("a"), met.alias("b")).where("a != b")
    return pairs.select("a", "b").union(stars)


def near_duplicates(documents: DataFrame, document_id: str = "doc_id", text: str = "text",
                    shingle: int = 3, most_bits: int = 2) -> DataFrame:
    """One row per document: its id, ``print`` (64 bits as a long) and ``component_id``, the smallest id of the
    documents that it is linked to, directly or by others.

    Null and blank texts share fingerprint 0. Equal texts are always linked. Documents with a null id keep their
    row and never name a component. An empty table gives an empty result; other columns are ignored.
    """
    if most_bits not in (1, 2):
        raise ValueError("most_bits must be 1 or 2")
    source = documents.select(F.col(document_id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    prints = saved(source.mapInArrow(partial(_fingerprints, shingle=shingle), f"id {kind}, print long"))
    distinct = saved(prints.groupBy("print").agg(F.min("id").alias("first_id")))
    roots = connected_components(close_links(distinct, most_bits)).withColumnRenamed("node", "print")
    named = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    names = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = named.join(names, "root").select("print", "component_id")
    return prints.join(components, "print").select(F.col("id").alias(document_id), "print", "component_id")


def one_per_group(documents: DataFrame, document_id: str = "doc_id", text: str = "text",
                  shingle: int = 3, most_bits: int = 2) -> DataFrame:
    """One document of every group of near copies, all columns kept: the one with the smallest id.

    Rows are told apart by id and text, so of different texts under one id each is judged by itself. Of rows that
    repeat both, one stays. A document without an id stays only where its group has none with one.
    """
    row = F.struct(documents[document_id].isNull(), documents[document_id], F.xxhash64(documents[text]))
    groups = saved(near_duplicates(documents.select(row.alias("row"), text), "row", text, shingle, most_bits)
                   .groupBy("row").agg(F.max(F.col("row") > F.col("component_id")).alias("copy"), F.count("*").alias("rows")))
    gone, several = (groups.where(rows).select("row") for rows in ("copy OR rows > 1", "NOT copy AND rows > 1"))
    single = documents.join(gone, row == gone["row"], "left_anti")
    repeated = documents.join(several, row == several["row"], "left_semi")
    return single.union(repeated.dropDuplicates([document_id, text]))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table of ``folder``, fingerprints as 16 hexadecimal digits."""
    groups = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
