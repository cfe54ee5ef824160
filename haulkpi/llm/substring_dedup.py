"""Remove passages that stand more than once in a corpus.

The corpus is its own reference. Documents are dealt to blocks, and every block
is indexed by the hashes of all its runs of ``length`` words and the place of
each. Index entries are dealt to ranges of a hash and compared there, so each
block learns where else its runs stand, in itself or in any other block. A
document is then parsed greedily, relative to that reference: a factor starts at
the first run that the reference knows and grows while the document and the
reference go on alike. Where a factor ends, the runs across its end are looked up
themselves, so a passage pieced together from several places is found as well.
Factors are at least ``length`` words long by construction; their words go.

A block sends one sorted entry per distinct run and range, however often the
run occurs, so a passage shared by most documents costs each block one entry.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkpi.llm.arrays import (
    SPACE_DELIMITED,
    covered,
    sums_by_row,
    text_slices,
    window_hashes,
    word_bounds,
    word_hashes,
)

BLOCK_BYTES = 4 << 20
RANGE_BYTES = 32 << 20  # index entries compared by one task at once
SLICE_BYTES = 1 << 20


def _runs(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each run of words that lies within one document, its word position, and first words by document."""
    parts, firsts, total = [], [np.zeros(1, np.int64)], 0
    for _, data, offsets in text_slices(table.column("text"), SLICE_BYTES):
        starts, ends, first = word_bounds(data, offsets, SPACE_DELIMITED)
        parts.append(word_hashes(data, starts, ends))
        firsts.append(first[1:] + total)
        total += len(starts)
    first = np.concatenate(firsts)
    runs = window_hashes(np.concatenate([*parts, np.zeros(0, np.uint64)]), length)
    inside = np.arange(len(runs)) + length <= np.repeat(first[1:], np.diff(first))[: len(runs)]
    return runs[inside], np.flatnonzero(inside), first


def _ordered(table: pa.Table) -> pa.Table:
    """The rows of a block in an order that does not depend on how they arrived."""
    return table.sort_by([("order", "ascending"), ("id", "ascending")])


def _packed(values: np.ndarray) -> bytes:
    """Numbers as bytes, all first bytes before all second ones: sorted and small numbers then compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes() if len(values) else b""


def _unpacked(data: pa.Scalar, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data.as_py(), np.uint8).reshape(size, -1).T).view(kind).ravel()


class _Runs:
    """The runs of one block: distinct ones in the order of range and hash, and where they stand."""

    def __init__(self, table: pa.Table, length: int, ranges: int):
        runs, self.at, self.first = _runs(table, length)
        self.distinct, self.head, self.number = np.unique(runs, return_index=True, return_inverse=True)
        shift = np.uint64(64 - ranges.bit_length() + 1)
        self.edges = np.searchsorted(self.distinct >> shift, np.arange(ranges + 1))

    def elsewhere(self) -> np.ndarray:
        """For each run, the first other place of the block where it stands; -1 if there is none."""
        later = np.ones(len(self.at), bool)
        later[self.head] = False
        later = np.flatnonzero(later)
        found = np.full(len(self.at), -1)
        found[later] = self.at[self.head[self.number[later]]]
        repeated, second = np.unique(self.number[later], return_index=True)
        found[self.head[repeated]] = self.at[later[second]]
        return found


def _index(key: tuple, table: pa.Table, length: int, ranges: int) -> pa.Table:
    """Index entries of one block: per range, its distinct runs and the word at which each first stands."""
    runs = _Runs(_ordered(table), length, ranges)
    places = runs.at[runs.head].astype(np.uint32)
    rows = [(r, _packed(runs.distinct[a:b]), _packed(places[a:b]))
            for r, (a, b) in enumerate(zip(runs.edges[:-1], runs.edges[1:])) if a < b]
    numbers, hashes, places = zip(*rows) if rows else ((), (), ())
    return pa.table({"range": pa.array(numbers, pa.int32()), "block": pa.array([key[0].as_py()] * len(rows), pa.int64()),
                     "runs": pa.array(hashes, pa.binary()), "places": pa.array(places, pa.binary())})


def _compare(key: tuple, table: pa.Table) -> pa.Table:
    """Tell each block which of its runs of one range stand in other blocks, and where.

    The first block that holds a run refers to the second one, all others to the first: neighbouring runs of a passage
    thus refer to neighbouring places.
    """
    table = table.sort_by("block")
    held = [_unpacked(x, np.uint64) for x in table.column("runs")]
    places = np.concatenate([_unpacked(x, np.uint32) for x in table.column("places")])
    ends = np.cumsum([len(x) for x in held])
    blocks = np.repeat(table.column("block").to_numpy().astype(np.uint32), [len(x) for x in held])
    runs = np.concatenate(held)
    order = np.argsort(runs, kind="stable")
    same = np.zeros(len(runs) + 1, bool)
    same[1:-1] = runs[order[1:]] == runs[order[:-1]]
    holder = np.maximum.accumulate(np.where(same[:-1], 0, np.arange(len(runs))))
    holder[~same[:-1] & same[1:]] += 1
    shared, source = np.zeros(len(runs), bool), np.zeros(len(runs), np.int64)
    shared[order] = same[1:] | same[:-1]
    source[order] = order[holder]
    answers = []
    for a, b in zip(np.append(0, ends[:-1]), ends):
        known = source[a:b][shared[a:b]]
        answers.append((np.packbits(shared[a:b]).tobytes(), _packed(blocks[known]), _packed(places[known])))
    bits, sources, places = zip(*answers)
    return pa.table({"range": table.column("range"), "block": table.column("block"), "shared": pa.array(bits, pa.binary()),
                     "sources": pa.array(sources, pa.binary()), "places": pa.array(places, pa.binary())})


def _factors(runs: _Runs, block: int, marks: pa.Table, length: int) -> tuple[np.ndarray, ...]:
    """First word, number of words, and block and word of the source of each factor."""
    shared, sources, places = (np.zeros(len(runs.distinct), kind) for kind in (bool, np.int64, np.int64))
    for number, bits, source, place in zip(*(marks.column(c) for c in ("range", "shared", "sources", "places"))):
        a, b = runs.edges[number.as_py()], runs.edges[number.as_py() + 1]
        shared[a:b] = np.unpackbits(np.frombuffer(bits.as_py(), np.uint8), count=b - a)
        known = a + np.flatnonzero(shared[a:b])
        sources[known], places[known] = _unpacked(source, np.uint32), _unpacked(place, np.uint32)
    outside = shared[runs.number]
    source = np.where(outside, sources[runs.number], block)
    place = np.where(outside, places[runs.number], runs.elsewhere())
    known = np.flatnonzero(place >= 0)
    at, source, place = runs.at[known], source[known], place[known]
    row = np.searchsorted(runs.first, at, "right")
    new = np.ones(len(known), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(place) != 1) | (np.diff(source) != 0) | (np.diff(row) != 0)
    heads = np.flatnonzero(new)
    return at[heads], np.diff(np.append(heads, len(known))) + length - 1, source[heads], place[heads]


def _parse(key: tuple, table: pa.Table, marks: pa.Table, length: int, ranges: int, texts: bool) -> pa.Table:
    """Factor the documents of one block and drop the words of the factors."""
    table = _ordered(table)
    runs = _Runs(table, length, ranges)
    first = runs.first
    at, words, source, place = _factors(runs, key[0].as_py(), marks, length)
    gone = covered(int(first[-1]), at, at + words)
    removed = sums_by_row(gone, first)
    kept = []
    for row, text in enumerate(table.column("text")):
        left = (text.as_py() or b"").split()
        if removed[row]:
            left = [left[k] for k in np.flatnonzero(~gone[first[row] : first[row + 1]])]
        line = b" ".join(left)
        kept.append(line.decode() if texts else hashlib.sha256(line).hexdigest())
    start = first[np.searchsorted(first, at, "right") - 1]
    factors = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (at - start, words, source, place)],
                                         ["at", "words", "block", "place"])
    return pa.table({"id": table.column("id"), "n_words": pa.array(np.diff(first), pa.int64()),
                     "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string()),
                     "block": pa.array([key[0].as_py()] * len(table), pa.int64()), "place": pa.array(first[:-1], pa.int64()),
                     "factors": pa.ListArray.from_arrays(pa.array(np.searchsorted(at, first), pa.int32()), factors)})


def without_repeats(documents: DataFrame, document_id: str = "doc_id", text: str = "text", length: int = 35,
                    digest: bool = False) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_removed``, ``kept``, and the ``factors`` whose words went.

    A factor has its first word in the document (``at``), its number of ``words``, and the ``block`` and ``place`` (a word
    of that block) where the same words stand as well; ``block`` and ``place`` of a row tell where its document starts.
    :func:`passage_sources` looks the documents up.

    ``kept`` holds the words left, joined by single spaces, or with ``digest`` their SHA-256. A word goes if it lies
    in a run of ``length`` words whose sequence also starts anywhere else, the same document included. All runs are
    judged on the input, so every copy of a repeated passage goes. Null and blank texts have no words and keep their
    row; an empty table gives an empty result; other columns are ignored.
    """
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    ranges = 1 << max(6, (8 * size // 5 // RANGE_BYTES).bit_length())
    order = F.xxhash64(F.col(document_id), F.col(text))
    source = documents.select(F.col(document_id).alias("id"), F.col(text).cast("string").cast("binary").alias("text"),
                              order.alias("order"), F.pmod(order, F.lit(size // BLOCK_BYTES + 1)).alias("block"))
    index = source.groupBy("block").applyInArrow(
        lambda key, table: _index(key, table, length, ranges), "range int, block long, runs binary, places binary")
    marks = index.groupBy("range").applyInArrow(_compare, "range int, block long, shared binary, sources binary, places binary")
    kind = source.schema["id"].dataType.simpleString()
    kept = source.groupBy("block").cogroup(marks.groupBy("block")).applyInArrow(
        lambda key, table, known: _parse(key, table, known, length, ranges, not digest),
        f"id {kind}, n_words long, n_removed long, kept string, block long, place long, "
        "factors array<struct<at: long, words: long, block: long, place: long>>")
    return kept.withColumnRenamed("id", document_id)


def passage_sources(kept: DataFrame, document_id: str = "doc_id") -> DataFrame:
    """One row per factor of :func:`without_repeats`: its document, ``at`` and ``words``, and the document
    (``source_id``) and word (``source_at``) where the same words stand.
    """
    factors = kept.select(F.col(document_id).alias("id"), F.explode("factors").alias("f")).select("id", "f.*")
    sources = kept.where("n_words > 0").select(F.col(document_id).alias("source_id"), "block", F.col("place").alias("start"), "n_words")
    return (factors.join(sources, "block").where("place >= start AND place < start + n_words")
            .select(F.col("id").alias(document_id), "at", "words", "source_id", (F.col("place") - F.col("start")).alias("source_at")))


def document_remains(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of the ``documents`` table of ``folder`` without passages of 35 words that occur twice."""
    kept = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"), digest=True)
    return kept.select("doc_id", "n_words", "n_removed", F.col("kept").alias("kept_sha256"))
