"""Find and remove documents that hold passages of test sets.

The corpus is read in shards. Each shard gets a suffix array over its words:
positions sorted by the words that follow them. Binary search then finds every
place where a run of test words stands, for all runs at once. Runs on one
diagonal join to the longest verbatim match. Only the test texts travel to the
executors, in parts of bounded size; documents are never shuffled.

Nulls and texts without words match nothing. A test item shorter than the
window counts as one window. Repeated documents are judged one by one, repeated
items are reported under each of their ids. Extra columns are ignored by
:func:`find_leaks` and kept by :func:`without_leaks`.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkpi.llm.arrays import (
    ASCII_LOWER,
    LETTERS_AND_DIGITS,
    text_slices,
    word_bounds,
    word_hashes,
)

SHARD_BYTES = 4 << 20
PART_BYTES = 32 << 20  # test text held by each task at once
KEY_WORDS = 4  # words in one 64-bit sort key, 16 bits each
DEPTH = 3 * KEY_WORDS


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = ASCII_LOWER[data]
    starts, ends, first = word_bounds(data, offsets, LETTERS_AND_DIGITS)
    return word_hashes(data, starts, ends), first


def _keys(words: np.ndarray) -> np.ndarray:
    """Sort key of the four words from each position on; zeros stand after the end."""
    codes = np.zeros(len(words) + DEPTH + KEY_WORDS, np.uint64)
    codes[: len(words)] = words >> np.uint64(48)
    keys = np.zeros(len(words) + DEPTH, np.uint64)
    for k in range(KEY_WORDS):
        keys = (keys << np.uint64(16)) | codes[k : k + len(keys)]
    return keys


def suffix_array(keys: np.ndarray, length: int) -> np.ndarray:
    """Word positions in the order of the words that follow them, twelve words deep."""
    order = np.argsort(keys[:length])
    ordered = keys[order]
    same = np.zeros(length + 1, bool)
    same[1:-1] = ordered[1:] == ordered[:-1]
    tied = np.flatnonzero(same[1:] | same[:-1])
    if len(tied):
        at, group = order[tied], np.cumsum(~same[:-1])[tied]
        order[tied] = at[np.lexsort((keys[at + 2 * KEY_WORDS], keys[at + KEY_WORDS], group))]
    return order


class TestWindows:
    """Every window of the test items, ready for binary search."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.ids = [item for item, _ in items]
        self.words, self.starts, self.lengths, self.items = np.zeros(0, np.uint64), [], [], []
        texts = pa.array([text for _, text in items], pa.string())
        parts = []
        for row, data, offsets in text_slices(texts, SHARD_BYTES):
            words, first = _words(data, offsets)
            base = sum(map(len, parts))
            parts.append(words)
            for k, (a, b) in enumerate(zip(first[:-1], first[1:])):
                size = min(window, b - a)
                for start in range(a, b - size + 1) if size else ():
                    self.starts.append(base + start)
                    self.lengths.append(size)
                    self.items.append(row + k)
        self.words = np.concatenate([*parts, self.words])
        self.starts, self.lengths, self.items = (np.array(x, np.int64) for x in (self.starts, self.lengths, self.items))
        self.keys = _keys(self.words)

    def _bounds(self, windows: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Smallest and largest key that the words of ``level`` allow."""
        used = np.clip(self.lengths[windows] - level * KEY_WORDS, 0, KEY_WORDS)
        free = (16 * (KEY_WORDS - used)).astype(np.uint64)
        rest = np.where(used == 0, np.uint64(2**64 - 1), (np.uint64(1) << (free % np.uint64(64))) - np.uint64(1))
        keys = self.keys[self.starts[windows] + level * KEY_WORDS]
        return keys & ~rest, keys | rest

    def occurrences(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word positions in a shard and the windows that stand there in full, within one document."""
        keys = _keys(words)
        order = suffix_array(keys, len(words))
        ordered = keys[order]
        every = np.arange(len(self.starts))
        low, high = self._bounds(every, 0)
        lows, highs = np.searchsorted(ordered, low, "left"), np.searchsorted(ordered, high, "right")
        last = np.repeat(first[1:], np.diff(first))
        places, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for w in np.flatnonzero(lows < highs):
            a, b, size = lows[w], highs[w], self.lengths[w]
            for level in range(1, 3):
                if a < b and size > level * KEY_WORDS:
                    (low,), (high,) = self._bounds(every[w : w + 1], level)
                    below = keys[order[a:b] + level * KEY_WORDS]
                    a, b = a + np.searchsorted(below, low, "left"), a + np.searchsorted(below, high, "right")
            at = order[a:b]
            at = at[at + size <= last[at]]
            if len(at):
                wanted = self.words[self.starts[w] : self.starts[w] + size]
                at = at[(words[at[:, None] + np.arange(size)] == wanted).all(axis=1)]
                places.append(at)
                windows.append(np.full(len(at), w))
        return np.concatenate(places), np.concatenate(windows)


MATCHES = "array<struct<item:string,at:int,words:int>>"


def _matches(column: pa.Array, tests: TestWindows) -> Iterator[tuple[int, list[dict]]]:
    """Per text: its number of words, and each maximal verbatim match with a test item."""
    for _, data, offsets in text_slices(column, SHARD_BYTES):
        words, first = _words(data, offsets)
        places, windows = tests.occurrences(words, first)
        rows, items = np.searchsorted(first, places, "right") - 1, tests.items[windows]
        diagonal, sizes = places - tests.starts[windows], tests.lengths[windows]
        order = np.lexsort((places, diagonal, items, rows))
        new = np.ones(len(order), bool)
        for x in (rows, items, diagonal):
            new[1:] &= np.diff(x[order]) == 0
        new[1:] = ~(new[1:] & (np.diff(places[order]) == 1))
        heads = np.flatnonzero(new)
        found: dict[int, list[dict]] = {}
        for at, extra in zip(order[heads].tolist(), np.diff(np.append(heads, len(order))).tolist()):
            row = int(rows[at])
            found.setdefault(row, []).append(
                {"item": tests.ids[items[at]], "at": int(places[at] - first[row]), "words": int(sizes[at]) + extra - 1})
        yield from ((int(n), found.get(row, [])) for row, n in enumerate(np.diff(first)))


def _search(batches: Iterator[pa.RecordBatch], tests: TestWindows, last: bool) -> Iterator[pa.RecordBatch]:
    """Add the matches with ``tests`` to those that a batch brings; texts go on only to a further search."""
    kind = pa.list_(pa.struct([("item", pa.string()), ("at", pa.int32()), ("words", pa.int32())]))
    for batch in batches:
        ids, texts, _, earlier = batch.columns
        counts, found = zip(*_matches(texts, tests)) if batch.num_rows else ((), ())
        if earlier.null_count < len(earlier):
            found = [[*(old or ()), *new] for old, new in zip(earlier.to_pylist(), found)]
        yield pa.RecordBatch.from_arrays(
            [ids, pa.nulls(len(ids), texts.type) if last else texts, pa.array(counts, pa.int64()), pa.array(found, kind)],
            ["id", "text", "n_words", "matches"])


def _keep_clean(batches: Iterator[pa.RecordBatch], tests: TestWindows, position: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array([not found for _, found in _matches(batch.column(position), tests)], pa.bool_()))


def _parts(tests: DataFrame, item: str, text: str, window: int) -> list[TestWindows]:
    """The test items in parts of about ``PART_BYTES`` of text, so that no task holds more at once."""
    items = tests.select(F.col(item).cast("string").alias("item"), F.col(text).cast("string").alias("text"))
    parts = 1 + 2 * (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    return [TestWindows([(row.item, row.text) for row in items.where(
        F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()], window) for part in range(parts)]


def find_leaks(documents: DataFrame, tests: DataFrame, document_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit`` (words inside test passages), ``items`` (ids of the
    test items found, sorted as text), ``matches`` (item, first word and length of each maximal verbatim match)
    and ``longest_match`` in words.
    """
    found = documents.select(F.col(document_id).alias("id"), F.col(text).cast("string").alias("text"),
                             F.lit(0).cast("long").alias("n_words"), F.lit(None).cast(MATCHES).alias("matches"))
    parts = _parts(tests, item_id, item_text, window)
    for number, part in enumerate(parts, 1):
        found = found.mapInArrow(partial(_search, tests=part, last=number == len(parts)), found.schema)
    hit = F.expr("""aggregate(array_sort(transform(matches, m -> struct(m.at AS at, m.at + m.words AS stop))),
        named_struct('reach', 0, 'hit', 0L),
        (a, m) -> named_struct('reach', greatest(a.reach, m.stop),
                               'hit', a.hit + greatest(0, m.stop - greatest(a.reach, m.at))),
        a -> a.hit)""")
    return found.select(
        F.col("id").alias(document_id), "n_words", hit.alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform("matches", lambda m: F.coalesce(m["item"], F.lit(""))))).alias("items"),
        "matches", F.coalesce(F.array_max(F.transform("matches", lambda m: m["words"])), F.lit(0)).alias("longest_match"))


def without_leaks(documents: DataFrame, tests: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = 10) -> DataFrame:
    """The documents, all columns kept, that share no window with any test item."""
    position = documents.columns.index(text)
    for part in _parts(tests, item_id, item_text, window):
        documents = documents.mapInArrow(partial(_keep_clean, tests=part, position=position), documents.schema)
    return documents


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Leaks of the ``benchmark`` table into the ``documents`` table of ``folder``, one row per document."""
    leaks = find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return leaks.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "longest_match", "matches")
