"""Phrases of words that stand together more often than chance, by language.

Every word of a text starts one window: the word and the four that follow it in
the same piece of text, as columns, with blanks where the piece ends. Only these
longest windows are counted. A ROLLUP over the word columns then sums them up to
the counts of all shorter phrases, down to single words and the number of words
of a language, so no other n-grams are ever produced.

Most windows of a large corpus are unique, while all parts of a frequent phrase are
frequent. Two passes therefore first count phrases in tables of hashed counters: words
and pairs, then the longer ones made of frequent pairs. Windows end before a phrase
whose counter stayed too low, and a rare word itself is left blank. Counters only ever
count too much, so no frequent phrase is cut. The tables have a bounded size; they sort
out most windows as long as a corpus has fewer words than counters times the least
count, so ``least`` should grow with a very large corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulkpi.llm.arrays import ASCII_LOWER, text_slices, window_hashes, word_bounds, word_hashes
from haulkpi.llm.saving import saved

LONGEST = 5
SLICE_BYTES = 2 << 20
PIECE = 1 << 16  # counters in one row between tasks
BYTES_PER_COUNTER = 64  # of text; about ten words share a counter
COUNTER_BITS = (16, 27)  # least and most; at most 16 MB of flags go to the tasks
PARTS = 64  # in which the phrases of one language are ranked first

BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
WORD_BYTES = ~BREAKS
WORD_BYTES[[0x20, 0x09]] = False


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of texts in lower case: first row, bytes, word starts and ends, first words by row, whether the next word follows."""
    for row, data, offsets in text_slices(texts, SLICE_BYTES):
        data = ASCII_LOWER[data]
        starts, ends, first = word_bounds(data, offsets, WORD_BYTES)
        breaks = np.zeros(len(data) + 1, np.int64)
        np.cumsum(BREAKS[data], out=breaks[1:])
        follows = np.zeros(len(starts), bool)
        follows[:-1] = breaks[starts[1:]] == breaks[ends[:-1]]
        inner = first[1:-1]
        follows[inner[inner > 0] - 1] = False
        yield row, data, starts, ends, first, follows


def _possible(words: np.ndarray, follows: np.ndarray, flags: dict[int, np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: a hash of the phrase that starts at each word, and whether it may be frequent, as far as ``flags`` tell."""
    can = np.ones(len(words), bool)
    for length in range(1, LONGEST + 1):
        hashes = window_hashes(words, length)
        if length > 1:
            can = can[: len(hashes)] & can[1 : len(hashes) + 1] & follows[length - 2 : length - 2 + len(hashes)]
        if length in flags:
            at = hashes & np.uint64(8 * len(flags[length]) - 1)
            can = can & ((flags[length][at >> np.uint64(3)] << (at & np.uint64(7)).astype(np.uint8) & 128) > 0)
        yield length, hashes, can


def _counters(batches: Iterator[pa.RecordBatch], counters: int, least: int, lengths: range, flags: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Counters of phrases of these ``lengths`` in this task, none above ``least``, in pieces."""
    total = np.zeros(counters, np.min_scalar_type(2 * least))
    for batch in batches:
        for _, data, starts, ends, _, follows in _words(batch.column(0)):
            for length, hashes, can in _possible(word_hashes(data, starts, ends), follows, flags):
                if length in lengths:
                    at, count = np.unique(hashes[can] & np.uint64(counters - 1), return_counts=True)
                    total[at] += np.minimum(count, least).astype(total.dtype)
                    np.minimum(total, least, out=total)
    for k in range(0, counters, PIECE):
        part = total[k : k + PIECE]
        if part.any():
            yield pa.RecordBatch.from_pydict({"piece": pa.array([k // PIECE], pa.int32()), "counts": [pa.compress(part.tobytes(), "zstd", asbytes=True)]})


def _frequent(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Flags of each piece: which counters reach ``least`` over all tasks. Rows of a piece must follow each other."""
    rows = ((row["piece"], row["counts"]) for batch in batches for row in batch.to_pylist())
    for piece, counts in groupby(rows, itemgetter(0)):
        total = np.zeros(PIECE, np.int64)
        for _, part in counts:
            kind = np.min_scalar_type(2 * least)
            total += np.frombuffer(pa.decompress(part, PIECE * kind.itemsize, "zstd"), kind)
        yield pa.RecordBatch.from_pydict({"piece": pa.array([piece], pa.int32()), "flags": [np.packbits(total >= least).tobytes()]})


def _flags(texts: DataFrame, least: int) -> dict[int, np.ndarray]:
    """Packed flags of the counters that frequent phrases of each length can have; their size is bounded by ``COUNTER_BITS``."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counters = 1 << int(np.clip(np.ceil(np.log2(size / BYTES_PER_COUNTER + 1)), *COUNTER_BITS))
    flags: dict[int, np.ndarray] = {}
    for lengths in (range(1, 3), range(3, LONGEST + 1)):
        count = partial(_counters, counters=counters, least=least, lengths=lengths, flags=flags)
        pieces = texts.select("text").mapInArrow(count, "piece int, counts binary").repartition("piece").sortWithinPartitions("piece")
        packed = np.zeros((counters // PIECE, PIECE // 8), np.uint8)
        for row in pieces.mapInArrow(partial(_frequent, least=least), "piece int, flags binary").collect():
            packed[row.piece] = np.frombuffer(row.flags, np.uint8)
        flags = flags | dict.fromkeys(lengths, packed.ravel())
    return flags


def _windows(batches: Iterator[pa.RecordBatch], flags: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Distinct windows of each slice, their words joined by spaces, with their counts."""
    columns = [f"w{k}" for k in range(1, LONGEST + 1)]
    for batch in batches:
        languages = batch.column(1).dictionary_encode()
        codes = languages.indices.to_numpy()
        for row, data, starts, ends, first, follows in _words(batch.column(0)):
            if not len(starts):
                continue
            ends_at = np.append(0, np.cumsum(ends - starts))
            letters = data[WORD_BYTES[data]]
            words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends_at), pa.py_buffer(letters)).dictionary_encode()
            ids = words.indices.to_numpy()
            leads = [np.full(len(ids), -1) for _ in columns]
            for length, _, can in _possible(word_hashes(data, starts, ends), follows, flags):
                leads[length - 1][: len(can)] = np.where(can, ids[length - 1 :], -1)
            of_row = np.repeat(codes[row : row + len(first) - 1], np.diff(first))
            table = pa.table([of_row, *leads], ["lang", *columns]).group_by(["lang", *columns], use_threads=False).aggregate([([], "count_all")])
            names = pa.concat_arrays([words.dictionary, pa.array([""], pa.large_string())])
            blank = len(words.dictionary)
            texts = [names.take(pa.array(np.where(x < 0, blank, x))) for x in (table[c].to_numpy() for c in columns)]
            joined = pc.utf8_rtrim(pc.binary_join_element_wise(*texts, pa.scalar(" ", pa.large_string())), " ")
            yield from pa.table([languages.dictionary.take(table["lang"].combine_chunks()), joined, table["count_all"]],
                                ["lang", "phrase", "n"]).to_batches(max_chunksize=1 << 16)


def phrase_counts(documents: DataFrame, least: int, text: str = "text", language: str = "lang") -> DataFrame:
    """``lang``, ``words`` (1 to 5) and ``f``, how often they follow each other, for all phrases found ``least`` times or more.

    A row without words holds the number of all words of the language.
    """
    texts = documents.select(F.col(text).cast("string").alias("text"), F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("lang"))
    columns = [f"w{k}" for k in range(1, LONGEST + 1)]
    flags = _flags(texts, least)
    windows = texts.mapInArrow(partial(_windows, flags=flags), "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    leads = F.split("phrase", " ")
    windows = windows.select("lang", *(F.coalesce(F.get(leads, F.lit(k)), F.lit("")).alias(name) for k, name in enumerate(columns)), "n")
    summed = windows.rollup("lang", *columns).agg(F.sum("n").alias("f"))
    # The last word of a prefix is blank where the windows end earlier; such a sum repeats no phrase.
    words = F.filter(F.array(*columns), lambda word: word.isNotNull())
    whole = summed.where(F.col("lang").isNotNull()).select("lang", words.alias("words"), "f")
    return whole.where((F.size("words") == 0) | ((F.col("f") >= least) & ~F.array_contains("words", "")))


def collocations(documents: DataFrame, least: int = 100, most: int = 2000, text: str = "text", language: str = "lang") -> DataFrame:
    """The ``most`` best phrases of 2 to 5 words of each language, with ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Words are runs of anything but blanks and the marks ``.,;:!?`` or line ends, which also end a phrase; A-Z count as
    a-z. A phrase cut in two, with ``a``, ``l`` and ``r`` the counts of the whole and its parts, scores
    ``floor(1000 * a * n / (l * r))``; its worst cut counts, the earliest of equals. A phrase that never stands without
    the same longer one around it is left out. Ties go to the more frequent phrase, then to byte order.

    Null texts have no words, a null language reads as ``und``, repeated rows count each time, other columns are
    ignored, texts may be of any length, and an empty table gives an empty result.
    """
    counts = saved(phrase_counts(documents, least, text, language)
                   .select("lang", "words", F.array_join("words", " ").alias("phrase"), "f"))
    sizes = counts.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    phrases = counts.where(F.size("words") > 1)
    # Counts never rise with length, so a phrase is always part of a longer one if it is so of one with one word more.
    around = (phrases.where(F.size("words") > 2)
              .select("lang", F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("inner"), "f")
              .groupBy("lang", F.array_join("inner", " ").alias("phrase")).agg(F.max("f").alias("around")))
    free = (phrases.join(around, ["lang", "phrase"], "left").where("around IS NULL OR around < f")
            .select("lang", "phrase", "words", F.col("f").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut")))
    parts = counts.select("lang", "phrase", "f")
    cuts = (free.select("lang", "phrase", "a", "cut", F.array_join(F.expr("slice(words, 1, cut)"), " ").alias("head"),
                        F.array_join(F.expr("slice(words, cut + 1, size(words))"), " ").alias("rest"))
            .join(parts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
            .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
            .join(sizes, "lang"))
    # Products of counts below 10**15 stay exact in 38 digits; larger counts fail in the cast.
    score = F.expr("(cast(1000 * a AS decimal(18, 0)) * cast(n AS decimal(19, 0))) div (cast(l AS decimal(18, 0)) * cast(r AS decimal(19, 0)))")
    worst = (cuts.select("lang", "phrase", "a", "n", F.struct(score.alias("score"), "cut", "l", "r").alias("at"))
             .groupBy("lang", "phrase").agg(F.min("at").alias("at"), F.first("a").alias("a"), F.first("n").alias("n"))
             .select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    best = worst.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= most)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best 2,000 phrases of each language in the ``documents`` table of ``folder``."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
