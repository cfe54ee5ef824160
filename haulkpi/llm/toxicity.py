"""Score texts for toxicity with a support vector machine over a subsequence string kernel.

The kernel compares strings by the four-character subsequences that they share,
where one character inside may be skipped at a discount. An insult with an
inserted, dropped or changed letter, or with an ending never seen before, stays
close to the ones in the training set. Case, punctuation inside words and common
look-alike digits are removed first.

The machine works on Nystroem features: similarities to a bounded set of
landmark strings. As the kernel has explicit coordinates, the fitted machine
folds into one table with a weight per subsequence, and scoring a corpus takes
one pass over its characters, with no per-word Python.

Labels mark whole texts, while an insult is one word in a sentence. Training
therefore first finds the words that account for the toxic labels: those too
frequent in toxic texts, and absent from clean ones, to be there by chance, picked
greedily until they explain all the labelled texts that can be explained.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkpi.llm.arrays import SPACE_DELIMITED, text_slices, word_bounds, word_hashes

SLICE_BYTES = 1 << 20
TABLE_BITS = 20
GAP = np.float32(0.5)  # discount of a subsequence that skips a character
LANDMARKS = 384  # half insults, half ordinary words, at most
COVERS = 3  # times that the toxic training texts are explained anew, each time by other words
TRAINING_TEXTS = 6000  # most labelled texts taken of each label
THRESHOLD = 0.7

# Characters as the kernel sees them: white space ends words, look-alikes become letters, other ASCII signs vanish.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
CHARACTERS = np.where(SPACE_DELIMITED, 0, 32).astype(np.uint8)
CHARACTERS[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = [*range(0x61, 0x7B), *range(0x80, 0x100)]
CHARACTERS[[ord(x) for x in LOOKALIKES]] = [ord(x) for x in LOOKALIKES.values()]


def _normalised(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Characters, word starts and ends, and first words by text, in slices. A space stands before every word."""
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    spaced = pc.binary_join_element_wise(lower, *(pa.scalar(x, pa.large_string()) for x in ("", " ")))
    for _, data, offsets in text_slices(spaced, SLICE_BYTES):
        seen = CHARACTERS[data]
        kept = np.zeros(len(seen) + 1, np.int64)
        np.cumsum(seen != 0, out=kept[1:])
        chars = np.concatenate((np.full(1, 32, np.uint8), seen[seen != 0], np.full(4, 32, np.uint8)))
        starts, ends, first = word_bounds(chars, kept[offsets] + 1, SPACE_DELIMITED)
        yield chars, starts, ends, first


def _coordinates(chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per position: the table entries of the subsequences that begin there, and their weights (0 across words)."""
    x = chars.astype(np.uint32)
    n = len(x) - 4
    pair = x[:-1] | (x[1:] << np.uint32(8))
    inner = (chars != 32).astype(np.float32)
    near = inner[1 : n + 1] * inner[2 : n + 2]
    wide = near * inner[3 : n + 3] * GAP
    high, top = np.uint32(16), np.uint32(24)
    for code, weight in (
        (pair[:n] | (pair[2 : n + 2] << high), near),
        (pair[:n] | (pair[3 : n + 3] << high), wide),
        (x[:n] | (x[2 : n + 2] << np.uint32(8)) | (pair[3 : n + 3] << high), wide),
        (pair[:n] | (x[2 : n + 2] << high) | (x[4 : n + 4] << top), wide),
    ):
        yield (code * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS), weight


def _word_scores(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Value of a kernel expansion, folded into ``table``, for every word."""
    total = np.zeros(len(chars) - 3)
    total[1:] = np.cumsum(sum(table[at] * weight for at, weight in _coordinates(chars)), dtype=np.float64)
    return (total[ends - 1] - total[starts - 1]) / np.sqrt(ends - starts)


def _joined(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as one run of characters, with their starts and ends."""
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.append(0, ends[:-1]) + 1
    return np.frombuffer(b" " + b" ".join(words) + b"    ", np.uint8), starts, ends


def _folded(words: list[bytes], weights: np.ndarray) -> np.ndarray:
    """Table of the kernel expansion with these words and weights."""
    table = np.zeros(1 << TABLE_BITS)
    chars, starts, ends = _joined(words)
    own = np.repeat(weights / np.sqrt(ends - starts), ends - starts + 1)
    for at, weight in _coordinates(chars):
        np.add.at(table, at[: len(own)], weight[: len(own)] * own[: len(at)])
    return table.astype(np.float32)


def _kernel(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    joined = _joined(words)
    return np.column_stack([_word_scores(*joined, _folded([one], np.ones(1))) for one in landmarks])


def _machine(features: np.ndarray, labels: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; the last weight is the bias."""
    x = np.column_stack([features, np.ones(len(features))])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        short = labels * (x @ weights) < 1
        held = x[short] * cost[short, None]
        following = np.linalg.solve(ridge + held.T @ x[short], held.T @ labels[short])
        if np.allclose(following, weights, atol=1e-6):
            break
        weights = following
    return weights


def _telling_words(toxic: list[np.ndarray], clean: list[np.ndarray]) -> list[int]:
    """Word numbers that account for the toxic texts, most telling first. Each text is an array of distinct words."""
    if not toxic or not clean:
        return []
    size = 1 + max(int(x.max(initial=0)) for x in (*toxic, *clean))
    often = np.bincount(np.concatenate(toxic), minlength=size)
    rarely = np.bincount(np.concatenate(clean), minlength=size) <= len(clean) // 2000
    share = len(toxic) / (len(toxic) + len(clean))
    least = max(2, np.log(max(2, (often > 0).sum())) / -np.log(share))
    candidate = rarely & (often >= least)
    all_words, all_rows = np.concatenate(toxic), np.repeat(np.arange(len(toxic)), [len(x) for x in toxic])
    picked: list[int] = []
    for _ in range(COVERS):
        left = candidate[all_words]
        words, rows = all_words[left], all_rows[left]
        while len(words):
            gain = np.bincount(words, minlength=size)
            best = int(gain.argmax())
            if gain[best] < least:
                break
            picked.append(best)
            candidate[best] = False
            left = ~np.isin(rows, rows[words == best])
            words, rows = words[left], rows[left]
    return picked


class ToxicityModel:
    """Weight table, bias and the curve from margins to probabilities."""

    def __init__(self, table: np.ndarray | None, bias: float, curve: tuple[float, float]):
        self.table, self.bias, self.curve = table, bias, curve

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Largest margin of any word in each text, -1 where there is none."""
        parts = [np.zeros(0)]
        for chars, starts, ends, first in _normalised(texts):
            worst = np.full(len(first) - 1, -1.0)
            filled = first[:-1] < first[1:]
            if self.table is not None and filled.any():
                scores = _word_scores(chars, starts, ends, self.table) + self.bias
                worst[filled] = np.maximum(-1, np.maximum.reduceat(scores, first[:-1][filled]))
            parts.append(worst)
        return np.concatenate(parts)

    def scores(self, texts: pa.Array) -> np.ndarray:
        slope, middle = self.curve
        return 1 / (1 + np.exp(-np.clip(slope * (self.margins(texts) - middle), -30, 30)))


def _curve(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic curve through the margins of labelled texts, by Newton steps with a weak pull to flatness."""
    x = np.column_stack([margins, np.ones(len(margins))])
    weights = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (toxic - p) - 0.01 * weights)
        weights = weights + np.clip(step, -2, 2)
    slope = max(float(weights[0]), 1e-3)
    return slope, -float(weights[1]) / slope


def _distinct_words(column: pa.Array) -> tuple[list[np.ndarray], list[bytes]]:
    """The distinct words of each text as numbers, and the words by number."""
    texts: list[np.ndarray] = []
    known, names = np.zeros(0, np.uint64), np.zeros(0, object)
    for chars, starts, ends, first in _normalised(column):
        hashes = word_hashes(chars, starts, ends)
        texts += [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
        distinct, at = np.unique(hashes, return_index=True)
        new = ~np.isin(distinct, known)
        more = np.empty(int(new.sum()), object)
        more[:] = [chars[starts[k] : ends[k]].tobytes() for k in at[new].tolist()]
        known, names = np.concatenate((known, distinct[new])), np.concatenate((names, more))
    order = np.argsort(known)
    known = known[order]
    return [np.searchsorted(known, one).astype(np.int32) for one in texts], names[order].tolist()


def _trained(held: list[np.ndarray], names: list[bytes], toxic: np.ndarray) -> tuple[np.ndarray, float] | None:
    """Weight table and bias from texts given as distinct words; None if no word tells the labels apart."""
    bad_texts = [x for x, label in zip(held, toxic) if label]
    clean_texts = [x for x, label in zip(held, toxic) if not label]
    insults = _telling_words(bad_texts, clean_texts)
    if not insults:
        return None
    clean = np.setdiff1d(np.concatenate(clean_texts), insults)
    bad, every = [names[k] for k in insults], [names[k] for k in clean]
    ordinary = [every[k] for k in np.random.default_rng(7).permutation(len(every))[:3000]]
    landmarks = bad[: LANDMARKS // 2] + ordinary[: LANDMARKS // 2]
    values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks))
    good = values > 1e-6 * values.max()
    whiten = vectors[:, good] / np.sqrt(values[good])
    features, labels = _kernel(bad + ordinary, landmarks) @ whiten, np.repeat([1.0, -1.0], [len(bad), len(ordinary)])
    for _ in range(4):
        weights = _machine(features, labels, np.where(labels > 0, 20.0 * (labels < 0).sum() / len(bad), 20.0))
        table, bias = _folded(landmarks, whiten @ weights[:-1]), float(weights[-1])
        scores = [_word_scores(*_joined(every[k : k + 20000]), table) for k in range(0, len(every), 20000)]
        worst = np.argsort(-np.concatenate(scores))[:500]
        more = sorted({every[k] for k in worst} - set(ordinary))  # ordinary words that it takes for insults
        if not more:
            break
        ordinary += more
        features = np.vstack([features, _kernel(more, landmarks) @ whiten])
        labels = np.append(labels, np.full(len(more), -1.0))
    return table, bias


def fit(texts: list[str | None] | pa.Array, toxic: list[int]) -> ToxicityModel:
    """Train on labelled texts. Where no word tells the labels apart, every text gets the share of toxic ones.

    The curve from margins to probabilities comes from texts that a machine has not seen: each half of the training
    set is judged by a machine trained on the other half.
    """
    column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
    labels = np.array(toxic, bool)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    held, names = _distinct_words(column)
    once = np.array(sorted({x.tobytes(): k for k, x in enumerate(held)}.values()), np.int64)  # copies tell nothing new
    trained = _trained([held[k] for k in once], names, labels[once])
    if trained is None:
        return ToxicityModel(None, 0.0, (1.0, float(-1 - np.log(share / (1 - share)))))
    once = np.random.default_rng(5).permutation(once)
    margins, seen = [], []
    for half in (0, 1):
        own, other = once[half::2], once[1 - half :: 2]
        machine = _trained([held[k] for k in own], names, labels[own])
        if machine is not None:
            margins.append(ToxicityModel(*machine, (1.0, 0.0)).margins(column.take(pa.array(other))))
            seen.append(labels[other])
    if not margins:
        margins, seen = [ToxicityModel(*trained, (1.0, 0.0)).margins(column)], [labels]
    return ToxicityModel(*trained, _curve(np.concatenate(margins), np.concatenate(seen).astype(float)))


def labelled_sample(documents: DataFrame, labels: DataFrame, document_id: str, text: str, label: str,
                    most: int = TRAINING_TEXTS) -> ToxicityModel:
    """Train on at most ``most`` labelled texts of each label, picked by a hash of their id."""
    known = labels.select(F.col(document_id).alias("id"), F.col(label).cast("int").alias("toxic")).where("toxic IN (0, 1)")
    order = F.xxhash64(F.col("id").cast("string"))
    rows = [row for value in (0, 1) for row in
            known.where(F.col("toxic") == value).groupBy("id").agg(F.max("toxic").alias("toxic"))
            .orderBy(order, "id").limit(most).collect()]
    if not rows:
        return fit([], [])
    picked = known.sparkSession.createDataFrame(rows, "id long, toxic int")
    texts = (documents.select(F.col(document_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
             .join(F.broadcast(picked), "id").toArrow().sort_by([("id", "ascending"), ("text", "ascending")]))
    return fit(texts["text"].cast(pa.large_string()).combine_chunks(), texts["toxic"].to_pylist())


def _scored(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(batch.column(1)))], ["id", "score"])


def _accepted(batches: Iterator[pa.RecordBatch], model: ToxicityModel, position: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(model.scores(batch.column(position)) < THRESHOLD))


def toxicity_scores(documents: DataFrame, model: ToxicityModel, document_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on).

    Null and blank texts score as texts without an insult. Equal texts score alike. Other columns are ignored.
    """
    source = documents.select(F.col(document_id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return (source.mapInArrow(partial(_scored, model=model), f"id {kind}, score double")
            .select(F.col("id").alias(document_id), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))


def without_toxic(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The documents, all columns kept, that score below ``THRESHOLD``."""
    position = documents.columns.index(text)
    return documents.mapInArrow(partial(_accepted, model=model, position=position), documents.schema)


def held_out(document_id: str = "doc_id"):
    """Whether a document's label is kept from training, for measuring accuracy: a third of all ids, by checksum."""
    return F.crc32(F.col(document_id).cast("string")) % 3 == 1


def trained_on_labels(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Model from the ``toxic`` labels of all documents that are not held out."""
    return labelled_sample(documents, labels.where(~held_out()), "doc_id", "text", "toxic")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every row of the ``documents`` table of ``folder``, learned from its ``labels`` table."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = trained_on_labels(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity_scores(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
