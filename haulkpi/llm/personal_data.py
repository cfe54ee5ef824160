"""Personal data in texts: mail addresses, IP addresses, card and phone numbers.

Strict patterns find what is written by the book. Much is not: ``ann (at) mail dot org``,
two card numbers in a row, a phone number without its country. Looser patterns
propose such spans, and several labelers vote on each for or against: patterns for its
written form and check digits, gazetteers of issuers, country codes and domains,
and the words and signs around it.

No one knows beforehand how far a labeler can be trusted. Expectation-maximisation
learns it from how the votes agree over the whole corpus, with strict finds as
examples that are known to be right. The resulting probabilities train a classifier
on the features of a span, which decides. Both steps need only the counts of distinct
votes and features, which are few however large the corpus is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkpi.llm.saving import saved

KINDS = ["email", "ip", "card", "phone"]
THRESHOLD = 0.9  # probability from which a loosely written span counts
ROUNDS = 50

# Names before an at-sign are found whole, and those before a spelt one in at most 64 signs, so that long runs cost little.
NAME = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?=@)")
NAME_BEFORE = re.compile(r"[A-Za-z0-9._%+-]{1,64}$")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

SPELT_AT = re.compile(r" ?[\[({] ?(?:at|@) ?[\])}] ?| at (?=[A-Za-z0-9-]+ dot )", re.I)
SPELT_DOMAIN = re.compile(r"[A-Za-z0-9-]{1,63}(?:(?: ?[\[({] ?(?:dot|\.) ?[\])}] ?| dot |\.)[A-Za-z0-9-]{1,63}){1,5}", re.I)
SPELT_IP = re.compile(r"(?<![0-9.])[0-9]{1,3}(?: ?[\[(]\.[\])] ?[0-9]{1,3}){3}(?![0-9])|(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){5,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])")
LONG_NUMBER = re.compile(r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ ./_-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])")
SHORT_NUMBER = re.compile(r"(?<![0-9+])\(?[0-9]{2,5}\)?(?:[ ./-]{1,2}[0-9]{2,5}){1,4}(?![0-9])")
DATE = re.compile(r"(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)?[0-9]{2}$")

# Gazetteers: first digits of card issuers, calling codes and trunk prefixes of phone numbers, common endings of domains.
ISSUERS = ("34", "36", "37", "38", "4", "51", "52", "53", "54", "55", "6011", "62", "65", "22", "23", "24", "25", "26", "27")
DIALLING = ("0", "1", "33", "34", "39", "41", "43", "44", "45", "46", "47", "48", "49", "61", "81", "86", "91")
ENDINGS = {"com", "org", "net", "edu", "gov", "io", "info", "de", "fr", "es", "it", "uk", "ch", "at", "eu", "us"}
# Words before a span that tell what it is, and words that announce other numbers.
ANNOUNCE = {
    "email": {"mail", "email", "e-mail", "contact", "write", "courriel", "correo", "schreiben"},
    "ip": {"ip", "host", "server", "address", "adresse", "dirección", "client", "login"},
    "card": {"card", "visa", "mastercard", "credit", "debit", "carte", "karte", "kreditkarte", "tarjeta", "paid"},
    "phone": {"phone", "tel", "tel.", "call", "mobile", "fax", "telefon", "téléphone", "teléfono", "handy", "ring", "text"},
}
OTHER_NUMBERS = {"order", "invoice", "isbn", "issn", "version", "page", "pages", "ref", "serial", "part", "ticket", "no", "nr", "id",
                 "article", "commande", "bestellung", "pedido", "rechnung", "facture", "factura", "dated", "lines"}


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(2 * int(d) - 9 * (d > "4") for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(re.findall("[0-9]", text))


def _mail_addresses(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    for name in NAME.finditer(text):
        host = DOMAIN.match(text, name.end() + 1)
        if host and max(name.start(), last) < name.end():
            yield max(name.start(), last), host.end()
            last = host.end()


def _spelt_addresses(text: str) -> Iterator[tuple[int, int]]:
    for sign in SPELT_AT.finditer(text):
        name = NAME_BEFORE.search(text[max(0, sign.start() - 64) : sign.start()])
        host = SPELT_DOMAIN.match(text, sign.end())
        if name and host:
            yield sign.start() - len(name[0]), host.end()


def _is_address(text: str) -> bool:
    parts = [part.lstrip("0") or "0" for part in text.split(".")]
    return all(len(part) < 4 and int(part) < 256 for part in parts)


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind (its place in ``KINDS``), start and end in code points of all data written by the book, by kind and start."""
    found = [(0, *span) for span in _mail_addresses(text)] if "@" in text else []
    if re.search("[0-9]", text):
        found += [(1, *m.span()) for m in IP.finditer(text) if _is_address(m[0])]
        found += [(2, *m.span()) for m in CARD.finditer(text) if 16 <= m.end() - m.start() < 38 and 16 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def loose_spans(text: str, strict: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans that may be personal data in another spelling; none touches another or a strict one."""
    found = [(start, -end, kind) for kind, start, end in strict]
    certain = set(found)
    found += [(start, -end, 0) for start, end in _spelt_addresses(text)]
    if re.search("[0-9]", text):
        found += [(m.start(), -m.end(), kind) for kind, pattern in ((1, SPELT_IP), (2, LONG_NUMBER), (3, SHORT_NUMBER)) for m in pattern.finditer(text)]
    found.sort()
    following = [len(text)] * (len(found) + 1)  # start of the next strict span
    for k in range(len(found) - 1, -1, -1):
        following[k] = found[k][0] if found[k] in certain else following[k + 1]
    kept, last = [], 0
    for (start, end, kind), limit in zip(found, following):
        sure = (start, end, kind) in certain
        if sure or (start >= last and -end <= limit):
            last = max(last, -end)
            if not sure:
                kept.append((kind, start, -end))
    return kept


def evidence(text: str, kind: int, start: int, end: int) -> tuple[str, str]:
    """Votes on a span, one sign (``+``, ``-`` or ``0``) for each labeler, and its features, comma-joined."""
    span, near = text[start:end], text[max(0, start - 60) : start].lower()
    digits, words = _digits(span), [word.strip(".,:;()\"'") for word in near.split()[-4:]]
    separators = "".join(sorted(set(re.sub("[A-Za-z0-9]", "", span))))[:3]
    groups = re.findall("[0-9]+", span)
    if kind == 0:
        ending = re.split(r"[^A-Za-z0-9]+", span)[-1].lower()
        form, check, known = len(ending) > 1 and ending.isalpha(), len(span) < 100, ending in ENDINGS
    elif kind == 1:
        form, check = len(groups) == 4 or span.count(":") == 7, ":" in span or all(int(x) < 256 for x in groups)
        known = span.startswith(("2001:", "fe80:", "10", "172", "192"))
    elif kind == 2:
        form, check, known = len(digits) == 16 or len(groups) > 1, _luhn(digits), digits.startswith(ISSUERS)
    else:
        form, check = 2 <= len(groups) <= 5 and not DATE.match(span), 8 <= len(digits) <= 15
        known = digits.lstrip("0").startswith(DIALLING) or digits.startswith("0")
    announced = any(word in ANNOUNCE[KINDS[kind]] for word in words)
    other = any(word in OTHER_NUMBERS for word in words)
    beside = text[max(0, start - 1) : start] + text[end : end + 1]
    free = not re.search(r"[\w=/#$%*+-]", beside)
    votes = "".join("+" if vote else "-" for vote in (form, check, known)) + ("+" if announced else "-" if other else "0") + ("0" if free else "-")
    features = [f"votes{k}{vote}" for k, vote in enumerate(votes)] + [f"digits{len(digits)}", f"groups{min(len(groups), 8)}", f"signs{separators}"]
    return votes, "\t".join(features)


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of each text as ``kind, start, end, votes, features``; strict ones have the vote ``!`` before the others."""
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_()), ("votes", pa.string()), ("features", pa.string())])
    for batch in batches:
        rows = []
        for value in batch.column(1):
            text = value.as_py() or ""
            strict = strict_spans(text)
            both = [(True, strict), (False, loose_spans(text, strict))]
            rows.append([dict(zip(("kind", "start", "end", "strict", "votes", "features"), (*one, sure, *evidence(text, *one)))) for sure, spans in both for one in spans])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))], ["id", "found"])


def _probabilities(votes: np.ndarray, strict: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Probability that spans with these ``votes`` (one column per labeler: -1, 0 or 1) are right, by expectation-maximisation."""
    right = np.where(strict, 1.0, np.clip(0.5 + votes.mean(axis=1) / 2, 0.05, 0.95))
    for _ in range(ROUNDS):
        odds = np.zeros(len(votes))
        for truth, sign in ((right, 1), (1 - right, -1)):
            weight = truth * count
            odds += sign * np.log(weight[~strict].sum() + 1)
            for labeler in votes.T:
                share = np.array([weight[labeler == vote].sum() + 1 for vote in (-1, 0, 1)])
                odds += sign * np.log(share / share.sum())[labeler + 1]
        right = np.where(strict, 1.0, 1 / (1 + np.exp(-np.clip(odds, -30, 30))))
    return right


class SpanClassifier:
    """Logistic regression on the features of a span, for each kind."""

    def __init__(self, weights: dict[tuple[int, str], float]):
        self.weights = weights

    def accepts(self, kind: int, features: str) -> bool:
        total = sum(self.weights.get((kind, name), 0.0) for name in ("", *features.split("\t")))
        return total >= np.log(THRESHOLD / (1 - THRESHOLD))


def fit(seen: list[tuple[int, bool, str, str, int]]) -> SpanClassifier:
    """Train on distinct ``kind, strict, votes, features`` with their counts."""
    weights: dict[tuple[int, str], float] = {}
    for kind in {row[0] for row in seen}:
        rows = [row for row in seen if row[0] == kind]
        strict, count = np.array([row[1] for row in rows]), np.array([row[4] for row in rows], float)
        votes = np.array([["-0+".index(vote) - 1 for vote in row[2]] for row in rows])
        right = _probabilities(votes, strict, count)
        names = sorted({name for row in rows for name in row[3].split("\t")})
        place = {name: k + 1 for k, name in enumerate(names)}
        x = np.zeros((len(rows), len(names) + 1))
        x[:, 0] = 1
        for k, row in enumerate(rows):
            x[k, [place[name] for name in row[3].split("\t")]] = 1
        held = np.zeros(x.shape[1])
        for _ in range(ROUNDS):
            p = 1 / (1 + np.exp(-np.clip(x @ held, -30, 30)))
            step = np.linalg.solve((x * (count * p * (1 - p))[:, None]).T @ x + np.eye(len(held)), x.T @ (count * (right - p)) - held)
            held += np.clip(step, -2, 2)
        weights |= {(kind, name): float(value) for name, value in zip(["", *names], held)}
    return SpanClassifier(weights)


def _decided(batches: Iterator[pa.RecordBatch], model: SpanClassifier) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())])
    for batch in batches:
        rows = [[{"kind": KINDS[one["kind"]], "start": one["start"], "end": one["end"], "strict": one["strict"]}
                 for one in sorted(found, key=lambda x: (x["kind"], x["start"])) if one["strict"] or model.accepts(one["kind"], one["features"])]
                for found in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))], ["id", "spans"])


def personal_data(documents: DataFrame, document_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, each with ``kind``, ``start``, ``end`` (code points) and ``strict``.

    Strict finds are always kept; others where the classifier is sure enough. Spans go by kind, then start. Null and empty
    texts have none. Repeated rows each count, other columns are ignored, texts of any length are read whole, and an
    empty table gives an empty result.
    """
    source = documents.select(F.col(document_id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    span = "kind: int, start: int, end: int, strict: boolean, votes: string, features: string"
    found = saved(source.mapInArrow(_found, f"id {kind}, found array<struct<{span}>>"))
    seen = (found.select(F.inline("found")).groupBy("kind", "strict", "votes", "features").agg(F.count("*").alias("n"))
            .orderBy("kind", "strict", "votes", "features"))
    model = fit([tuple(row) for row in seen.collect()])  # bounded by the values that votes and features can take
    return (found.mapInArrow(partial(_decided, model=model), f"id {kind}, spans array<struct<kind: string, start: int, end: int, strict: boolean>>")
            .withColumnRenamed("id", document_id))


def document_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every row of the ``documents`` table of ``folder``: counts and digest of strict finds, and all spans."""
    spans = personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    base = F.filter("spans", lambda span: span["strict"])

    def written(found):
        return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")

    counts = [F.expr(f"bigint(size(filter(spans, x -> x.strict AND x.kind = '{kind}')))").alias(f"n_{kind}") for kind in KINDS]
    return spans.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
