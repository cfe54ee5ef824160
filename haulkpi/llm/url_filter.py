"""Judge web addresses by written rules, and by rules mined from what those decide.

A written rule names a host and the start of a path, and holds for all
subdomains; the longest one that fits decides. Where none fits, association
rules do: frequent combinations of host and path parts that nearly always were
blocked among the addresses already judged. A mined rule must name a site, which
is the part of the host before its public ending, and a part of the path. So it
carries a verdict over to the same section of a site's mirrors, and never
condemns a language, a top-level domain or all of a site. Besides these it may
name one more part of the host, or the next part of the path: with longer rules,
their number would double with every part of a deep path.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUPPORT = 0.001
CONFIDENCE = 0.9
BLOCKED = "blocked"
# The part before the top-level domain, or before an ending such as co.uk; none in a numeric address.
SITE = r"([^.@:]+)\.(?:(?:ac|co|com|edu|go|gov|ne|net|or|org)\.(?=[a-z]{2}\.?(?::|$)))?[^.:]*[^.:0-9][^.:]*\.?(?::[0-9]*)?$"

# Host and start of path, without the scheme; the longest that fits decides.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def _with_parts(pages: DataFrame, url: str) -> DataFrame:
    """Add ``host`` (ASCII letters in lower case) and ``path``; both empty without a scheme separator."""
    address = F.coalesce(F.col(url).cast("string"), F.lit(""))
    found = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(address, found, 1), string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": host, "path": F.regexp_extract(address, found, 2)})


def _written(rules: Sequence[tuple[str, str]]):
    """The longest rule that fits ``host`` and ``path``, as a structure of length, rule and verdict; or null."""
    fits = []
    for rule, verdict in rules:
        host, slash, path = rule.partition("/")
        fit = F.concat(F.lit("."), "host").endswith("." + host) & F.col("path").startswith(slash + path)
        fits.append(F.when(fit, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


def _site():
    """The part of ``host`` that names a site; null if there is none."""
    return F.nullif(F.regexp_extract("host", SITE, 1), F.lit(""))


def _sections():
    """What a rule may say of an address besides its site: ``/part``, ``/part/next part`` or ``host part/part``.

    Parts that are numbers are left out.
    """
    host, path = (F.filter(F.split(column, split), lambda x: x.rlike("[^0-9]")) for column, split in (("host", r"\."), ("path", r"[/.]")))
    slash = F.lit("/")
    alone = F.transform(path, lambda part: F.concat(slash, part))
    pairs = F.transform(path, lambda part, k: F.concat(slash, part, slash, F.get(path, k + 1)))
    hosted = F.flatten(F.transform(host, lambda name: F.transform(path, lambda part: F.concat(name, slash, part))))
    return F.array_distinct(F.array_compact(F.concat(alone, pairs, hosted)))


def mined_rules(judged: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Each ``site`` and ``section`` whose addresses were ``blocked``, with ``confidence``.

    ``judged`` has the ``site``, the ``sections`` and the verdict of each address. At least the share ``support`` of all
    of them must be blocked by a rule, and of those that it fits at least the share ``confidence``.
    """
    rows, pairs = judged.agg(F.count("*"), F.sum(F.when(F.col("site").isNotNull(), F.size("sections")))).first()
    site = F.concat(F.lit("site:"), "site")
    items = (judged.where("site IS NOT NULL").select("blocked", site.alias("site"), F.explode("sections").alias("section"))
             .select(F.when(F.col("blocked"), F.array("site", "section", F.lit(BLOCKED))).otherwise(F.array("site", "section")).alias("items")))
    # An address gives one row of items for each section; the least count stays that of addresses.
    least = (max(1, math.ceil(support * rows)) - 0.5) / max(1, pairs or 0)
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, least), minConfidence=confidence).fit(items)
    section = F.filter("antecedent", lambda item: item.contains("/"))
    named = F.filter("antecedent", lambda item: ~item.contains("/"))
    return (model.associationRules.where((F.col("consequent")[0] == BLOCKED) & (F.size(section) > 0) & (F.size(named) > 0))
            .select(F.substring(named[0], len("site:") + 1, 2**31 - 1).alias("site"), section[0].alias("section"), "confidence"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, page_id: str = "page_id", url: str = "url",
               support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule`` (written rule that decided, or null) and ``verdict``.

    Addresses that are null or have no ``://`` have an empty host and path and are allowed. Without any judged
    address no rule is mined and the rest is allowed. Repeated rows are judged one by one, other columns ignored.
    """
    parted = _with_parts(pages.select(F.col(page_id).alias("id"), F.col(url).alias("url")), "url").drop("url")
    ruled = parted.withColumns({"decided": _written(rules), "site": _site(), "sections": _sections()})
    judged = ruled.where("decided IS NOT NULL").select("site", "sections", (F.col("decided.verdict") == "block").alias("blocked"))
    mined = mined_rules(judged, support, confidence)
    # One row for each site with rules. Their number is bounded by the support, not by the addresses.
    known = mined.groupBy("site").agg(F.collect_list("section").alias("blocked"))
    verdict = F.coalesce("decided.verdict", F.when(F.arrays_overlap("sections", "blocked"), "block"), F.lit("allow"))
    return (ruled.join(F.broadcast(known), "site", "left")
            .select(F.col("id").alias(page_id), "host", "path", F.col("decided.rule").alias("rule"), verdict.alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on every address of the ``pages`` table of ``folder``."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
