"""Allowing and blocking web addresses by rules and, where none fits, by a
logistic regression on hashed character n-grams of host and path."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

BUCKETS = 1 << 14
# An address is blocked when the odds against it are at least five to one.
BLOCK_FROM = math.log(5)

# Invented addresses with the verdicts of a reviewer.
LABELLED_URLS = {
    "allow": (
        "blog.garden-notes.example.org/en/tomatoes", "library.example.net/catalogue/history",
        "news.riverside.example.net/2021/election", "docs.example.org/guide/install.html",
        "www.city-museum.example.org/en/exhibitions", "m.weather.example.net/de/berlin",
        "recipes.example.org/fr/soupe", "forum.bicycles.example.net/en/thread/812",
        "www.university.example.org/es/research", "astronomy.example.net/en/planets/page2",
        "blog.translators.example.net/en/45", "thering.example.org/de/120.html",
        "www.woodwork.example.org/en/333", "m.therond.example.net/fr/90", "maps.example.org/en/rivers",
    ),
    "block": (
        "cheap-pills.example.org/en/buy", "www.casino-bonus.example.net/en/play", "free-money.example.org/win",
        "spam-farm.example.net/en/1", "adult-chat.example.org/en/live", "www.cheap-watches.example.net/sale",
        "click-bait.example.org/en/shocking", "loan-now.example.net/en/apply", "spam-links.example.org/fr/2",
        "pills-online.example.net/de/order", "www.lottery-winner.example.org/claim", "malware-download.example.net/exe",
        "free-casino.example.org/es/slots", "link-farm.example.net/en/77", "cheap-replica.example.org/en/shop",
    ),
}


class Rule(NamedTuple):
    """``verdict`` for a host with its subdomains and all paths that begin with ``path``."""

    host: str
    path: str
    verdict: str


def _grams(host: str, path: str) -> np.ndarray:
    found = {0}  # stands for the bias
    for mark, text in (("h", f"^{host}$"), ("p", f"^{path}$")):
        for size in (3, 4, 5):
            for k in range(len(text) - size + 1):
                found.add(zlib.crc32(f"{mark}{text[k : k + size]}".encode()) % (BUCKETS - 1) + 1)
    return np.fromiter(found, dtype=np.int64)


def train_url_model(labelled: dict[str, Sequence[str]] = LABELLED_URLS, rounds: int = 200) -> np.ndarray:
    """Weights per bucket; their sum for an address is the log of the odds that it is one to block."""
    rows = []
    for verdict, urls in labelled.items():
        for url in urls:
            host, _, path = url.partition("/")
            rows.append((_grams(host, "/" + path), float(verdict == "block")))
    weights = np.zeros(BUCKETS)
    for _ in range(rounds):
        for grams, target in rows:
            chance = 1 / (1 + np.exp(-weights[grams].sum()))
            weights[grams] += 0.5 / len(grams) * (target - chance)
        weights *= 0.999
    return weights


def judge_urls(pages: DataFrame, rules: Sequence[Rule], weights: np.ndarray) -> DataFrame:
    """Adds ``host, path, rule, verdict`` to pages with a ``url``.

    The host is what follows the first ``://``, in lower case, and the path what
    follows it up to a question mark or number sign; without ``://``, or for a
    null url, both are empty.  The longest fitting rule decides, ``block``
    before ``allow`` among equally long ones, and is named; else the model does.
    """
    by_host: dict[str, list[Rule]] = defaultdict(list)
    for rule in sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block")):
        by_host[rule.host].append(rule)

    def fitting(host: str, path: str) -> Rule | None:
        labels = host.split(".")
        ends = (".".join(labels[k:]) for k in range(len(labels)))
        fits = [next((r for r in by_host[end] if path.startswith(r.path)), None) for end in ends if end in by_host]
        return min((r for r in fits if r), key=lambda r: (-len(r.host + r.path), r.verdict != "block"), default=None)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, verdicts = [], []
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()):
                rule = fitting(host, path)
                names.append(rule and rule.host + rule.path)
                blocked = rule is None and weights[_grams(host, path)].sum() >= BLOCK_FROM
                verdicts.append(rule.verdict if rule else "block" if blocked else "allow")
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(verdicts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "rule", "verdict"])

    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    url = F.coalesce("url", F.lit(""))
    split = pages.drop("host", "path", "rule", "verdict").withColumns({
        "host": F.translate(F.regexp_extract(url, "://([^/?#]*+)", 1), capitals, capitals.lower()),
        "path": F.regexp_extract(url, "://[^/?#]*+([^?#]*+)", 1),
    })
    added = [StructField(name, StringType()) for name in ("rule", "verdict")]
    return split.mapInArrow(judge, StructType([*split.schema, *added]))
