"""URL verdicts by host and path rules and a Bloom filter cascade of blocked hosts.

The cascade answers exactly for every host of the pages: its first filter
holds the blocked hosts, the second the other hosts that pass the first by
mistake, the third the blocked hosts that pass the second, and so on until no
mistake is left. The first filter that turns a host away decides. Pages carry
no join: each task tests its hosts against the filters' bits.

Null urls, and urls without ``://``, have an empty host and path, which no
rule fits; the empty host is tested like any other. Repeated rows get the same
verdict. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from cartlytics.llm.texts import mix

#: Verdict, host and path. A rule fits its host and all subdomains.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"),
         ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
#: A host is listed when one of these words stands in its name.
BLOCKED_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")
BITS_PER_KEY = 10
HASHES = 7
#: Up to so many listed keys the filters are broadcast (about 10 bits a key); beyond, hosts are joined.
CASCADE_KEYS = 100_000_000


def url_parts(pages: DataFrame) -> DataFrame:
    """Columns page_id, host (A-Z in lower case), path."""
    rest = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return pages.select(
        "page_id",
        F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")).alias("path"))


def _first_rule(rules: Sequence[tuple[str, str, str]], value) -> Column:
    """``value`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1] + r[2])):
        _, host, path = rule
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found = F.when(fits, F.lit(value(rule))).otherwise(found)
    return found


def _places(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The bits of each key at a level, HASHES in a row."""
    steps = np.arange(HASHES, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mix(mix(keys.view(np.uint64) + np.uint64(level + 1))[:, None] + steps) % np.uint64(bits)).astype(np.int64)


def _passes(keys: np.ndarray, filters: list[np.ndarray], first: int = 0) -> np.ndarray:
    """How many of the filters, from the first on, let each key through before one stops it."""
    passed = np.zeros(len(keys), np.int64)
    left = np.arange(len(keys))
    for level, bits in enumerate(filters, first):
        at = _places(keys[left], level, 64 * len(bits))
        hit = (bits[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).all(axis=1)
        left = left[hit]
        passed[left] += 1
    return passed


def _filter(keys: DataFrame, level: int, n: int) -> np.ndarray:
    """The words of a Bloom filter over n keys, combined on the executors."""
    words = math.ceil(max(n, 1) * BITS_PER_KEY / 64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.unique(_places(batch.column("key").to_numpy(), level, 64 * words))
            yield pa.record_batch([pa.array(at >> 6), pa.array(np.left_shift(1, at & 63))], names=["word", "bits"])

    rows = keys.mapInArrow(run, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(words, np.uint64)
    out[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return out


def _let_through(keys: DataFrame, bits: np.ndarray, level: int) -> DataFrame:
    shared = keys.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_passes(batch.column("key").to_numpy(), [shared.value], level) == 1))

    return keys.mapInArrow(run, "key long").checkpoint()


def build_cascade(listed: DataFrame, others: DataFrame) -> list[np.ndarray]:
    """Filters that tell the keys of two disjoint tables (one long column, key) apart.

    A key is listed when an odd number of filters let it through.
    """
    filters: list[np.ndarray] = []
    inside, outside = listed, others
    while n := inside.count():
        filters.append(_filter(inside, len(filters), n))
        inside, outside = _let_through(outside, filters[-1], len(filters) - 1), inside
    return filters


def listed_hosts(words: Sequence[str] = BLOCKED_WORDS) -> Column:
    """Whether a host's name holds one of the words between dots, hyphens or its ends."""
    return F.col("host").rlike(rf"(^|[.-])({'|'.join(words)})([.-]|$)")


def judge_urls(pages: DataFrame, blocked: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Columns page_id, host, path, rule, verdict, one row per page.

    The longest rule that fits decides; without one, hosts in ``blocked``
    (column host) are blocked and all others allowed.
    """
    parts = url_parts(pages)
    ruled = (parts.withColumn("rule", _first_rule(rules, lambda r: r[1] + r[2]))
             .withColumn("ruled", _first_rule(rules, lambda r: r[0])))
    hosts = (parts.select("host").distinct().join(blocked.select("host").distinct().withColumn("listed", F.lit(True)), "host", "left")
             .select("host", F.xxhash64("host").alias("key"), F.coalesce("listed", F.lit(False)).alias("listed")).checkpoint())
    verdict = F.coalesce("ruled", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict")
    if hosts.where("listed").count() > CASCADE_KEYS:
        return ruled.join(hosts, "host").select("page_id", "host", "path", "rule", verdict)
    filters = build_cascade(hosts.where("listed").select("key"), hosts.where("not listed").select("key"))
    shared = pages.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odd = _passes(batch.column("key").to_numpy(), shared.value) % 2 == 1
            yield pa.record_batch([*batch.columns[:-1], pa.array(odd)], names=[*batch.schema.names[:-1], "listed"])

    page_id = pages.schema["page_id"].dataType.simpleString()
    return (ruled.withColumn("key", F.xxhash64("host"))
            .mapInArrow(run, f"page_id {page_id}, host string, path string, rule string, ruled string, listed boolean")
            .select("page_id", "host", "path", "rule", verdict))
