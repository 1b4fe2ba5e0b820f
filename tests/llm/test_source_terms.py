"""Divergence of sources against plain counting with whole numbers."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cartlytics.llm import jobs, source_terms

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_divergence(rows: list[tuple], least: int, listed: int) -> set[tuple]:
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = [t.translate(LOWER) for t in TERM.findall(text or "")]
        documents[lang or ""].update(set(found))
        counts[lang or "", source or ""].update(found)
    result = set()
    for lang in documents:
        kept = sorted(t for t, n in documents[lang].items() if n >= least)
        sources = [s for group_lang, s in counts if group_lang == lang]

        def shares(count):
            total = sum(count[t] for t in kept)
            return [1 + 10 ** 9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept]

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(map(apart, own[s], own[o])), o.encode(), o) for o in sources if o != s]
            typical = [(-apart(p, q), t.encode(), t) for t, p, q in zip(kept, own[s], whole) if counts[lang, s][t] and p > q]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(typical)[:listed])):
                result |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return result


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    # Made-up words: shared beginnings, capitals, other scripts, digits and marks between letters.
    words = [w + tail for w in ("Ab", "abc", "abcdefg", "été", "日本語", "no-1x") for tail in ("", "s", "ing", "INGS", "é", "語")]
    rows = [(" ".join(words[k] for k in rng.zipf(1.3, rng.integers(0, 30)) % len(words)), ["en", "fr", None][i % 3], f"s{i % 7 % 5}") for i in range(240)]
    return [*rows, (None, "en", None), ("", "empty", "x"), (None, "empty", "y"), ("one", "lone", "x")]


def test_divergence_matches_plain_counting(spark, rows):
    jobs.use_checkpoints(spark)
    table = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, value int").repartition(3)
    found = source_terms.source_divergence(table, 5, 4).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_divergence(rows, 5, 4)


def test_no_documents(spark):
    jobs.use_checkpoints(spark)
    assert source_terms.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_filter_keeps_every_frequent_prefix(spark, rows):
    jobs.use_checkpoints(spark)
    table = spark.createDataFrame([(t or "", l or "", s or "") for t, l, s in rows], "text string, lang string, source string")
    kept = source_terms._kept_prefixes(table, 3, 5, None)
    documents = defaultdict(Counter)
    for text, lang, _ in rows:
        documents[lang or ""].update({t[:3] for t in source_terms.terms((text or "").encode())})
    for lang, counts in documents.items():
        frequent = [p for p, n in counts.items() if n >= 5]
        assert kept(lang, frequent) == frequent
        assert len(kept(lang, list(counts))) <= len(frequent) + 1
