"""How far the sources of a corpus differ in their terms, language by language.

A term is a run of letters, where every character outside ASCII counts as one;
A-Z are lower-cased. Terms count when enough documents of their language hold
them. They are found by iceberg prefix refinement: a term in enough documents
has only prefixes in enough documents, so a first pass over the corpus counts,
in distinct documents, the first bytes of terms, the next pass longer prefixes
of those that are left, and the last one whole terms. Rare terms, which are
most, never leave the task that saw them.

Kept prefixes travel as bits of a filter of bounded size. A prefix that the
filter lets through by mistake costs time only: the last pass counts whole
terms exactly.

Null texts, languages and sources count as empty. A document's repeated rows
are documents of their own. Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cartlytics.llm.storage import written
from cartlytics.llm.texts import text_slices

#: Documents of its language that must hold a term.
LEAST_DOCUMENTS = 10
#: Bytes of the prefixes counted before whole terms are.
PREFIX_BYTES = (3, 6)
#: Terms of a source's profile that are listed.
LISTED_TERMS = 10
#: A share of all terms is counted in parts of this number.
SCALE = 1_000_000_000
_FILTER_BITS = (1 << 16, 1 << 28)
#: Counts that a task holds before it passes them on.
_COUNTS = 1 << 19
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return (text or b"").translate(_LETTERS).split()


def _keys(lang: str, found: list[bytes], length: int) -> np.ndarray:
    """One 64-bit key for each term's prefix in its language."""
    import xxhash

    seed = xxhash.xxh64_intdigest(lang.encode())
    return np.fromiter((xxhash.xxh64_intdigest(term[:length], seed) for term in found), np.uint64, len(found))


class PrefixFilter:
    """The kept prefixes of one length, as bits at their keys."""

    def __init__(self, length: int, bits: np.ndarray) -> None:
        self.length, self.bits = length, bits

    def __call__(self, lang: str, found: list[bytes]) -> list[bytes]:
        at = _keys(lang, found, self.length) % np.uint64(64 * len(self.bits))
        kept = self.bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)
        return [term for term, k in zip(found, kept.tolist()) if k]


def _count(docs: DataFrame, by_source: bool, add: Callable, emit: Callable, schema: str) -> DataFrame:
    """Counters for each language (and source), filled by ``add`` and passed on by ``emit`` when they grow large."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[tuple[str, ...], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        for batch in text_slices(batches, slice_bytes=1 << 20):
            names = zip(*(batch.column(c).to_pylist() for c in (("lang", "source") if by_source else ("lang",))))
            for name, text in zip(names, batch.column("text").cast(pa.large_binary()).to_pylist()):
                add(counters[name], terms(text))
            if sum(len(c) for c, _ in counters.values()) > _COUNTS:
                for name, counts in counters.items():
                    yield emit(name, *counts)
                counters.clear()
        for name, counts in counters.items():
            yield emit(name, *counts)

    return docs.mapInArrow(run, schema)


def _kept_prefixes(docs: DataFrame, length: int, least: int, before: PrefixFilter | None) -> PrefixFilter:
    """The prefixes of ``length`` bytes in at least so many documents of a language."""
    shared = docs.sparkSession.sparkContext.broadcast(before)

    def add(counters: tuple[Counter, Counter], found: list[bytes]) -> None:
        counters[0].update({term[:length] for term in found})

    def emit(name: tuple[str, ...], documents: Counter, _: Counter) -> pa.RecordBatch:
        found = list(documents)
        if shared.value:
            found = shared.value(name[0], found)
        return pa.record_batch([pa.array(_keys(name[0], found, length).view(np.int64)),
                                pa.array([documents[p] for p in found], pa.int64())], names=["key", "documents"])

    kept = written(_count(docs, False, add, emit, "key long, documents long").groupBy("key")
                   .agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least).select("key"), "kept-prefixes")
    fewest, most = _FILTER_BITS
    size = min(most, max(fewest, 1 << (16 * kept.count()).bit_length()))
    place = F.col("key").bitwiseAND(F.lit(size - 1))
    rows = (kept.groupBy(F.shiftright(place, 6).alias("word"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(key & {63} as int))")).alias("bits")).toArrow())
    bits = np.zeros(size >> 6, np.uint64)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return PrefixFilter(length, bits)


def kept_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS, lengths: tuple[int, ...] = PREFIX_BYTES) -> DataFrame:
    """Columns lang, source, term, n, lang_n: how often each kept term occurs in the sources that have it, and in the language."""
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = None
    for length in lengths:
        kept = _kept_prefixes(docs, length, least, kept)
    shared = docs.sparkSession.sparkContext.broadcast(kept)

    def add(counters: tuple[Counter, Counter], found: list[bytes]) -> None:
        counters[0].update(found)
        counters[1].update(set(found))

    def emit(name: tuple[str, ...], occurrences: Counter, documents: Counter) -> pa.RecordBatch:
        found = list(occurrences)
        if shared.value:
            found = shared.value(name[0], found)
        return pa.record_batch([pa.array([name[0]] * len(found), pa.string()), pa.array([name[1]] * len(found), pa.string()),
                                pa.array([term.decode("utf-8", "replace") for term in found], pa.string()),
                                pa.array([occurrences[t] for t in found], pa.int64()), pa.array([documents[t] for t in found], pa.int64())],
                               names=["lang", "source", "term", "n", "documents"])

    counts = written(_count(docs, True, add, emit, "lang string, source string, term string, n long, documents long")
                     .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "term-counts")
    frequent = (counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
                .where(F.col("documents") >= least).drop("documents"))
    return counts.drop("documents").join(frequent, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n")


def _share(n: str, total: str) -> Column:
    """A term's smoothed share of all kept terms, exact for counts of any size."""
    return F.expr(f"1 + (cast({n} + 2 as decimal(38, 0)) * {SCALE}) div nullif({total} + 2 * n_terms, 0)")


def _apart(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _shared_terms(rows: DataFrame) -> DataFrame:
    """Columns a, b, value: for terms that two sources share, what counting them as missing from one gets wrong.

    ``rows`` has one list for each term, of its sources with their share of the
    term and of a term they lack. Lists are compared with themselves, moved on
    by one place after the other, and summed up for each pair of sources.
    """
    def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("having")
            sizes = np.diff(lists.offsets.to_numpy())
            source, share, zero = (lists.flatten().field(i).to_numpy() for i in range(3))
            left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(source))
            for step in range(1, int(sizes.max(initial=0))):
                i = np.flatnonzero(left > step)
                j = i + step
                value = apart(share[i], share[j]) - apart(share[i], zero[j]) - apart(share[j], zero[i]) + apart(zero[i], zero[j])
                order = np.lexsort((source[j], source[i]))
                a, b = source[i][order], source[j][order]
                new = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
                yield pa.record_batch([a[new], b[new], np.add.reduceat(value[order], new)], names=["a", "b", "value"])

    return rows.mapInArrow(run, "a long, b long, value long")


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, listed: int = LISTED_TERMS) -> DataFrame:
    """Columns lang, source, part, item, value, rank for every source of every language.

    Part ``pair`` lists the other sources of the language by how far their term
    shares lie apart: the sum over all kept terms of (p - q)^2 / (p + q), each
    rounded down. Part ``term`` lists the terms most typical of the source
    against the whole language, by the same measure. Ranks start at one, with
    the largest value first and equal ones in order of the item.
    """
    counts = written(kept_terms(docs, least), "kept-terms")
    of_lang = (counts.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n"))
               .groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total")))
    of_source = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("present"))
    found = (docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
             .join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left")
             .na.fill(0, ["total", "present", "n_terms", "lang_total"]))
    groups = written(found.withColumns({"id": F.monotonically_increasing_id(), "zero": F.coalesce(_share("0", "total"), F.lit(1))}), "term-sources")
    shares = written(counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "id", "zero", _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q")), "term-shares")

    typical = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _apart("p", "q").alias("value"))
    one, other = (groups.select("lang", F.col("id").alias(x), F.col("zero").alias(f"zero_{x}"), F.col("present").alias(f"present_{x}"), *more)
                  for x, more in (("a", ["n_terms"]), ("b", [])))
    # First as if no term were shared: terms of one source, those of the other, and those of neither.
    neither = one.join(other, "lang").where("a <> b").select(
        "a", "b", (_apart("zero_a", "zero_b") * F.expr("n_terms - present_a - present_b")).alias("value"))
    alone = (shares.groupBy("lang", F.col("id").alias("a"), "p").agg(F.count("*").alias("n")).join(other, "lang").where("a <> b")
             .groupBy("a", "b").agg(F.sum(_apart("p", "zero_b") * F.col("n")).alias("value")))
    both = _shared_terms(shares.groupBy("lang", "term").agg(F.collect_list(F.struct("id", "p", "zero")).alias("having")).select("having"))
    swapped = [rows.select(F.col("b").alias("a"), F.col("a").alias("b"), "value") for rows in (alone, both)]
    sums = neither
    for rows in (alone, both, *swapped):
        sums = sums.unionByName(rows)
    names = groups.select("id", "lang", "source")
    pairs = (sums.groupBy("a", "b").agg(F.sum("value").alias("value"))
             .join(names.withColumnRenamed("id", "a"), "a")
             .join(names.select(F.col("id").alias("b"), F.col("source").alias("item")), "b")
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    return pairs.withColumn("rank", rank).unionByName(typical.withColumn("rank", rank).where(F.col("rank") <= listed))
