"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

A fingerprint is the bitwise majority of the hashes of a text's word shingles.
Two fingerprints that differ in at most ``radius`` of 64 bits agree on all but
``radius`` of ``radius + 2`` blocks of bits, so two blocks at least are equal:
fingerprints meet once for each pair of blocks. Those that meet are compared
64 at a time: bit planes hold one bit of 64 fingerprints in one machine word,
carry-save counters add up 64 distances at once, and a block of 64 is given up
as soon as every counter is past the radius.

Equal fingerprints are merged before they meet, and a group that met gives a
spanning set of links instead of all its pairs, so large groups of copies stay
linear.

Null texts count as empty and have fingerprint zero; so do texts without
words. Repeated rows share a fingerprint. Null ids are ids like any other but
never the smallest. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cartlytics.llm.components import connected_components

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Comparisons (one fingerprint with one block of 64) held in memory at once.
_COMPARISONS = 1 << 18


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as an unsigned 64-bit number."""
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(joined))
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    shingles = [joined[a:b] for a, b in zip(starts[:n].tolist(), ends[size - 1:].tolist())]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    # How often each byte value stands at each of the eight places gives the count of every bit.
    places = hashes.view(np.uint8).reshape(n, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _byte_bits()
    majority = counts.ravel() * 2 > n
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def _byte_bits() -> np.ndarray:
    return np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, *keys: Column) -> DataFrame:
    """Columns doc_id, those given, and fingerprint (the 64 bits as a long), one row per document."""
    rows = docs.select(F.col("doc_id").cast("long"), *keys, F.col("text").cast("string"))
    kept = rows.columns[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column("text")),
                                np.uint64, batch.num_rows)
            yield pa.record_batch([*batch.columns[:-1], pa.array(found.view(np.int64))], names=[*kept, "fingerprint"])

    return rows.mapInArrow(run, StructType([*rows.schema.fields[:-1], StructField("fingerprint", LongType())]))


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Columns a, b: links that connect all distinct fingerprints within the radius.

    ``prints`` has a distinct long column fingerprint.
    """
    width = -(-64 // (radius + 2))
    blocks = [(start, min(width, 64 - start)) for start in range(0, 64, width)]
    bits = [F.shiftrightunsigned("fingerprint", start).bitwiseAND(F.lit((1 << size) - 1))
            for start, size in blocks]
    keys = F.array(*(F.struct(F.lit(i).alias("pair"), F.shiftleft(bits[a], width).bitwiseOR(bits[b]).alias("bits"))
                     for i, (a, b) in enumerate(combinations(range(len(blocks)), 2))))
    met = (prints.select("fingerprint", F.explode(keys).alias("key"))
           .select("key.pair", "key.bits", "fingerprint")
           .repartition("pair", "bits").sortWithinPartitions("pair", "bits"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, members in _whole_groups(batches):
            a, b = _linked(group, members, radius)
            if len(a):
                yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    return met.mapInArrow(run, "a long, b long")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group numbers and fingerprints, cut between groups and never inside one."""
    rest = None
    for batch in batches:
        rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])
        rows = rows if rest is None else np.concatenate([rest, rows], axis=1)
        changes = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
        cut = int(changes[-1]) if len(changes) else 0
        if cut:
            yield _numbered(rows[:, :cut])
        rest = rows[:, cut:]
    if rest is not None and rest.shape[1]:
        yield _numbered(rest)


def _numbered(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    new = np.ones(rows.shape[1], bool)
    new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
    return np.cumsum(new) - 1, rows[2]


def _linked(group: np.ndarray, members: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Member and its representative for all members within the radius of others in their group."""
    sizes = np.bincount(group)
    shared = sizes[group] > 1
    group, members = group[shared], members[shared]
    if not len(group):
        return members, members
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    sizes = np.diff(np.append(starts, len(group)))
    # Blocks of up to 64 members of one group, and their bit planes.
    per_group = -(-sizes // 64)
    block_start = np.repeat(starts, per_group) + 64 * _counting(per_group)
    block_size = np.minimum(64, np.repeat(starts + sizes, per_group) - block_start)
    first_block = np.cumsum(per_group) - per_group
    root = np.arange(len(members))
    # Every member meets every block of its group, a bounded number at a time.
    row = np.repeat(np.arange(len(starts)), sizes)
    work = np.cumsum(per_group[row])
    start = 0
    while start < len(members):
        done = work[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(work, done + _COMPARISONS, "right")))
        query = np.repeat(np.arange(start, end), per_group[row[start:end]])
        block = first_block[row[query]] + _counting(per_group[row[start:end]])
        used, block = np.unique(block, return_inverse=True)
        planes = _bit_planes(members, block_start[used], block_size[used])
        near, lanes = _within(members[query], planes, block, radius)
        lanes &= _lane_mask(block_size[used][block[near]])
        hit, lane = np.nonzero(np.unpackbits(lanes[:, None].view(np.uint8), axis=1, bitorder="little"))
        _merge(root, query[near][hit], block_start[used][block[near]][hit] + lane)
        start = end
    moved = root != np.arange(len(members))
    return members[moved], members[root[moved]]


def _counting(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... for each length in turn."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _lane_mask(sizes: np.ndarray) -> np.ndarray:
    return np.uint64(0xFFFFFFFFFFFFFFFF) >> (64 - sizes).astype(np.uint64)


def _bit_planes(members: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """planes[k, i]: bit k of the up to 64 fingerprints of block i, one in each lane."""
    lanes = np.arange(64)
    at = np.minimum(starts[:, None] + np.minimum(lanes, sizes[:, None] - 1), len(members) - 1)
    block = members[at].view(np.uint64)
    planes = np.empty((64, len(starts)), np.uint64)
    for k in range(64):
        bit = (block >> np.uint64(k)).astype(np.uint8) & 1
        planes[k] = np.packbits(bit, axis=1, bitorder="little").view(np.uint64)[:, 0]
    return planes


def _within(queries: np.ndarray, planes: np.ndarray, block: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Comparisons with a lane within the radius, and those lanes."""
    alive = np.arange(len(queries))
    queries = queries.view(np.uint64)
    digits = [np.zeros(len(queries), np.uint64) for _ in range(int(radius + 1).bit_length())]
    past = np.zeros(len(queries), np.uint64)
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    for k in range(64):
        carry = planes[k][block] ^ (np.uint64(0) - ((queries >> np.uint64(k)) & np.uint64(1)))
        for i, digit in enumerate(digits):
            digits[i], carry = digit ^ carry, digit & carry
        over = full
        for i, digit in enumerate(digits):
            over = over & (digit if (radius + 1) >> i & 1 else ~digit)
        past = past | over | carry
        if k % 8 == 7:
            open_ = past != full
            alive, queries, block, past = alive[open_], queries[open_], block[open_], past[open_]
            digits = [digit[open_] for digit in digits]
    return alive, ~past


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a[i] and b[i] for every i; root[x] stays the smallest member of x's set."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != root[root]).any():
            root[:] = root[root]


def _with_roots(distinct: DataFrame, radius: int) -> DataFrame:
    """``distinct`` (one row per fingerprint) with root, the fingerprint that names its group."""
    roots = connected_components(near_links(distinct.select("fingerprint"), radius))
    return (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .withColumn("root", F.coalesce("root", "fingerprint")))


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Columns doc_id, fingerprint (16 hex digits), component_id (smallest doc_id linked to it)."""
    rows = fingerprints(docs, shingle_words).checkpoint()
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    member = _with_roots(distinct, radius)
    smallest = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = member.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(component, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One document of each group, columns unchanged: that with the smallest id, null ids last.

    Among different texts with that id a digest decides, so the choice does not
    depend on the order of rows.
    """
    # Stands for the id and the text; longer than any other column's name.
    key = "_".join(["row", *docs.columns])
    digest = F.sha2(F.concat(F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit("")), F.lit(" "),
                             F.coalesce(F.col("text").cast("string"), F.lit(""))), 256)
    rows = fingerprints(docs, shingle_words, digest.alias("key")).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key")).alias("first")
    kept = (_with_roots(rows.groupBy("fingerprint").agg(first), radius)
            .groupBy("root").agg(F.min("first").alias("first")).select(F.col("first.key").alias(key)))
    # Rows that share both id and text are all found by the join.
    return docs.withColumn(key, digest).join(kept, key, "left_semi").dropDuplicates([key]).select(docs.columns)
