"""Exact duplicates by lookups in minimal perfect hash tables of known digests.

The history of distinct text digests is cut into shards by digest prefix. Each
shard is one row: a minimal perfect hash (bitmaps of keys that fall alone, a
level at a time, with ranks as slot numbers) and its slots, which hold the
whole digest, the id of the text that stays, and how many copies there are. A
document looks its digest up in its shard and compares all its bytes with the
slot's. Documents that the history does not know are grouped by digest among
themselves.

A shard whose copies would swamp a task is handed to several, each with a part
of the documents.

Null texts count as empty. Of equal texts the largest id stays; null ids stay
only where a text has no other. Rows repeated under the id that stays are all
marked as kept. Other columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cartlytics.llm.texts import mix

#: Digests in a shard, on average.
SHARD_DIGESTS = 1 << 14
#: Documents that look up one copy of a shard, on average.
TASK_ROWS = 1 << 18
_LEVEL_ROOM = 1.6
_SHARD_SCHEMA = "shard int, parts int, levels binary, bits binary, digests binary, keep_ids binary, copies binary"


def text_digests(docs: DataFrame) -> DataFrame:
    """Columns doc_id and digest (SHA-256 of the text in UTF-8)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.unhex(F.sha2(text, 256)).alias("digest"))


def group_digests(digests: DataFrame) -> DataFrame:
    """Columns digest, keep_id, copies: one row per distinct digest."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"))


def _shard(shards: int):
    return F.pmod(F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("long"), F.lit(shards)).cast("int")


def _keys(digests: np.ndarray, level: int) -> np.ndarray:
    words = digests.view(np.uint64)
    return mix(words[:, 1] ^ mix(words[:, 2] + np.uint64(level)))


def perfect_hash(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sizes and bits of the levels for distinct digests (an array of n by 32 bytes)."""
    sizes, bits = [], []
    left = digests
    while len(left):
        size = math.ceil(_LEVEL_ROOM * len(left) / 64) * 64
        at = (_keys(left, len(sizes)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        left = left[~alone[at]]
    return np.array(sizes, np.int64), np.packbits(np.concatenate(bits), bitorder="little")


def slots_of(digests: np.ndarray, sizes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The slot of each digest; for one that is not a member, any slot or -1."""
    bits = np.unpackbits(bits, bitorder="little")
    ranks = np.cumsum(bits, dtype=np.int64) - 1
    slots = np.full(len(digests), -1)
    left = np.arange(len(digests))
    start = 0
    for level, size in enumerate(sizes.tolist()):
        at = start + (_keys(digests[left], level) % np.uint64(size)).astype(np.int64)
        hit = bits[at] == 1
        slots[left[hit]] = ranks[at[hit]]
        left, start = left[~hit], start + size
    return slots


def _digest_array(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32)


def build_history(groups: DataFrame) -> DataFrame:
    """One row per shard of the distinct digests in ``groups`` (digest, keep_id, copies)."""
    groups = groups.checkpoint()
    shards = max(1, math.ceil(groups.count() / SHARD_DIGESTS))

    def build(rows: pa.Table) -> pa.Table:
        digests = _digest_array(rows["digest"])
        sizes, bits = perfect_hash(digests)
        order = np.argsort(slots_of(digests, sizes, bits))
        copies = rows["copies"].to_numpy()[order]
        # A text all of whose ids are null keeps none: the smallest number stands for it.
        keep = rows["keep_id"].fill_null(np.iinfo(np.int64).min).to_numpy()[order]
        parts = max(1, math.ceil(int(copies.sum()) / TASK_ROWS))
        return pa.table([rows["shard"].slice(0, 1), pa.array([parts], pa.int32()),
                         *([x.tobytes()] for x in (sizes, bits, digests[order], keep, copies))],
                        names=["shard", "parts", "levels", "bits", "digests", "keep_ids", "copies"])

    return (groups.withColumn("shard", _shard(shards)).groupBy("shard").applyInArrow(build, _SHARD_SCHEMA)
            .withColumn("shards", F.lit(shards)).checkpoint())


def look_up(digests: DataFrame, history: DataFrame) -> DataFrame:
    """Adds keep_id and copies to doc_id and digest; copies is null where the history lacks the digest."""
    first = history.select("shards").first()
    if first is None:
        return digests.withColumns({"keep_id": F.lit(None).cast("long"), "copies": F.lit(None).cast("long")})
    split = history.where("parts > 1").select("shard", "parts")
    rows = (digests.withColumn("shard", _shard(first.shards)).join(split, "shard", "left")
            .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1))).cast("int"))
            .select("shard", "part", "doc_id", "digest"))
    copies = history.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def find(docs: pa.Table, shard: pa.Table) -> pa.Table:
        n = docs.num_rows
        if not n or not shard.num_rows:
            keep, copies = pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())
        else:
            sizes, bits, slots, keep_ids, counts = (
                np.frombuffer(shard[name][0].as_py(), kind) for name, kind in
                (("levels", np.int64), ("bits", np.uint8), ("digests", np.uint8), ("keep_ids", np.int64), ("copies", np.int64)))
            wanted = _digest_array(docs["digest"])
            slot = slots_of(wanted, sizes, bits)
            known = (slot >= 0) & (slots.reshape(-1, 32)[slot] == wanted).all(axis=1)
            keep = pa.array(keep_ids[slot], mask=~known | (keep_ids[slot] == np.iinfo(np.int64).min))
            copies = pa.array(counts[slot], mask=~known)
        return pa.table([docs["doc_id"], docs["digest"], keep, copies], names=["doc_id", "digest", "keep_id", "copies"])

    return (rows.groupBy("shard", "part").cogroup(copies.groupBy("shard", "part"))
            .applyInArrow(find, "doc_id long, digest binary, keep_id long, copies long"))


def exact_duplicates(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Columns doc_id, keep_id, group_size, kept, text_sha256, one row per document.

    Without a ``history`` from earlier documents, one is built from ``docs``.
    """
    digests = text_digests(docs)
    own = history is None
    found = look_up(digests, build_history(group_digests(digests)) if own else history)
    if not own:
        found = found.checkpoint()
        strangers = found.where("copies is null").select("doc_id", "digest")
        found = (found.where("copies is not null")
                 .unionByName(strangers.join(group_digests(strangers), "digest").select(found.columns)))
    return found.select("doc_id", "keep_id", F.col("copies").alias("group_size"),
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))
