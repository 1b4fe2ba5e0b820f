"""Near-duplicate embeddings by binary codes with correction factors.

Vectors are turned by a random rotation and kept as one sign bit a dimension,
with a factor that corrects what the signs lose: a code's product with another
rotated vector, divided by its factor, is an unbiased estimate of the vectors'
cosine. The estimate comes with a confidence bound, and only pairs that may
reach the threshold by it are computed again, from the vectors themselves, in
double precision.

Codes are compared within cells around pivot vectors. Each vector looks for
others in the cell of its nearest pivot, and leaves its code in every cell that
is nearly as near. Cells with very many vectors are cut into blocks, so that no
task holds more than ``BLOCK`` vectors; all codes of the cell pass each block.
Equal vectors are compared once, as one.

Pairs that are found have a cosine of ``threshold`` or more. A pair just above
it is missed where both vectors left no code in the other's cell, or where the
estimate is off by more than its bound; tests hold the share of such misses
among pairs close to the threshold below a tenth.

Only vectors of one label and one length are compared. Vectors that are null,
empty, zero or hold a null, NaN or infinity link with nothing, nor do vectors
without a label. Repeated rows are vectors of their own. Other columns are
ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cartlytics.llm.components import connected_components
from cartlytics.llm.storage import written

THRESHOLD = 0.93
#: Pivots grow with the root of the number of vectors, up to so many.
MOST_PIVOTS = 4096
#: Standard deviations by which an estimate may be off, and by which a cell may be farther than the nearest.
SURE = 3.0
NEARLY = 1.5
#: Vectors of a cell that one task holds, and codes that it compares them with at a time.
BLOCK = 1 << 15
_CODES = 512
_LEAST_BITS = 128
_SEED = 13


def rotation(length: int) -> np.ndarray:
    """Rows turn a vector of this length, filled up with zeros, in a space of whole bytes of dimensions."""
    size = max(_LEAST_BITS, -(-length // 8) * 8)
    turned, _ = np.linalg.qr(np.random.default_rng(_SEED).standard_normal((size, size)))
    return np.ascontiguousarray(turned[:length], np.float32)


def codes(turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign bits of rotated unit vectors, and each code's product with its own vector."""
    factors = np.abs(turned).sum(axis=1) / math.sqrt(turned.shape[1])
    return np.packbits(turned > 0, axis=1), factors.astype(np.float32)


def estimates(turned: np.ndarray, bits: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosine of each rotated unit vector with each coded one, and the standard deviation of each code's."""
    size = turned.shape[1]
    signs = np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1
    found = turned @ (signs / (math.sqrt(size) * factors[:, None])).T
    return found, np.sqrt(np.maximum(1 - factors ** 2, 0) / (factors ** 2 * (size - 1)))


def _unit(vectors: pa.Array) -> np.ndarray:
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaled first, as squares of very large or small numbers leave the range.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows ** 2).sum(axis=1, keepdims=True))


def distinct_vectors(embeddings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows (vec_id, key) and, for each key but null, one vector: id, label, size, embedding, first_id, n."""
    vector = F.col("embedding")
    sound = (F.col("label").isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(vector, lambda x: x != 0))
    # Two hashes in different order, each of which starts from another state: 128 bits together.
    key = F.when(sound, F.struct(F.xxhash64("label", "embedding").alias("one"), F.xxhash64("embedding", "label").alias("other")))
    rows = embeddings.select("vec_id", key.alias("key"), "label", "embedding")
    distinct = (rows.where("key is not null").groupBy("key")
                .agg(F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.min("vec_id").alias("first_id"), F.count("*").alias("n"))
                .select(F.monotonically_increasing_id().alias("id"), "key", "label", F.size("embedding").alias("size"), "embedding", "first_id", "n"))
    return rows.select("vec_id", "key"), written(distinct, "distinct-vectors")


def _pivots(distinct: DataFrame) -> dict[int, np.ndarray]:
    """Unit vectors of each length, chosen by their hash."""
    n = min(MOST_PIVOTS, 1 + 2 * math.isqrt(distinct.count()))
    chosen = distinct.select("size", "embedding").orderBy(F.xxhash64("key"), "id").limit(n).toArrow()
    sizes = chosen["size"].to_numpy()
    vectors = chosen["embedding"].combine_chunks()
    return {int(size): _unit(vectors.filter(pa.array(sizes == size))).astype(np.float32) for size in np.unique(sizes)}


def _placed(distinct: DataFrame, threshold: float) -> DataFrame:
    """Columns id, label, size, home, cells, code, turned of every vector.

    ``turned`` is the rotated vector in 8 bits a dimension, ``code`` its sign
    bits followed by their factor.
    """
    shared = distinct.sparkSession.sparkContext.broadcast(_pivots(distinct))
    label = distinct.schema["label"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                vectors = _unit(part.column("embedding")).astype(np.float32)
                pivots = shared.value.get(size, np.zeros((1, size), np.float32))
                near = vectors @ pivots.T
                reach = NEARLY * math.sqrt(2 * (1 - threshold ** 2) / size)
                row, cell = np.nonzero(near >= near.max(axis=1, keepdims=True) - reach)
                cells = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(near) + 1)), pa.int32()), pa.array(cell, pa.int32()))
                turn.setdefault(size, rotation(size))
                turned = vectors @ turn[size]
                bits, factors = codes(turned)
                code = np.hstack([bits, factors[:, None].view(np.uint8)])
                step = np.abs(turned).max(axis=1, keepdims=True) / 127
                small = np.hstack([np.rint(turned / step).astype(np.int8).view(np.uint8), step.astype(np.float32).view(np.uint8)])
                yield pa.record_batch([part.column("id"), part.column("label"), part.column("size"), pa.array(near.argmax(axis=1), pa.int32()),
                                       cells, _binary(code), _binary(small)], names=["id", "label", "size", "home", "cells", "code", "turned"])

    return distinct.select("id", "label", "size", "embedding").mapInArrow(
        run, f"id long, label {label}, size int, home int, cells array<int>, code binary, turned binary")


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def candidate_pairs(distinct: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Columns a, b (a < b): pairs whose estimated cosine may reach the threshold."""
    placed = written(_placed(distinct, threshold), "vector-codes")
    place = ["label", "size", "cell"]
    blocks = (placed.groupBy("label", "size", F.col("home").alias("cell")).agg(F.count("*").alias("n"))
              .select(*place, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    blocks = written(blocks, "vector-cells")
    looking = (placed.withColumnRenamed("home", "cell").join(blocks, place)
               .select(*place, F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), F.lit(0).alias("role"), "id", F.col("turned").alias("data")))
    left = (placed.select("label", "size", F.explode("cells").alias("cell"), "id", "code").join(blocks, place)
            .select(*place, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(1).alias("role"), "id", F.col("code").alias("data")))
    met = looking.unionByName(left).repartition(*place, "block").sortWithinPartitions(*place, "block", "role")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids, vectors = None, [], []
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            keys = list(zip(*(rows[c].to_pylist() for c in (*place, "block", "role"))))
            starts = [i for i in range(len(keys)) if not i or keys[i] != keys[i - 1]]
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                *group, role = keys[start]
                if group != at:
                    at, ids, vectors = group, [], []
                id_, data = rows["id"][start:end].to_numpy(), b"".join(rows["data"][start:end].to_pylist())
                part = np.frombuffer(data, np.uint8).reshape(end - start, -1)
                if role == 0:
                    ids.append(id_)
                    vectors.append(part[:, :-4].view(np.int8) * np.ascontiguousarray(part[:, -4:]).view(np.float32))
                elif ids:
                    if len(ids) > 1:
                        ids, vectors = [np.concatenate(ids)], [np.concatenate(vectors)]
                    for i in range(0, len(part), _CODES):
                        some = part[i:i + _CODES]
                        found, deviation = estimates(vectors[0], some[:, :-4], np.ascontiguousarray(some[:, -4:]).view(np.float32)[:, 0])
                        a, b = np.nonzero(found >= threshold - SURE * deviation)
                        a, b = ids[0][a], id_[i + b]
                        a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
                        if len(a):
                            yield pa.record_batch([a, b], names=["a", "b"])

    return met.mapInArrow(run, "a long, b long").distinct()


def near_links(distinct: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Columns a, b: candidate pairs whose cosine in double precision reaches the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keep = np.zeros(batch.num_rows, bool)
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                one, other = (_unit(batch.column(c).take(pa.array(at))) for c in ("one", "other"))
                keep[at] = (one * other).sum(axis=1) >= threshold
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    one = distinct.select(F.col("id").alias("a"), "size", F.col("embedding").alias("one"))
    other = distinct.select(F.col("id").alias("b"), F.col("embedding").alias("other"))
    return candidate_pairs(distinct, threshold).join(one, "a").join(other, "b").mapInArrow(run, "a long, b long")


def near_duplicates(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Columns vec_id, n_links, component_id, kept, one row per vector.

    ``n_links`` counts the other vectors within the threshold, ``component_id``
    is the smallest id reached over links, and a vector is kept when that is
    its own. ``embeddings`` has columns vec_id, embedding, label.
    """
    rows, distinct = distinct_vectors(embeddings)
    links = written(near_links(distinct, threshold), "vector-links")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = (both.join(distinct.select(F.col("id").alias("b"), "n"), "b").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others")))
    member = (distinct.select("id", "key", "first_id", "n").join(linked, "id", "left")
              .join(connected_components(links).withColumnRenamed("node", "id"), "id", "left")
              .select("key", "first_id", F.coalesce("root", "id").alias("root"), (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")))
    member = written(member, "vector-members")
    smallest = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = member.join(smallest, "root").select("key", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(found, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
