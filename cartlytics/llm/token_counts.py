"""Greedy word-piece counts from an automaton, without building the pieces.

Each word, with the space before it, is cut from the left into the longest
pieces of a byte-level vocabulary. The trie of all pieces has, at each node, a
failure link (where matching goes on once no longer piece fits) and the number
of pieces that are then complete. Reading a word once, left to right, thus
gives its number of pieces in linear time (Song et al., Fast WordPiece
Tokenization, 2021). Words of a batch are read side by side, a byte at a time.

Null texts count as empty, with no words and no pieces. Repeated rows are
counted alike. Other columns are ignored.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cartlytics.llm.texts import built_once, text_slices, utf8, word_bounds


def vocabulary_pieces(tokenizer_json: str) -> list[bytes]:
    """The pieces of a byte-level vocabulary file, as bytes."""
    # Such files write the printable Latin-1 characters as themselves and all other bytes from U+0100 on.
    same = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(same)]
    byte = {chr(b): b for b in same} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
    return [bytes(map(byte.__getitem__, piece)) for piece in vocabulary if all(c in byte for c in piece)]


class PieceCounter:
    """The automaton. All single bytes are pieces, so that every word can be cut."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        children: list[dict[int, int]] = [{}]
        ends = [False]
        for piece in {*pieces, *(bytes([b]) for b in range(256))}:
            node = 0
            for b in piece:
                if b not in children[node]:
                    children[node][b] = len(children)
                    children.append({})
                    ends.append(False)
                node = children[node][b]
            ends[node] = node > 0
        n = len(children)
        fail, popped = np.zeros(n, np.int32), np.zeros(n, np.int32)
        queue = [0]
        for node in queue:
            for b, child in children[node].items():
                if ends[child]:
                    fail[child], popped[child] = 0, 1
                else:
                    at, count = fail[node], popped[node]
                    while b not in children[at]:
                        count, at = count + popped[at], fail[at]
                    fail[child], popped[child] = children[at][b], count
                queue.append(child)
        # Pieces still open when the word ends.
        rest = np.zeros(n, np.int32)
        for node in sorted(range(1, n), key=self._depths(children).__getitem__):
            rest[node] = popped[node] + rest[fail[node]]
        # Only nodes with children get a row of the dense table of next nodes.
        inner = np.array([bool(c) for c in children])
        self.row = np.where(inner, np.cumsum(inner) - 1, inner.sum()).astype(np.int32)
        self.next = np.full((int(inner.sum()) + 1, 256), -1, np.int32)
        for node, found in enumerate(children):
            for b, child in found.items():
                self.next[self.row[node], b] = child
        self.fail, self.popped, self.rest = fail, popped, rest

    @staticmethod
    def _depths(children: list[dict[int, int]]) -> list[int]:
        depths = [0] * len(children)
        for node, found in enumerate(children):
            for child in found.values():
                depths[child] = depths[node] + 1
        return depths

    def count(self, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Pieces of each word data[first:last], a space put before it."""
        order = np.argsort(first - last, kind="stable")
        first, sizes = first[order], (last - first)[order]
        state = np.full(len(first), self.next[0, 32], np.int32)
        total = np.zeros(len(first), np.int32)
        alive = np.searchsorted(-sizes, -np.arange(int(sizes[0]) if len(sizes) else 0), "left")
        for place, n in enumerate(alive.tolist()):
            letter = data[first[:n] + place]
            now = state[:n]
            after = self.next[self.row[now], letter]
            stuck = np.flatnonzero(after < 0)
            while len(stuck):
                at = now[stuck]
                total[stuck] += self.popped[at]
                now[stuck] = at = self.fail[at]
                after[stuck] = found = self.next[self.row[at], letter[stuck]]
                stuck = stuck[found < 0]
            state[:n] = after
        out = np.empty(len(first), np.int64)
        out[order] = total + self.rest[state]
        return out


def count_pieces(docs: DataFrame, pieces: list[bytes]) -> DataFrame:
    """Columns doc_id, n_words, n_pieces, one row per document."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    key = zlib.crc32(b"\n".join(pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = built_once("piece counter", key, lambda: PieceCounter(shared.value))
        for batch in text_slices(batches):
            data, bounds = utf8(batch.column("text"))
            first, last, words = word_bounds(data, bounds)
            sums = np.append(0, np.cumsum(counter.count(data, first, last)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.diff(words)), pa.array(np.diff(sums[words]))],
                                  names=["doc_id", "n_words", "n_pieces"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_words long, n_pieces long")
