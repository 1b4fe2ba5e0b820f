"""Removal of passages that an earlier document has already.

Documents are parsed against the text of all others in the manner of relative
Lempel-Ziv. Each run of 13 words has an anchor, the six words in it with the
smallest hash, and consecutive runs with one anchor form a phrase. Passages
that two documents share have the same anchors, so phrases are sorted by anchor
into blocks, and each phrase is looked up among the phrases of its block. A
phrase that an earlier document has whole is a repeated factor. Where a shared
passage begins or ends, phrases share an anchor but not all their words: at
these factor boundaries every run of 13 words is looked up by itself. Together
the factors cover exactly the words of all repeated runs.

Sorting by anchor, phrase and document splits even a passage that a third of
all documents share over many tasks, and every lookup needs only the smallest
id with a phrase. Phrases are compared by two independent 64-bit hashes.

Null and empty texts have no words. Null ids count as smaller than all others.
Equal ids are one document: rows repeated under an id repeat nothing of each
other, and lose the words at the places found in any of them. Other columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cartlytics.llm.storage import written
from cartlytics.llm.texts import mix, sequence_hashes, text_slices, utf8, word_bounds, word_hashes

WINDOW = 13
ANCHOR = 6
_NO_ID = np.iinfo(np.int64).min
_PHRASE = "anchor long, phrase long, id long, place int, runs int"


def _runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, texts and anchors of all runs of WINDOW words that lie in one text."""
    anchors = sequence_hashes(words, ANCHOR)
    span, width = WINDOW - ANCHOR + 1, 1
    while width < span:
        step = min(width, span - width)
        anchors = np.minimum(anchors[:-step], anchors[step:]) if len(anchors) > step else anchors[:0]
        width += step
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = np.flatnonzero(text[:len(anchors)] == text[WINDOW - 1:][:len(anchors)])
    return inside, text[inside], anchors[inside]


def _phrases(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, hash of all words, text, first place, and number of runs of each phrase."""
    place, text, anchor = _runs(words, bounds)
    if not len(place):
        return (place,) * 5
    starts = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))
    # Text that repeats its anchor is cut into phrases of the usual length.
    since = np.arange(len(place)) - np.repeat(starts, np.diff(np.append(starts, len(place))))
    starts = np.flatnonzero(since % (WINDOW - ANCHOR + 1) == 0)
    runs = np.diff(np.append(starts, len(place)))
    # A phrase has fewer runs than a run has words: its first and last runs and their number give all its words.
    run = sequence_hashes(words, WINDOW)
    first, last = place[starts], place[starts] + runs - 1
    phrase = mix(run[first] + mix(run[last] + runs.astype(np.uint64)))
    return anchor[starts], phrase, text[starts], first - bounds[text[starts]], runs


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in text_slices(batches):
        data, bounds = utf8(batch.column("text"))
        first, last, words = word_bounds(data, bounds)
        yield batch, word_hashes(data, first, last), words


def _all_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, words, bounds in _hashed(batches):
        anchor, phrase, text, place, runs = _phrases(words, bounds)
        ids = batch.column("id").to_numpy()
        yield pa.record_batch([anchor.view(np.int64), phrase.view(np.int64), ids[text], place.astype(np.int32), runs.astype(np.int32)],
                              names=["anchor", "phrase", "id", "place", "runs"])


def _factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated phrases, and those to be looked up run by run, from rows in order.

    An anchor may go on in the batch or task before or after, so the first
    phrases of the outermost anchors are looked up run by run as well.
    """
    for batch in batches:
        anchor, phrase, ids = (batch.column(i).to_numpy() for i in range(3))
        if not len(anchor):
            continue
        new_anchor = np.append(True, anchor[1:] != anchor[:-1])
        new_phrase = new_anchor | np.append(True, phrase[1:] != phrase[:-1])
        first_id = ids[new_phrase][np.cumsum(new_phrase) - 1]
        repeated = ids > first_id
        group = np.cumsum(new_anchor) - 1
        several = np.bincount(group, new_phrase)[group] > 1
        outer = (group == 0) | (group == group[-1])
        open_ = ~repeated & (several | outer)
        keep = pa.array(repeated | open_)
        yield pa.record_batch([*batch.select(["id", "place", "runs"]).filter(keep).columns, pa.array(repeated).filter(keep)],
                              names=["id", "place", "runs", "repeated"])


def _boundary_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of the phrases at the listed places, each with its anchor and own hash."""
    for batch, words, bounds in _hashed(batches):
        place, text, anchor = _runs(words, bounds)
        local = place - bounds[text]
        wanted = np.zeros(len(words) + 1, np.int64)
        lists, runs = batch.column("places"), batch.column("runs")
        owner = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
        start = bounds[owner] + lists.flatten().to_numpy()
        # Rows repeated under one id may differ in length.
        end = np.minimum(start + runs.flatten().to_numpy(), bounds[owner + 1])
        start = np.minimum(start, end)
        np.add.at(wanted, start, 1)
        np.add.at(wanted, end, -1)
        hit = np.cumsum(wanted)[place] > 0
        run = sequence_hashes(words, WINDOW)[place[hit]]
        yield pa.record_batch([anchor[hit].view(np.int64), run.view(np.int64), batch.column("id").to_numpy()[text[hit]],
                               local[hit].astype(np.int32), np.ones(hit.sum(), np.int32)],
                              names=["anchor", "phrase", "id", "place", "runs"])


def _kept_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        counts, removed, texts = [], [], []
        for text, places, runs in zip(batch.column("text"), batch.column("places"), batch.column("runs")):
            words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
            counts.append(len(words))
            if places.as_py():
                covered = np.zeros(len(words) + 1, np.int64)
                start = np.minimum(places.values.to_numpy(), len(words))
                np.add.at(covered, start, 1)
                np.add.at(covered, np.minimum(start + runs.values.to_numpy() + WINDOW - 1, len(words)), -1)
                keep = np.cumsum(covered)[:-1] == 0
                words = [w for w, k in zip(words, keep.tolist()) if k]
            removed.append(counts[-1] - len(words))
            texts.append(b" ".join(words).decode("utf-8", "replace"))
        yield pa.record_batch([batch.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                              names=["id", "n_words", "n_removed", "text"])


def _by_document(places: DataFrame) -> DataFrame:
    """One row per document with its places; a document has no more of them than words."""
    return places.groupBy(F.col("id").alias("of")).agg(
        F.collect_list(F.struct("place", "runs")).alias("found")).select(
        "of", F.col("found.place").alias("places"), F.col("found.runs").alias("runs"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Columns doc_id, n_words, n_removed, text (kept words, one space between), one row per document."""
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), F.col("text").cast("string"))
    blocks = (docs.mapInArrow(_all_phrases, _PHRASE).repartitionByRange("anchor", "phrase", "id")
              .sortWithinPartitions("anchor", "phrase", "id"))
    factors = written(blocks.mapInArrow(_factors, "id long, place int, runs int, repeated boolean"), "phrase-factors")

    boundaries = (docs.join(_by_document(factors.where("not repeated")), F.col("id") == F.col("of")).drop("of")
                  .mapInArrow(_boundary_runs, _PHRASE))
    boundaries = written(boundaries, "boundary-runs")
    earliest = boundaries.groupBy("anchor", "phrase").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id")
    repeated = (boundaries.join(earliest, ["anchor", "phrase"]).where("id > first_id").select("id", "place", "runs")
                .unionByName(factors.where("repeated").select("id", "place", "runs")))
    return (docs.join(_by_document(repeated), F.col("id") == F.col("of"), "left").drop("of")
            .mapInArrow(_kept_words, "id long, n_words long, n_removed long, text string")
            .select(F.nullif("id", F.lit(_NO_ID)).alias("doc_id"), "n_words", "n_removed", "text"))
