"""Toxicity scores from class-conditional Kneser-Ney models of words' letters.

Two models of order five, one of toxic and one of ordinary documents, give
each letter of a word a probability after up to four letters before it. Both
take the mass that they set aside for rare letter sequences from one shared
lower-order model, whose continuation counts cover every document. A word's
score is the difference of its two log-likelihoods divided by its length (and
a constant, which steadies very short words), so inflected and rare forms of
an abusive word count through the letters that they share with common ones. A
document's score is that of its most toxic word: a few abusive words do not
fade in a long text. A logistic curve, fitted on labelled rows scored by counts
of other rows, turns it into a number from 0 to 1.

Counts stay distributed. What scoring broadcasts are hash tables that hold
every letter sequence with its ratio, about ``TABLE_ROWS`` in each. With more
than one table the texts pass by them one after the other and carry the sums of
their words along, so that a task holds one table at a time.

Null texts count as empty; texts without letters score as a neutral word.
Repeated texts of one label are counted once. With no labelled rows of one of
the classes every document scores the same. Other columns of ``docs`` and
``labels`` are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from cartlytics.llm.storage import written
from cartlytics.llm.texts import text_slices

ORDER = 5
DISCOUNT = 0.75
#: About so many ratios go into one broadcast table.
TABLE_ROWS = 1 << 22
#: Added to a word's length.
STEADY = 2
#: Of each class about so many labelled rows are learned from at most, picked by a hash of their ids.
LABELLED_ROWS = 100_000
#: The logistic curve is fitted on at most so many labelled rows of each class.
CURVE_ROWS = 20_000
REJECT_AT = 0.7
_SYMBOL_BITS = 12
_EDGE = 1
#: Characters beyond the assigned letters count as edges.
_CODES = 0x33480


def _symbols(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """One number a character (an edge for anything but letters), and where each text ends."""
    joined = "\0".join((t or "").replace("\0", " ").lower() for t in texts) + "\0"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _symbol_table()[np.minimum(codes, _CODES - 1)], np.flatnonzero(codes == 0)


@cache
def _symbol_table() -> np.ndarray:
    return np.array([2 + c % 4093 if chr(c).isalpha() else _EDGE for c in range(_CODES)])


def _sequences(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where letters and the edges that end words stand, and the sequence at each.

    A sequence packs the symbol and up to four before it in its word, the edge
    before the word included, into one number with the newest symbol lowest.
    """
    edge = symbols == _EDGE
    packed = symbols
    for _ in range(ORDER - 1):
        older = np.where(edge, _EDGE, packed)
        older <<= _SYMBOL_BITS
        packed = symbols.copy()
        packed[1:] |= older[:-1]
        packed[0] |= _EDGE << _SYMBOL_BITS
    packed &= (1 << _SYMBOL_BITS * ORDER) - 1
    used = ~edge
    used[1:] |= ~edge[:-1]
    at = np.flatnonzero(used)
    return at, packed[at]


def sequence_counts(docs: DataFrame, group: str | None = None) -> DataFrame:
    """Columns sequence and n (with the column ``group`` between them, if given): counts over all texts."""
    columns = [F.col("text").cast("string"), F.col(group).cast("int").alias("part") if group else F.lit(0).alias("part")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in text_slices(batches):
            parts = batch.column("part").to_numpy(zero_copy_only=False)
            for part in np.unique(parts):
                texts = batch.column("text").filter(pa.array(parts == part)).to_pylist()
                found, n = np.unique(_sequences(_symbols(texts)[0])[1], return_counts=True)
                if part in kept:
                    found, inverse = np.unique(np.append(kept[part][0], found), return_inverse=True)
                    n = np.bincount(inverse, np.append(kept[part][1], n)).astype(np.int64)
                kept[part] = found, n
                if len(found) > 1 << 20:
                    yield _counted(part, *kept.pop(part))
        for part, (found, n) in kept.items():
            yield _counted(part, found, n)

    counts = docs.select(*columns).mapInArrow(run, "part int, sequence long, n long")
    keys = [F.col("part").alias(group)] if group else []
    return counts.groupBy(*keys, "sequence").agg(F.sum("n").alias("n"))


def _counted(part: int, found: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(np.full(len(found), part, np.int32)), pa.array(found), pa.array(n)],
                           names=["part", "sequence", "n"])


def _context(sequence: str = "sequence") -> Column:
    return F.shiftright(sequence, _SYMBOL_BITS)


def _shorter(order: int) -> Column:
    return F.col("sequence").bitwiseAND(F.lit((1 << _SYMBOL_BITS * order) - 1))


def _of_context(value: Column) -> Column:
    """A sum over the sequences of one context: one for each symbol at most."""
    return F.sum(value).over(Window.partitionBy(_context()))


def shared_backoff(counts: DataFrame) -> DataFrame:
    """Columns sequence (one symbol shorter than those counted) and shared, its probability.

    ``counts`` has distinct sequences. Continuation counts (how many different
    symbols stand before a sequence) at each order are interpolated down to a
    uniform distribution.
    """
    levels = [counts]
    for order in range(ORDER - 1, 0, -1):
        levels.append(levels[-1].groupBy(_shorter(order).alias("sequence")).agg(F.count("*").alias("c")))
    below = None
    for order, level in zip(range(1, ORDER), reversed(levels[1:])):
        level = level.withColumns({"total": _of_context(F.col("c")), "kinds": _of_context(F.lit(1))})
        if below is None:
            rest: Column = F.lit(1.0 / (1 << _SYMBOL_BITS))
        else:
            level = (level.withColumn("short", _shorter(order - 1))
                     .join(below.select(F.col("sequence").alias("short"), F.col("shared").alias("rest")), "short"))
            rest = F.col("rest")
        below = level.select("sequence", ((F.greatest(F.col("c") - DISCOUNT, F.lit(0.0))
                                           + DISCOUNT * F.col("kinds") * rest) / F.col("total")).alias("shared"))
    return below


def log_ratios(classes: DataFrame, backoff: DataFrame) -> DataFrame:
    """Columns sequence, is_context, ratio: log of toxic over ordinary probability.

    ``classes`` has toxic (0 or 1), sequence, n; ``backoff`` is the shared
    model. A context's ratio holds for symbols that neither class has seen
    after it: the shared model cancels out.
    """
    of = lambda toxic: F.sum(F.when(F.col("toxic") == toxic, F.col("n")).otherwise(0))
    seen = (classes.groupBy("sequence").agg(of(0).alias("n0"), of(1).alias("n1"))
            .withColumns({f"total{k}": _of_context(F.col(f"n{k}")) for k in (0, 1)}
                         | {f"kinds{k}": _of_context((F.col(f"n{k}") > 0).cast("long")) for k in (0, 1)}
                         | {"first": F.min("sequence").over(Window.partitionBy(_context()))})
            .withColumn("short", _shorter(ORDER - 1))
            .join(backoff.withColumnRenamed("sequence", "short"), "short"))
    # Mass left for the shared model: all of it where the class has not seen the context.
    left = [F.when(F.col(f"total{k}") > 0, DISCOUNT * F.col(f"kinds{k}") / F.col(f"total{k}")).otherwise(1.0)
            for k in (0, 1)]
    p = [F.when(F.col(f"n{k}") > 0, (F.col(f"n{k}") - DISCOUNT) / F.col(f"total{k}")).otherwise(0.0)
         + left[k] * F.col("shared") for k in (0, 1)]
    rows = [F.struct("sequence", F.lit(False).alias("is_context"),
                     F.log(p[1] / p[0]).alias("ratio")),
            F.when(F.col("sequence") == F.col("first"),
                   F.struct(_context().alias("sequence"), F.lit(True).alias("is_context"),
                            F.log(left[1] / left[0]).alias("ratio")))]
    return seen.select(F.explode(F.filter(F.array(*rows), lambda row: row.isNotNull())).alias("row")).select("row.*")


class RatioTable:
    """Ratios by sequence or context, in an open-addressing hash table at most half full."""

    def __init__(self, sequences: np.ndarray, is_context: np.ndarray, ratios: np.ndarray) -> None:
        self.bits = max(4, int(2 * len(sequences)).bit_length())
        # No sequence is zero, so a key of zero marks a free slot.
        self.keys = np.zeros(1 << self.bits, np.int64)
        self.ratios = np.full(1 << self.bits, np.nan, np.float32)
        keys = sequences << 1 | is_context
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == 0
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.ratios[slots[placed]] = ratios[placed]
            keys, ratios, slots = keys[~placed], ratios[~placed], slots[~placed] + 1 & (1 << self.bits) - 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).view(np.int64)

    def find(self, sequences: np.ndarray, is_context: bool) -> np.ndarray:
        """The ratio of each sequence, NaN where the table does not hold it."""
        keys = sequences << 1 | int(is_context)
        slots = self._slots(keys)
        there = self.keys[slots]
        found = self.ratios[slots]
        other = np.flatnonzero(there != keys)
        found[other] = np.nan
        other = other[there[other] != 0]
        while len(other):
            slots[other] = slots[other] + 1 & (1 << self.bits) - 1
            there = self.keys[slots[other]]
            hit = there == keys[other]
            found[other[hit]] = self.ratios[slots[other[hit]]]
            other = other[~hit & (there != 0)]
        return found


def _tables(ratios: DataFrame) -> list[Broadcast]:
    """Broadcast tables that hold all ratios; a context is in one table with the sequences that it begins."""
    ratios = written(ratios, "toxicity-ratios")
    n = max(1, -(-ratios.count() // TABLE_ROWS))
    context = F.when(F.col("is_context"), F.col("sequence")).otherwise(_context())
    tables = []
    for i in range(n):
        rows = ratios.where(F.pmod(F.xxhash64(context), F.lit(n)) == i).toArrow()
        tables.append(ratios.sparkSession.sparkContext.broadcast(RatioTable(
            rows["sequence"].to_numpy(), rows["is_context"].to_numpy().astype(np.int64),
            rows["ratio"].to_numpy().astype(np.float32))))
    return tables


def _word_sums(table: RatioTable, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word the sum of the log ratios that the table holds, its length, and the text it is in."""
    symbols, text_ends = _symbols(texts)
    at, packed = _sequences(symbols)
    ratio = table.find(packed, False)
    unseen = np.flatnonzero(np.isnan(ratio))
    ratio[unseen] = np.nan_to_num(table.find(packed[unseen] >> _SYMBOL_BITS, True))
    sums = np.append(0.0, np.cumsum(ratio, dtype=np.float64))
    ends = np.flatnonzero(symbols[at] == _EDGE)
    letters = np.diff(ends, prepend=-1)
    return sums[ends + 1] - sums[ends + 1 - letters], letters, np.searchsorted(text_ends, at[ends])


def _carried(sums: np.ndarray, text: np.ndarray, n: int) -> pa.Array:
    """The sums of each text's words as one list."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32()), pa.array(sums))


def _with_strongest(docs: DataFrame, tables: list[Broadcast],
                    finish: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch], schema: StructType | str) -> DataFrame:
    """``finish`` applied to batches of ``docs`` and, for each text, the largest length-normalised
    log ratio of its words, 0 without words."""
    names = docs.columns
    # Longer than any other column's name.
    carry = "_".join(["sums", *names])
    *early, last = tables

    def summed(table: Broadcast, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sums, letters, text = _word_sums(table.value, batch.column("text").to_pylist())
        if carry in batch.schema.names:
            sums = sums + batch.column(carry).flatten().to_numpy()
        return sums, letters, text

    def passing(table: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                sums, _, text = summed(table, batch)
                yield pa.record_batch([*(batch.column(name) for name in names), _carried(sums, text, batch.num_rows)],
                                      names=[*names, carry])
        return run

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sums, letters, text = summed(last, batch)
            best = np.full(batch.num_rows, -np.inf)
            np.maximum.at(best, text, sums / (letters + STEADY))
            yield finish(batch.select(names), np.where(np.isfinite(best), best, 0.0))

    with_sums = StructType([*docs.schema.fields, StructField(carry, ArrayType(DoubleType()))])
    for table in early:
        docs = written(docs.mapInArrow(passing(table), with_sums), "toxicity-sums")
    return docs.mapInArrow(run, schema)


class ToxicityModel:
    """The broadcast tables and the curve that turns a word's log ratio into a score."""

    def __init__(self, tables: list[Broadcast], slope: float, middle: float) -> None:
        self.tables, self.slope, self.middle = tables, slope, middle

    def score(self, docs: DataFrame) -> DataFrame:
        """Columns doc_id and score (0 to 1), one row per document."""
        slope, middle = self.slope, self.middle

        def finish(batch: pa.RecordBatch, raw: np.ndarray) -> pa.RecordBatch:
            score = 1 / (1 + np.exp(np.clip(slope * (middle - raw), -500, 500)))
            return pa.record_batch([batch.column("doc_id"), pa.array(score)], names=["doc_id", "score"])

        return _with_strongest(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), self.tables,
                               finish, "doc_id long, score double")

    def drop_toxic(self, docs: DataFrame, reject_at: float = REJECT_AT) -> DataFrame:
        """The documents that score less than ``reject_at``, all columns unchanged."""
        highest = self.middle + np.log(reject_at / (1 - reject_at)) / self.slope
        return _with_strongest(docs, self.tables, lambda batch, raw: batch.filter(pa.array(raw < highest)), docs.schema)


def _bounded(labels: DataFrame) -> DataFrame:
    """Distinct labels, of each class about ``LABELLED_ROWS`` at most."""
    labels = labels.where("doc_id is not null").distinct()
    sizes = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, LABELLED_ROWS / sizes.get(1, 1)).otherwise(LABELLED_ROWS / sizes.get(0, 1))
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the rows of ``labels`` (doc_id, toxic of 0 or 1); other labels are left out.

    The curve is fitted on one labelled text in five, scored by a table of the
    other four.
    """
    labels = _bounded(labels.where("toxic in (0, 1)").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Both joins leave the texts where they are: the labels' number is bounded.
    once = (texts.select("doc_id", F.xxhash64("text").alias("copy")).join(F.broadcast(labels), "doc_id")
            .groupBy("copy", "toxic").agg(F.min("doc_id").alias("doc_id")).checkpoint())
    labelled = texts.join(F.broadcast(once), "doc_id").select("text", "toxic", (F.pmod("copy", F.lit(5)) == 0).alias("curve"))
    counts = sequence_counts(labelled.select("text", (F.col("toxic") + 2 * F.col("curve").cast("int")).alias("part")),
                             "part")
    counts = written(counts, "toxicity-counts")
    counts = counts.select((F.col("part") % 2).alias("toxic"), (F.col("part") >= 2).alias("curve"), "sequence", "n")
    backoff = written(shared_backoff(written(sequence_counts(texts).select("sequence"), "toxicity-sequences")), "toxicity-backoff")
    # The curve is fitted on rows that its own table has not seen; the final table counts all of them.
    tables = _tables(log_ratios(counts.where("not curve"), backoff))

    def finish(batch: pa.RecordBatch, raw: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([batch.column("toxic"), pa.array(raw)], names=["toxic", "raw"])

    held = _with_strongest(labelled.where("curve").select("text", "toxic"), tables, finish, "toxic int, raw double")
    rows = (held.where("toxic = 1").limit(CURVE_ROWS).unionByName(held.where("toxic = 0").limit(CURVE_ROWS))).toArrow()
    return ToxicityModel(_tables(log_ratios(counts, backoff)), *_curve(rows["raw"].to_numpy(), rows["toxic"].to_numpy()))


def _curve(raw: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and middle of a logistic curve; both classes weigh the same, and a small penalty bounds the slope."""
    if len(np.unique(toxic)) < 2:
        return 4.0, 1.0
    weight = np.where(toxic == 1, 0.5 / (toxic == 1).sum(), 0.5 / (toxic == 0).sum())
    x = np.stack([raw, np.ones(len(raw))], axis=1)
    beta = np.zeros(2)
    penalty = np.diag([1e-4, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -500, 500)))
        slope = x.T @ (weight * (toxic - p)) - penalty @ beta
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + penalty
        step = np.linalg.solve(bend, slope)
        beta += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-8:
            break
    return (float(beta[0]), float(-beta[1] / beta[0])) if beta[0] > 0 else (4.0, 1.0)
