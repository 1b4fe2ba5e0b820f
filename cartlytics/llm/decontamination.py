"""Documents that hold a benchmark item, with up to a few errors.

An item may differ from a passage in a share of its characters: its error
budget. Cut into one piece more than the budget, at least one piece of the
item stands unchanged in any such passage. One pass over a document finds all
pieces of all items; around each hit, Myers' bit-parallel edit distance, one
machine word a character, tells how close the item comes to any stretch of
the document there.

Items and documents are compared in lower case, with runs of anything but
letters and digits as one space. Items go to the executors in blocks of a
bounded size, and every document meets every block.

Items shorter than ``SHORTEST_ITEM`` are found where their exact words stand.

Null and empty texts hold nothing, and null or empty items are found nowhere. Repeated items and rows are each
reported. Other columns are kept or ignored as each function says.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Share of an item's characters that may be wrong, missing or added.
ERROR_SHARE = 0.06
#: Shorter items may have no errors and must begin and end with whole words.
SHORTEST_ITEM = 24
#: Characters of items that executors hold at once.
BLOCK_CHARACTERS = 4_000_000
_GAPS = re.compile(r"[\W_]+")


def plain(text: str | None) -> str:
    return _GAPS.sub(" ", (text or "").lower()).strip()


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` pieces that make up the item, with their places."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def edit_distance_within(item: str, text: str, letters: dict[str, int] | None = None) -> int:
    """The smallest edit distance of the item to any stretch of the text (Myers 1999)."""
    letters = masks(item) if letters is None else letters
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, distance = full, 0, size
    best = distance
    for letter in text:
        same = letters.get(letter, 0)
        across = (((same & up) + up) ^ up) | same | down
        rise = down | (full & ~(across | up))
        fall = up & across
        if rise & top:
            distance += 1
        elif fall & top:
            distance -= 1
            best = min(best, distance)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up = fall | (full & ~(same | down | rise))
        down = rise & (same | down)
    return best


def masks(item: str) -> dict[str, int]:
    found: dict[str, int] = defaultdict(int)
    for place, letter in enumerate(item):
        found[letter] |= 1 << place
    return dict(found)


class ItemFinder:
    """An automaton over the pieces of a block of items."""

    def __init__(self, items: list[tuple[int | None, str | None]], error_share: float) -> None:
        import ahocorasick

        self.items = []
        owners: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for item_id, text in items:
            text = plain(text)
            if text:
                errors = int(len(text) * error_share) if len(text) >= SHORTEST_ITEM else 0
                text = text if len(text) >= SHORTEST_ITEM else f" {text} "
                for place, piece in pieces(text, errors):
                    owners[piece].append((len(self.items), place))
                self.items.append((item_id, text, errors, masks(text)))
        self.automaton = ahocorasick.Automaton()
        for piece, where in owners.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple[int | None, int]]:
        """Items in the text, each with its smallest distance."""
        if not self.items:
            return []
        text = f" {plain(text)} "
        # Where each item may start, by piece hit; hits close together are verified as one stretch.
        starts = defaultdict(set)
        for end, (size, where) in self.automaton.iter(text):
            for item, place in where:
                starts[item].add(end + 1 - size - place)
        found = []
        for item, places in starts.items():
            item_id, wanted, errors, letters = self.items[item]
            best = errors + 1
            for start, end in _stretches(sorted(places), 2 * errors):
                stretch = text[max(0, start - errors):end + len(wanted) + errors]
                best = min(best, 0 if wanted in stretch else edit_distance_within(wanted, stretch, letters))
                if not best:
                    break
            if best <= errors:
                found.append((item_id, best))
        return found


def _stretches(places: list[int], gap: int) -> Iterator[tuple[int, int]]:
    start = last = places[0]
    for place in places[1:]:
        if place - last > gap:
            yield start, last
            start = place
        last = place
    yield start, last


def find_items(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """Columns doc_id, items (array of item_id and distance), one row per document."""
    kind = "array<struct<item_id: bigint, distance: int>>"
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.array().cast(kind).alias("items"))
    for block in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(shared.value, error_share)
            for batch in batches:
                for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                    before = part.column("items").to_pylist()
                    found = [old + [{"item_id": i, "distance": d} for i, d in finder.find(text.as_py())]
                             for old, text in zip(before, part.column("text"))]
                    items = pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())])))
                    yield pa.record_batch([part.column("doc_id"), part.column("text"), items], names=["doc_id", "text", "items"])

        rows = rows.mapInArrow(run, f"doc_id long, text string, items {kind}")
    return rows.select("doc_id", "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """The documents that hold no item, all columns unchanged."""
    kept = docs
    for block in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(shared.value, error_share)
            for batch in batches:
                yield batch.filter(pa.array([not finder.find(text.as_py()) for text in batch.column("text")], pa.bool_()))

        kept = kept.mapInArrow(run, docs.schema)
    return kept


def _blocks(benchmark: DataFrame) -> list[list[tuple[int | None, str | None]]]:
    """The items in blocks of BLOCK_CHARACTERS; one block at least."""
    blocks: list[list[tuple[int | None, str | None]]] = [[]]
    size = 0
    for item_id, text in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        if size and size + len(text or "") > BLOCK_CHARACTERS:
            blocks.append([])
            size = 0
        blocks[-1].append((item_id, text))
        size += len(text or "")
    return blocks


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Columns doc_id, contaminated, item_ids, distances, one row per document."""
    return find_items(docs, benchmark).select(
        "doc_id", (F.size("items") > 0).alias("contaminated"),
        F.col("items.item_id").alias("item_ids"), F.col("items.distance").alias("distances"))
