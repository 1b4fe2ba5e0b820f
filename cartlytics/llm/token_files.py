"""Token ids in files of independent zstandard frames with a seek table.

One file holds the documents of one range of ids, in order. Each document is a
frame of its own; one more frame lists the documents' ids. The file ends with
the seek table of the seekable zstandard format (a skippable frame with every
frame's compressed size, size and checksum), so a reader finds and
decompresses only the documents it wants, and any zstandard tool can still
decompress the whole file. Ids are stored as unsigned 16-bit numbers where the
vocabulary allows it, else 32-bit ones.

Files are written under a name of the attempt and then renamed, so tasks that
run again leave one whole file.

Null texts count as empty and give the end id alone. Null ids come first and
stay null; rows repeated under one id follow each other, ordered by text.
Other columns are ignored.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from cartlytics.llm.texts import built_once, text_slices, utf8

LEVEL = 3
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_NO_ID = np.iinfo(np.int64).min
#: Bytes of words and their ids that a Python worker keeps (about two million words), and the longest such word in bytes.
CACHED_BYTES = 64 << 20
LONGEST_CACHED = 64
#: Stands between words that are encoded together; its id separates their ids again.
_GAP = "~"
_WORDS_TOGETHER = 500
#: Words of a-z and the small letters from U+00DF to U+00FF.
_PLAIN = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+").fullmatch
#: First bytes of the combining marks from U+0300 to U+036F.
_COMBINING = (b"\xcc", b"\xcd")


class WordEncoder:
    """Ids of texts from a tokenizer that never joins words across white space.

    Distinct words are encoded once, many in one text with a mark between them,
    and their ids joined. Words that hold the mark are encoded alone. Words of
    small Latin letters, which normalising and splitting leave as they are, go
    to a copy of the tokenizer without these steps. Tokenizers of another make
    encode every text whole.

    Words and ids are kept in Arrow arrays between calls: as Python objects
    they would take about four times the memory.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        config = json.loads(tokenizer_json)
        self.whole = Tokenizer.from_str(tokenizer_json)
        self.kind = "<u2" if self.whole.get_vocab_size() <= 1 << 16 else "<u4"
        steps = [s["type"] for s in (config["normalizer"] or {}).get("normalizers", [])]
        splits = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        self.gap = self.whole.encode(_GAP, add_special_tokens=False).ids
        self.by_word = (steps == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in splits] == ["Split", "ByteLevel"]
                        and splits[0]["invert"] and splits[0]["behavior"] == "Removed" and len(self.gap) == 1)
        if self.by_word:
            plain = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, splits[1]]}
            self.plain = Tokenizer.from_str(json.dumps({**config, "normalizer": None, "pre_tokenizer": plain}))
        self._forget()

    def _forget(self) -> None:
        self.words = self.ids = pa.array([], pa.large_binary())

    def _known(self, words: pa.Array) -> pa.Array:
        """The ids that are kept for each of some distinct words, null for other words."""
        # Looks the kept words up among the given ones, since a hash table of these few is small.
        found = pc.index_in(self.words, value_set=words)
        kept = np.full(len(words), -1)
        kept[found.drop_null().to_numpy()] = np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False))
        return self.ids.take(pa.array(kept, mask=kept < 0))

    def _pack(self, texts: list[str], tokenizer=None) -> list[bytes]:
        kind = "H" if self.kind == "<u2" else "I"
        return [array(kind, e.ids).tobytes() for e in (tokenizer or self.whole).encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, column: pa.Array) -> list[bytes]:
        """The ids of each text of a column, packed."""
        if not self.by_word:
            return self._pack([t or "" for t in column.to_pylist()])
        data, bounds = utf8(column)
        raw = data.tobytes()
        # The tokenizer ignores case, but some small letters only have a form joined with a combining mark.
        if not any(mark in raw for mark in _COMBINING):
            raw = raw.lower()
        texts = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(bounds), pa.py_buffer(raw))
        # Splits at space and \t \n \v \f \r; white space at an end of a text gives an empty word.
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.cast(pa.large_binary())
        if self.words.nbytes + self.ids.nbytes > CACHED_BYTES:
            self._forget()
        known = self._known(distinct)
        new = distinct.filter(known.is_null())
        new_ids = pa.array(self._of_new(new.to_pylist()), pa.large_binary())
        ids = pc.replace_with_mask(known, known.is_null(), new_ids).take(words.indices)
        short = pc.less_equal(pc.binary_length(new), LONGEST_CACHED)
        self.words = pa.concat_arrays([self.words, new.filter(short)])
        self.ids = pa.concat_arrays([self.ids, new_ids.filter(short)])
        _, offsets, joined = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[split.offsets.to_numpy()].tolist()
        packed = memoryview(joined or b"")
        return [packed[start:end].tobytes() for start, end in zip(ends, ends[1:])]

    def _of_new(self, words: list[bytes]) -> list[bytes]:
        """The ids of new words; a stop or comma after small letters is a piece of its own."""
        found: dict[bytes, bytes] = {}
        plain, others, stopped = set(), [], []
        for word in words:
            stem = word.rstrip(b".,")
            if _PLAIN(stem):
                plain.add(stem)
                if stem is not word:
                    stopped.append((word, stem, word[len(stem):]))
            elif _GAP.encode() in word:
                found[word] = self._pack([word.decode()])[0]
            else:
                others.append(word)
        others += {stops for _, _, stops in stopped}
        stems = list({stem for _, stem, _ in stopped})
        known = self._known(pa.array(stems, pa.large_binary())).to_pylist()
        found.update((stem, ids) for stem, ids in zip(stems, known) if ids is not None)
        plain -= found.keys()
        for tokenizer, part in ((self.plain, list(plain)), (self.whole, others)):
            found.update(zip(part, self._together(tokenizer, part)))
        for word, stem, stops in stopped:
            found[word] = found[stem] + found[stops]
        return [found[word] for word in words]

    def _together(self, tokenizer, words: list[bytes]) -> Iterator[bytes]:
        gap = f" {_GAP} ".encode()
        texts = [gap.join(words[i:i + _WORDS_TOGETHER]).decode() for i in range(0, len(words), _WORDS_TOGETHER)]
        for packed in self._pack(texts, tokenizer):
            ids = np.frombuffer(packed, self.kind)
            gaps = np.flatnonzero(ids == self.gap[0]) * ids.itemsize
            yield from map(packed.__getitem__, map(slice, [0, *(gaps + ids.itemsize).tolist()], [*gaps.tolist(), len(packed)]))


def write_frames(out, documents: Iterable[tuple[int | None, bytes]], kind: str) -> tuple[int, int]:
    """Write a file of (id, ids as bytes); returns its numbers of documents and ids."""
    import xxhash
    import zstandard

    compress = zstandard.ZstdCompressor(level=LEVEL, write_content_size=True).compress
    table, names, size = [], [], 0

    def frame(data: bytes) -> None:
        packed = compress(data)
        out.write(packed)
        table.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    for doc_id, data in documents:
        frame(data)
        names.append(_NO_ID if doc_id is None else doc_id)
        size += len(data)
    frame(kind.encode() + np.array(names, "<i8").tobytes())
    entries = np.array(table, "<u4").tobytes()
    # Descriptor 0x80: the entries carry checksums.
    out.write(struct.pack("<II", _SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(table), 0x80, _SEEKABLE))
    return len(names), size // np.dtype(kind).itemsize


def read_frames(file, wanted: set[int] | None = None) -> Iterator[tuple[int | None, np.ndarray]]:
    """Id and ids of the documents of a file, or of those wanted only; checksums are checked."""
    import xxhash
    import zstandard

    total = file.size()
    count, _, magic = struct.unpack("<IBI", _read(file, total - 9, 9))
    if magic != _SEEKABLE:
        raise ValueError("not a file of seekable frames")
    table = np.frombuffer(_read(file, total - 9 - 12 * count, 12 * count), "<u4").reshape(-1, 3)
    ends = np.cumsum(table[:, 0], dtype=np.int64)
    decompress = zstandard.ZstdDecompressor().decompress

    def frame(i: int) -> bytes:
        data = decompress(_read(file, int(ends[i] - table[i, 0]), int(table[i, 0])))
        if len(data) != table[i, 1] or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != table[i, 2]:
            raise ValueError(f"frame {i} is damaged")
        return data

    names = frame(count - 1)
    kind = names[:3].decode()
    for i, doc_id in enumerate(np.frombuffer(names[3:], "<i8").tolist()):
        if wanted is None or doc_id in wanted:
            yield None if doc_id == _NO_ID else doc_id, np.frombuffer(frame(i), kind)


def _read(file, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int, folder: str) -> DataFrame:
    """Encode all documents into files under ``folder``; columns number, path, documents, tokens, start."""
    shared, key = docs.sparkSession.sparkContext.broadcast(tokenizer_json), zlib.crc32(tokenizer_json.encode())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = built_once("encoder", key, lambda: WordEncoder(shared.value))
        end = np.array([end_id], encode.kind).tobytes()
        number = TaskContext.get().partitionId()
        files, root = pafs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)

        def documents() -> Iterator[tuple[int | None, bytes]]:
            for batch in text_slices(batches, slice_bytes=4 << 20):
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text"))):
                    yield doc_id, ids + end
                # The worker lives on for other jobs, and Arrow would keep the memory of freed arrays.
                pa.default_memory_pool().release_unused()

        name = f"tokens-{number:06d}.zst"
        attempt = f"{root}/.{name}.{uuid.uuid4().hex}"
        with files.open_output_stream(attempt) as out:
            n, tokens = write_frames(out, documents(), encode.kind)
        files.move(attempt, f"{root}/{name}")
        yield pa.record_batch([[number], [f"{folder}/{name}"], [n], [tokens]], names=["number", "path", "documents", "tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    written = (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .mapInArrow(run, "number long, path string, documents long, tokens long").checkpoint())
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_digests(files: DataFrame) -> DataFrame:
    """Columns doc_id, start, n_tokens, ids_crc32 of every document in the files.

    ``start`` counts the ids of all documents before it; the checksum covers
    the ids as little-endian unsigned 32-bit numbers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                system, name = pafs.FileSystem.from_uri(path)
                with system.open_input_file(name) as file:
                    found = []
                    for doc_id, ids in read_frames(file):
                        found.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4"))))
                        start += len(ids)
                        if len(found) == 10_000:
                            yield _digests(found)
                            found = []
                    yield _digests(found)

    # As many tasks as wrote the files: left to itself, Spark would put this short list into one.
    return (files.select("path", "start", "number").repartition(max(1, files.count()), "number").select("path", "start")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])
