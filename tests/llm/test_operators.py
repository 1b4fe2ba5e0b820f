"""Training-data operators against brute force, on small made-up rows."""

from __future__ import annotations

import gc
import io
import os
import re
import textwrap
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cartlytics.llm import (decontamination, exact_dedup, jobs, licences, mixing, simhash, substring_dedup, texts,
                            token_counts, token_files, toxicity, url_filters)

# Made-up texts: null, empty, blank, odd characters, repeats and one long text.
TEXTS = [None, "", " \t\n", "one", "One two", "a b c d e f g h i j k l m n o p", "x a b c d e f g h i j k l m n o q",
         "a b c d e f g h i j k l m n o p", "r " * 40, "r " * 15, "é ß 日本 <|endoftext|> It's 12", "w" * 3000 + " end", "one"]


@pytest.fixture(scope="module")
def docs(spark):
    jobs.use_checkpoints(spark)
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, 7) for i, t in enumerate(TEXTS)]
    # Extra columns whose names the operators use themselves.
    schema = "doc_id long, text string, lang string, source string, copies int"
    return spark.createDataFrame(rows, schema).repartition(3)


def by_id(rows):
    return {r["doc_id"]: r for r in rows.collect()}


def test_exact_duplicates(docs):
    groups = Counter(t or "" for t in TEXTS)
    last = {t or "": i for i, t in enumerate(TEXTS)}
    found = by_id(exact_dedup.exact_duplicates(docs))
    assert len(found) == len(TEXTS)
    for i, t in enumerate(TEXTS):
        assert (found[i]["keep_id"], found[i]["group_size"]) == (last[t or ""], groups[t or ""])


def test_history_of_earlier_documents(docs):
    history = exact_dedup.build_history(exact_dedup.group_digests(exact_dedup.text_digests(docs.where("doc_id < 6"))))
    found = by_id(exact_dedup.exact_duplicates(docs.where("doc_id >= 6"), history))
    assert found[7]["keep_id"] == 5 and found[12]["keep_id"] == 3 and found[8]["kept"]


def test_perfect_hash_is_minimal():
    digests = np.random.default_rng(1).integers(0, 256, (5000, 32), dtype=np.uint8)
    slots = exact_dedup.slots_of(digests, *exact_dedup.perfect_hash(digests))
    assert sorted(slots.tolist()) == list(range(5000))


def test_repeated_passages(docs):
    first, words = {}, [(t or "").split() for t in TEXTS]
    for i, w in enumerate(words):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    found = by_id(substring_dedup.remove_repeated_passages(docs))
    for i, w in enumerate(words):
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(k, k + 13)}
        assert found[i]["text"] == " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(w), len(gone))


def test_simhash_groups(docs):
    prints = [simhash.fingerprint(t) for t in TEXTS]
    root = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, p in enumerate(prints):
            root[i] = min(root[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= simhash.RADIUS)
    found = by_id(simhash.simhash_groups(docs))
    assert [found[i]["component_id"] for i in range(len(TEXTS))] == root
    assert [found[i]["fingerprint"] for i in range(len(TEXTS))] == [f"{p:016x}" for p in prints]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r[0] for r in kept.collect()) == sorted(set(root))


def test_one_document_of_each_near_duplicate_group_stays(spark):
    jobs.use_checkpoints(spark)
    # Made-up texts under missing and repeated ids.
    a, b, c, d = ("red green blue", "one two three", "north south east", "salt and pepper")
    rows = [(None, a), (None, b), (None, b), (4, b), (7, c), (7, d), (7, d), (3, c), (None, None), (None, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = sorted(((r["doc_id"], r["text"] or "") for r in simhash.drop_near_duplicates(table).collect()), key=str)
    assert kept == sorted([(None, a), (4, b), (3, c), (7, d), (None, "")], key=str)


def test_bit_sliced_links_match_all_pairs():
    rng = np.random.default_rng(2)
    base = rng.integers(-2 ** 62, 2 ** 62, 90)
    prints = np.unique(np.concatenate([base, base ^ (1 << 5), base ^ (1 << 9) ^ (1 << 40), base ^ 7]))
    group = np.sort(rng.integers(0, 3, len(prints)))
    linked = dict(zip(*(x.tolist() for x in simhash._linked(group, prints, 2))))
    near = lambda i, j: (int(prints[i] ^ prints[j]) & (2 ** 64 - 1)).bit_count() <= 2 and group[i] == group[j]
    for i in range(len(prints)):
        for j in range(i):
            if near(i, j):
                assert linked.get(int(prints[i]), int(prints[i])) == linked.get(int(prints[j]), int(prints[j]))


def test_toxicity_learns_words_and_their_forms(spark, docs):
    # Made-up texts; "grubble" stands for an abusive word.
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(list("aeiou") + list("lnrst"), 6))
    rows = [(i, " ".join(word() for _ in range(30)) + (" grubbler" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.drop("toxic"), table.where("doc_id < 400").select("doc_id", "toxic"))
    scores = by_id(model.score(table))
    right = sum((scores[i]["score"] >= toxicity.REJECT_AT) == (i % 5 == 0) for i in range(400, 600))
    assert right >= 196
    assert model.drop_toxic(docs).columns == docs.columns
    assert all(0 <= r["score"] <= 1 for r in model.score(docs).collect())
    empty = toxicity.fit_toxicity(docs.limit(0), table.limit(0).select("doc_id", "toxic"))
    assert len({r["score"] for r in empty.score(docs).collect()}) == 1


def test_ratio_table_holds_every_sequence():
    # More sequences than a table of fixed size would have room for.
    rng = np.random.default_rng(6)
    known = np.unique(rng.integers(1, 1 << 60, 3_000_000))
    table = toxicity.RatioTable(known[::2], np.zeros(len(known[::2]), np.int64), np.arange(len(known[::2]), dtype=np.float32))
    assert (table.find(known[::2], False) == np.arange(len(known[::2]))).all()
    assert np.isnan(table.find(known[1::2], False)).all() and np.isnan(table.find(known[::2], True)).all()


def test_toxicity_is_the_same_with_many_tables(spark, docs, monkeypatch):
    # Made-up texts; "grubble" stands for an abusive word.
    rows = [(i, f"some {i * 7919 % 1000:b} word{chr(97 + i % 26)} {'grubble' if i % 3 == 0 else 'garden'}", int(i % 3 == 0)) for i in range(90)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    fit = lambda: toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    one = fit()
    monkeypatch.setattr(toxicity, "TABLE_ROWS", 60)
    many = fit()
    assert len(one.tables) == 1 and len(many.tables) > 2
    for texts in (docs, table):
        first, second = by_id(one.score(texts)), by_id(many.score(texts))
        assert {i: r["score"] for i, r in second.items()} == pytest.approx({i: r["score"] for i, r in first.items()})
    assert sorted(by_id(many.drop_toxic(docs))) == sorted(by_id(one.drop_toxic(docs)))


def test_piece_counts():
    pieces = {b" a", b" ab", b"bc", b"abc", b" x", b"bcd", b"cde"} | {bytes([b]) for b in range(256)}
    words = [b"abcde", b"a", b"xbcdabc", b"", b"abab" * 50]
    def greedy(word):
        n = 0
        while word:
            word, n = word[max(k for k in range(1, 5) if word[:k] in pieces):], n + 1
        return n
    ends = np.cumsum([len(w) for w in words])
    data = np.frombuffer(b"".join(words), np.uint8)
    counted = token_counts.PieceCounter(pieces).count(data, np.append(0, ends[:-1]), ends)
    assert counted.tolist() == [greedy(b" " + w) for w in words]


def test_token_files_round_trip(spark, docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encode = token_files.WordEncoder(file.read())
    whole = [e.ids for e in encode.whole.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]
    ids = [np.frombuffer(packed, encode.kind).tolist() for packed in encode(pa.array(TEXTS))]
    assert ids == whole
    found, start = by_id(jobs.token_digests(spark, docs)), 0
    for i, expected in enumerate(whole):
        expected = np.array([*expected, 2], "<u4")
        assert tuple(found[i])[1:] == (start, len(expected), zlib.crc32(expected))
        start += len(expected)


def test_words_encoded_together_have_the_ids_of_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encode = token_files.WordEncoder(file.read())
    # Made-up words: the mark between words, marks alone, combining and invisible characters, and over 500 others.
    odd = ["~ a~b ~~", None, "e\u0301 \u0301e \u00a0 \x85x", "\u0130I \u03a3\u03a3 don't", " ".join(f"w{i}~" if i % 7 == 0 else f"v{i}" for i in range(1200))]
    for _ in range(2):
        for text, packed in zip(odd, encode(pa.array(odd)), strict=True):
            assert np.frombuffer(packed, encode.kind).tolist() == encode.whole.encode(text or "", add_special_tokens=False).ids


def test_words_that_differ_in_case_or_stops_are_encoded_once(monkeypatch):
    encode = token_files.WordEncoder(jobs._tokenizer_file(None, "word_bpe_49k.json"))
    encode(pa.array(["treeing . ,"]))
    sent = []
    monkeypatch.setattr(encode, "_pack", lambda texts, *more, pack=encode._pack: sent.extend(texts) or pack(texts, *more))
    # Made-up words: capitals, stops after letters and marks, and letters that only join a mark when small.
    texts = ["Treeing TREEING, treeing.", " it's. -. ... a.,b ,. \u00e9t\u00e9., \u00c9t\u00e9. \u00bboui\u00ab. 12. ", "W\u030a w\u030a. J\u030c,"]
    for text in texts:
        assert np.frombuffer(encode(pa.array([text]))[0], encode.kind).tolist() == encode.whole.encode(text, add_special_tokens=False).ids
    assert not any("treeing" in text.lower() for text in sent)


def test_words_kept_by_the_encoder_take_little_memory(monkeypatch):
    encode = token_files.WordEncoder(jobs._tokenizer_file(None, "word_bpe_49k.json"))
    # Made-up words, all different.
    column = pa.array([" ".join(f"w{i * 7919:x}" for i in range(start, start + 1000)) for start in range(0, 40_000, 1000)])
    gc.collect()
    tracemalloc.start()
    arrow = pa.total_allocated_bytes()
    first = encode(column)
    expected = encode._pack(column.to_pylist())
    assert first == encode(column) == expected
    del first, expected
    gc.collect()
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    tracemalloc.stop()
    assert held < 60 * 40_000
    monkeypatch.setattr(token_files, "CACHED_BYTES", 0)
    assert encode(column) == encode._pack(column.to_pylist())


def colliding_words():
    """Two words of 1,024 letters that any polynomial hash modulo 2^64 takes for the same."""
    flips = [bin(i).count("1") % 2 for i in range(1024)]
    return "".join("ab"[f] for f in flips), "".join("ba"[f] for f in flips)


def test_words_alike_to_polynomial_hashes_stay_apart(spark):
    one, other = colliding_words()
    encode = token_files.WordEncoder(jobs._tokenizer_file(None, "word_bpe_49k.json"))
    assert encode.by_word
    column = pa.array([f"{one} x", f"{other} x", None])
    assert encode(column) == encode._pack([f"{one} x", f"{other} x", ""])
    rows = [(i, " ".join([word, *"abcdefghijkl"])) for i, word in enumerate((one, other, one))]
    found = by_id(substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i]["n_removed"] for i in range(3)] == [0, 0, 13]


def test_frames_are_read_one_by_one():
    class File(io.BytesIO):
        def size(self):
            return len(self.getvalue())
    file = File()
    token_files.write_frames(file, [(4, b"\1\0\2\0"), (None, b""), (9, b"\3\0")], "<u2")
    assert [(i, x.tolist()) for i, x in token_files.read_frames(file)] == [(4, [1, 2]), (None, []), (9, [3])]
    assert [(i, x.tolist()) for i, x in token_files.read_frames(file, {9})] == [(9, [3])]


def test_url_verdicts(spark):
    jobs.use_checkpoints(spark)
    urls = ["http://Foo.Example.net/en/1?q", "https://a.example.net/de/", "x://example.com/de/a#b", "x://m.org/fr/", None, "no url",
            "http://bad.test/", "http://fine.test", "http://example.net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filters.judge_urls(pages, spark.createDataFrame([("bad.test",)], "host string")).orderBy("page_id").collect()
    assert [r["verdict"] for r in rows] == ["allow", "block", "block", "allow", "allow", "allow", "block", "allow", "allow"]
    assert [r["rule"] for r in rows][:5] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", None]


def test_cascade_is_exact(spark):
    jobs.use_checkpoints(spark)
    keys = spark.range(20000).selectExpr("xxhash64(id) key", "id % 7 = 0 listed")
    filters = url_filters.build_cascade(keys.where("listed").select("key"), keys.where("not listed").select("key"))
    rows = keys.toArrow()
    assert len(filters) > 1
    assert (url_filters._passes(rows["key"].to_numpy(), filters) % 2 == 1).tolist() == rows["listed"].to_pylist()


def test_licences(spark):
    mit = licences.KNOWN_LICENCES[0][1]
    rows = [(1, "Copyright (c) 2020 Some One\n\n" + mit.upper().replace(",", " ,")), (2, "words\nreleased under the MIT Licence"), (3, None)]
    found = by_id(licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_licences(spark)))
    assert found[1]["licence"] == "MIT" and found[2]["licence"] is None and found[2]["notices"] == ["MIT"]
    assert found[3]["text_digest"] is None and found[3]["notices"] == []


def test_licences_at_any_line_width(spark):
    # Made-up copyright holders above the real licence texts.
    heads = ["", "Copyright (c) 2020 Some One\n\n", "Copyright Some One and a good many others, all of whom are named in the file AUTHORS\n\n",
             "(c) 2019-2021 Some One\nAll rights reserved.\n\n", "Copyright © Some One\n", "(c) Some One\n\n"]
    rows = []
    for name, text in (("MIT", licences._MIT), ("ISC", licences._ISC)):
        for width in (30, *range(60, 100), 10 ** 6):
            for head in heads:
                flowed = ["\n".join(textwrap.wrap(p, width)) for p in text.split("\n\n")]
                top = head if head.endswith("One\n") else "\n".join(textwrap.fill(line, width) for line in head.split("\n"))
                rows.append((len(rows), top + "\n\n".join(flowed), name))
    table = spark.createDataFrame(rows, "doc_id long, text string, name string")
    found = by_id(licences.scan_licences(table, licences.known_licences(spark)))
    assert [(i, found[i]["licence"]) for i, _, _ in rows] == [(i, name) for i, _, name in rows]


def test_full_licence_texts(spark):
    rows = []
    for name, text in licences.full_texts():
        # As stored, and with every paragraph on one line below a made-up copyright notice.
        flowed = "\n\n".join(" ".join(p.split()) for p in re.split(r"\n\s*\n", text))
        rows += [(len(rows), text, name), (len(rows) + 1, "Copyright (c) 2020 Some One\n\n" + flowed, name)]
    assert {name for _, _, name in rows} >= {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1",
                                             "LGPL-3.0", "MPL-2.0", "Unlicense"}
    table = spark.createDataFrame(rows, "doc_id long, text string, name string")
    found = by_id(licences.scan_licences(table, licences.known_licences(spark)))
    assert [(i, found[i]["licence"]) for i, _, _ in rows] == [(i, name) for i, _, name in rows]


def test_benchmark_items(spark, docs):
    item = "the quick brown fox jumps over the lazy dog near the old river bank today"
    close, far = item.replace("lazy", "lacy").replace("river", "rivr"), item.replace("quick brown fox", "slow red hen")
    rows = [(1, f"before {item.upper()}! after"), (2, "a " * 50 + close), (3, far), (4, None), (5, item[:40])]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(decontamination.contaminated_documents(table, benchmark))
    assert [found[i]["contaminated"] for i in range(1, 6)] == [True, True, False, False, False]
    assert found[1]["distances"] == [0] and found[2]["distances"] == [2]
    assert sorted(r[0] for r in decontamination.drop_contaminated(table, benchmark).collect()) == [3, 4, 5]


def test_short_benchmark_items_are_found_as_whole_words(spark):
    benchmark = spark.createDataFrame([(1, "Two plus two?")], "item_id long, text string")
    rows = [(1, "what is two  plus\ntwo"), (2, "two plus twofold"), (3, "two plis two"), (4, "Two plus two")]
    found = by_id(decontamination.contaminated_documents(spark.createDataFrame(rows, "doc_id long, text string"), benchmark))
    assert [found[i]["contaminated"] for i in range(1, 5)] == [True, False, False, True]


def test_edit_distance():
    def slow(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        return min(row)
    rng = np.random.default_rng(4)
    for _ in range(200):
        item, text = ("".join(rng.choice(list("abc"), n)) for n in rng.integers(1, 30, 2))
        assert decontamination.edit_distance_within(item, text) == slow(item, text)


def test_mix_meets_its_targets(spark):
    jobs.use_checkpoints(spark)
    rng = np.random.default_rng(5)
    rows = [(i, "w " * int(rng.integers(0, 60)), [None, "a", "b", "c"][min(3, i // 40)]) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = by_id(mixing.mix_sources(table))
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    weights, total = {"a": 1, "b": 2, "c": 3, None: 1}, sum(sizes.values())
    target, open_ = {}, set(sizes)
    while True:
        share = (total - sum(target.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if share * weights[s] > 3 * sizes[s]}
        if not full:
            break
        target |= {s: 3 * sizes[s] for s in full}
        open_ -= full
    target |= {s: share * weights[s] for s in open_}
    for source, wanted in target.items():
        own = [r for r in first.values() if r["source"] == source]
        assert own[0]["target"] == pytest.approx(wanted)
        assert sum(r["copies"] * r["size"] for r in own) == pytest.approx(wanted, rel=0.01)
        assert all(0 <= r["copies"] <= 3 for r in own)
    assert by_id(mixing.mix_sources(table)) == first
    assert mixing.repeat_documents(table).count() == sum(r["copies"] for r in first.values())


def test_mix_with_a_source_at_its_cap(spark):
    # Source a can give at most three times its words, and most of its documents have one word.
    rows = [(i, "w" if i % 9 else "w " * 400, "a") for i in range(60)] + [(i, "v " * 50, "b") for i in range(60, 600)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    capped = mixed.where("source = 'a'")
    assert {(r["target"], r["copies"]) for r in capped.collect()} == {(3.0 * capped.first()["source_size"], 3)}
    near = mixed.where("source = 'b'").selectExpr("sum(size * copies) / max(target)").first()[0]
    assert near == pytest.approx(1, rel=0.01)


def test_repeated_documents_keep_columns_of_any_name(spark):
    table = spark.createDataFrame([(1, "a b", "s", 5), (2, "c", "s", 6)], "doc_id long, text string, source string, mixed_copy int")
    assert mixing.repeat_documents(table).columns == table.columns


@pytest.mark.parametrize("run", [exact_dedup.exact_duplicates, substring_dedup.remove_repeated_passages, simhash.simhash_groups,
                                 mixing.mix_sources, lambda d: jobs.token_digests(d.sparkSession, d)])
def test_empty_table(docs, run):
    assert run(docs.limit(0)).count() == 0


def test_word_bounds_at_text_edges():
    data, bounds = texts.utf8(pa.array(["ab c", None, "d", " e\t"]))
    first, last, words = texts.word_bounds(data, bounds)
    assert [bytes(data[a:b]) for a, b in zip(first, last)] == [b"ab", b"c", b"d", b"e"] and words.tolist() == [0, 2, 2, 3, 4]
