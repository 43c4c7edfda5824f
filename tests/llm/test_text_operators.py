"""Text operators against brute-force versions, exact round trips and held-out accuracy, on rows made up here."""

import base64
import gzip
import hashlib
import os
import random
import re
import tempfile
import time
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crease.llm import (
    curve, decontaminate, language_id, licences, line_dedup, line_quality, ngram_join, packing, simple8b, token_files, warc,
)
from crease.llm.common import SLICE_BYTES, shingle_sets, stored, word_hashes
from crease.llm.licence_texts import KNOWN_TEXTS
from crease.llm.tokens import WordCoder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _cell string, src string"


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    base, passage = prose(1, 200).split(), prose(2, 60)
    texts = [" ".join(base), " ".join(base), " ".join([*base[:100], "changed", *base[101:]])]
    texts += [None, "", " \t\n", "one", "one two three", "One  two\nthree", "...", "# $ %", "中文 text مرحبا"]
    texts += [f"{prose(10 + k, 80)}\n{passage}\n{prose(30 + k, 5)}" for k in range(4)]
    texts += ["a b c a b c a b c\n" * 20, prose(3, 9000)]
    made = [(k, text, "en", f"s{k % 3}" if k % 5 else None, None, "x", "y") for k, text in enumerate(texts)]
    return made + [made[0], (None, base[0], None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(text)]
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_word_and_shingle_hashes_follow_the_words(rows):
    texts = [r[1] for r in rows] + ["x" * (SLICE_BYTES + 9), "ab " * SLICE_BYTES, "End of It"]
    hashes, offsets = word_hashes(pa.array(texts, pa.string()).slice(1))
    names = {}
    for text, a, b in zip(texts[1:], offsets, offsets[1:]):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(text)]
        assert len(words) == b - a
        assert all(names.setdefault(w, h) == h for w, h in zip(words, hashes[a:b].tolist()))
    assert len(set(names.values())) == len(names)
    sizes = [len(x) for x in shingle_sets(pa.array([r[1] for r in rows], pa.string()))]
    assert sizes == [len(shingles_of(r[1])) for r in rows]


def test_words_are_encoded_as_in_whole_texts(rows):
    coder = WordCoder(VOCABULARY)
    texts = [r[1] for r in rows] + ["It's DON'T.", "İstanbul, Σας!.. é.", "x<|endoftext|>y <|ENDoftext|>", "12,34. ﬁ क़"]
    for some in (texts, texts[-2:-1], texts[::-1]):
        ids, sizes = coder.encode(pa.array(some, pa.string()))
        want = [coder.full.encode(x or "", add_special_tokens=False).ids for x in some]
        assert sizes.tolist() == [len(x) for x in want] and ids.tolist() == sum(want, [])


@pytest.mark.parametrize("top", [1, 2, 1 << 16, 1 << 40, (1 << 64) - 1])
@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 3000])
def test_simple8b_round_trip(size, top):
    values = np.random.default_rng(size).integers(0, top, size, dtype=np.uint64, endpoint=True)
    assert (simple8b.decode(*simple8b.encode(values), size) == values).all()


def test_token_files_round_trip(spark, docs, nothing, rows):
    coder = WordCoder(VOCABULARY)
    for table, given in ((docs, rows), (nothing, [])):
        path = tempfile.mkdtemp() + "/ids"
        token_files.write_token_files(table, path, VOCABULARY)
        got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
        ids = [r["doc_id"] for r in got]
        assert ids == sorted((r[0] for r in given), key=lambda x: -1 if x is None else x)
        texts, at = {r[0]: r[1] for r in given}, 0
        for r in got:
            want = [*coder.full.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 2]
            assert r["start"] == at and np.frombuffer(r["ids"], "<u4").tolist() == want
            at += len(want)


def test_packing_places_every_id_once(docs, nothing, rows):
    pieces = packing.pack(docs, VOCABULARY, length=64, window=256).collect()
    by_sequence, found = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_sequence[p["sequence_id"]].append(p)
        found[p["doc_id"]].append(p)
        assert len(p["ids"]) == 4 * p["length"]
    for inside in by_sequence.values():
        inside.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in inside] == np.cumsum([0] + [p["length"] for p in inside[:-1]]).tolist()
        assert sum(p["length"] for p in inside) <= 64
    coder = WordCoder(VOCABULARY)
    for k, text in {r[0]: r[1] for r in rows if r[0]}.items():
        ids = b"".join(p["ids"] for p in sorted(found[k], key=lambda p: p["start"]))
        assert np.frombuffer(ids, "<u4").tolist() == [*coder.full.encode(text or "", add_special_tokens=False).ids, 1]
    assert packing.pack(nothing, VOCABULARY).count() == 0


def test_pipeline_returns_the_ids_of_its_sequences(spark, docs, rows):
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").filter("doc_id = 2").orderBy("start").collect()
    want = [*WordCoder(VOCABULARY).full.encode(rows[2][1], add_special_tokens=False).ids, 1]
    assert np.frombuffer(b"".join(p["ids"] for p in pieces), "<u4").tolist() == want


def test_windows_hold_the_target_mixture():
    rng = np.random.default_rng(3)
    queue = np.repeat([0, 1, 2], [3000, 2000, 1000])
    sizes = rng.integers(1, 40, len(queue))
    share = np.bincount(queue, sizes) / sizes.sum()
    order = packing.schedule(sizes, queue, share, np.zeros(3), 2000)
    ends = np.cumsum(sizes[order])
    for a in range(0, int(ends[-1]) - 4000, 2000):
        inside = (ends > a) & (ends <= a + 2000)
        held = np.bincount(queue[order][inside], sizes[order][inside], 3) / sizes[order][inside].sum()
        assert np.abs(held - share).max() < 0.05


def test_mixture_holds_over_many_chunks(spark, monkeypatch):
    monkeypatch.setattr(packing, "_CHUNK_BYTES", 1 << 13)
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    texts = [(k, prose(k, 12), "abbbcccccc"[k % 10]) for k in range(4000)]
    source = {k: name for k, _, name in texts}
    table = spark.createDataFrame(texts, "doc_id long, text string, source string").repartition(3)
    pieces = packing.pack(table, VOCABULARY, length=256, window=4096, weights=weights).collect()
    spans = sorted((p["sequence_id"] * 256 + p["offset"], p["length"], source[p["doc_id"]]) for p in pieces)
    assert [a for a, _, _ in spans] == np.cumsum([0] + [n for _, n, _ in spans[:-1]]).tolist()
    until = max(a for a, _, name in spans if name == "a") // 4096 - 1
    assert until > 4
    held = defaultdict(int)
    for a, n, name in spans:
        held[a // 4096, name] += n
    assert all(abs(held[k, name] / 4096 - part) < 0.05 for k in range(until) for name, part in weights.items())


def test_weights_leave_the_rest_of_a_window_to_other_sources(spark):
    tokens = spark.createDataFrame([("books", 60), ("web", 30), ("code", 10), ("books", 0)], "name string, tokens long")
    share = lambda weights: {r["name"]: round(r["share"], 6) for r in packing._shares(tokens, weights).collect()}
    assert share(None) == {"books": 0.6, "web": 0.3, "code": 0.1}
    assert share({"books": 0.2, "absent": 0.5}) == {"books": 0.2, "web": 0.6, "code": 0.2}
    assert share({"books": 3, "web": 1}) == {"books": 0.75, "web": 0.25, "code": 0}
    assert share({"books": 0.2, "web": 0.1, "code": 0.1}) == {"books": 0.5, "web": 0.25, "code": 0.25}


def test_similar_documents_match_all_pairs(docs, nothing, rows):
    texts = {r[0]: r[1] for r in rows if r[0] is not None}
    sets, parent = {k: shingles_of(t) for k, t in texts.items()}, {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_documents(docs).collect()}
    assert got.pop(None) == (1, None)
    assert got == {k: (len(sets[k]), parent[k]) for k in texts}
    kept = [r["doc_id"] for r in ngram_join.one_of_each_class(docs).collect()]
    assert set(kept) - {None} == set(parent.values())
    assert ngram_join.similar_documents(nothing).count() == 0


@pytest.mark.parametrize("changed", [4, 5])
def test_pages_of_one_template_match_all_pairs(spark, monkeypatch, changed):
    """Pages that share most of their text, of which few pairs are similar enough to link."""
    monkeypatch.setattr(ngram_join, "BLOCK_DOCS", 100)
    rng, template = random.Random(changed), prose(60, 200).split()
    texts = []
    for k in range(1500):
        words = list(template)
        for at in rng.sample(range(200), changed):
            words[at] = f"own{k}x{at}"
        texts.append(" ".join(words))
    numbers = {}
    sets = [np.unique([numbers.setdefault(x, len(numbers)) for x in shingles_of(text)]).astype(np.uint64) for text in texts]
    sizes, shared = np.array([len(x) for x in sets]), ngram_join.shared_shingles(sets)
    assert all(shared[a, b] == len({*sets[a].tolist()} & {*sets[b].tolist()}) for a, b in ((0, 1), (7, 1400), (800, 9)))
    linked, label = 100 * shared >= 75 * (sizes[:, None] + sizes - shared), np.arange(len(texts))
    linked |= np.eye(len(texts), dtype=bool)
    for _ in range(100):
        label = np.where(linked, label, len(label)).min(axis=1)
    assert len({*label.tolist()}) < len(texts) and (changed == 4 or len({*label.tolist()}) > 1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["component_id"] for r in ngram_join.similar_documents(docs).collect()}
    assert got == dict(enumerate(label.tolist()))


@pytest.mark.parametrize("size", range(1, 13))
def test_small_sets_always_share_a_key(size):
    rng = np.random.default_rng(size)
    for shared in range(1, size + 1):
        for other in range(shared, 13):
            if 100 * shared < 75 * (size + other - shared) or min(size, other) > ngram_join.light_size():
                continue
            pool = np.unique(rng.integers(0, 1 << 63, 60).astype(np.uint64))
            a, b = np.sort(pool[:size]), np.sort(np.concatenate([pool[:shared], pool[size : size + other - shared]]))
            keys = [set(ngram_join.candidate_keys(x, ngram_join._minima(x)).tolist()) for x in (a, b)]
            assert keys[0] & keys[1]


def test_benchmark_items_in_documents(spark, docs, nothing):
    item = prose(50, 30)
    long = f"{prose(51, 5000)} {item.upper()} {prose(52, 5000)}"
    most = " ".join([*item.split()[:27], "other", "end"])
    given = spark.createDataFrame([(100, long), (101, most), (102, " ".join(item.split()[:12])), (103, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, prose(53, 40)), (5, item)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.contained_items(given, items).collect()}
    assert found == {(100, 1), (100, 5), (101, 1), (101, 5)}
    assert {r["doc_id"] for r in decontaminate.without_items(given, items).collect()} == {102, 103}
    assert decontaminate.contained_items(docs, items.limit(0)).count() == 0
    assert decontaminate.contained_items(nothing, items).count() == 0


def test_later_documents_lose_common_passages(docs, nothing, rows):
    passage = prose(2, 60)
    got = {r["doc_id"]: r for r in line_dedup.without_repeated_passages(docs).collect()}
    holders = [r[0] for r in rows if r[1] and passage in r[1]]
    assert [passage in got[k]["text"] for k in holders] == [True, False, False, False]
    assert [got[k]["text"].count("\n") for k in holders] == [2, 1, 1, 1]
    assert got[0]["text"] and got[1]["text"] == "" and got[1]["removed_lines"] == 1
    untouched = [r for r in rows if r[0] not in (1, *holders[1:])]
    assert all(got[r[0]]["text"] == r[1] and got[r[0]]["src"] == r[6] for r in untouched)
    assert line_dedup.without_repeated_passages(nothing).count() == 0


def kept_texts(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    return [r["text"] for r in line_dedup.without_repeated_passages(docs, **options).orderBy("doc_id").collect()]


def test_passages_are_found_whatever_documents_share_their_lines(spark):
    a, b = prose(70, 30), prose(71, 30)
    items = "\n".join(f"{k} {prose(300 + k, 1)}" for k in range(40))
    texts = [f"{a}\nx", f"{b}\ny", f"{a}\n{b}", f"{a}\n{b}\nz", f"v\n{items}", f"{items}\nw"]
    assert kept_texts(spark, texts) == [*texts[:3], "z", texts[4], "w"]


def test_passages_held_twice_are_deleted(spark):
    passage = f"{prose(80, 30)}\n{prose(81, 30)}"
    texts = [f"a\n{passage}\nb\n{passage}\nc", f"d\n{passage}\ne", f"f\n{passage}\ng\n{passage}\nh"]
    assert kept_texts(spark, texts) == [texts[0], "d\ne", "f\ng\nh"]


def test_deleted_lines_are_those_of_all_common_runs(spark):
    rng = random.Random(5)
    lines = ["", "a", "b", "c d", "e f g", "h i j k l m"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 14))) for _ in range(60)]
    want = []
    for k, text in enumerate(texts):
        own, gone = text.split("\n"), set()
        for x in range(len(own)):
            for y in range(x + 1, len(own) + 1):
                run = "\n".join(own[x:y])
                if len(run.split()) >= 9 and any(f"\n{run}\n" in f"\n{other}\n" for other in texts[:k]):
                    gone.update(range(x, y))
        want.append("\n".join(line for j, line in enumerate(own) if j not in gone))
    assert want != texts and kept_texts(spark, texts, block_words=9) == want


def test_long_texts_lose_lines_in_linear_time(spark):
    passage, lines = prose(90, 60), "\n".join(f"{k} {k + 1} x" for k in range(100_000))
    texts = ["\n" * 100_000 + passage, "\n" * 100_000 + passage + "\nrest", lines, f"first\n{lines}\nlast"]
    started = time.monotonic()
    assert kept_texts(spark, texts) == [texts[0], "rest", lines, "first\nlast"]
    assert time.monotonic() - started < 60


def test_deleting_lines_keeps_columns_of_any_name(spark):
    names = ["doc_id", "text", "_doc", "version", "removed_lines", "left", "end", "c0"]
    rows = [(k, f"{prose(91, 60)}\n{k}", "a", "b", "c", "d", "e", "f") for k in range(2)]
    got = line_dedup.without_repeated_passages(spark.createDataFrame(rows, names)).orderBy("doc_id")
    assert got.columns == [*names, "removed_lines_"]
    assert [tuple(r) for r in got.collect()] == [(*rows[0], 0), (1, "1", *rows[1][2:], 1)]


def test_alignment_keeps_the_order_of_both():
    rng = random.Random(4)
    for _ in range(500):
        a, b = ([rng.randrange(9) for _ in range(rng.randrange(12))] for _ in range(2))
        found = line_dedup.align(a, b)
        assert all(a[x] == b[y] for x, y in found)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(found, found[1:]))


def test_line_quality_counts(docs, nothing, rows):
    def count(text):
        words, places = words_of(text), defaultdict(list)
        for k in range(len(words) - 2):
            places[tuple(words[k : k + 3])].append(k)
        again = {k + d for at in places.values() if len(at) > 1 for k in at for d in range(3)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again)

    got = line_quality.judge(docs).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        want = count(texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert line_quality.judge(nothing).count() == 0


def test_template_pages_are_rejected(spark):
    template = prose(60, 60)
    pages = [(k, f"{template}\n{prose(100 + k, 12)}", "host") for k in range(40)] + [(50 + k, prose(200 + k, 70), "host") for k in range(40)]
    pages += [(100 + k, prose(7, 80), "other") for k in range(40)]
    got = {r["doc_id"]: r["kept"] for r in line_quality.judge(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()}
    assert not any(got[k] for k in range(40)) and all(kept for k, kept in got.items() if k >= 50)


def test_verdicts_follow_from_the_text_without_template_lines(spark):
    rng = random.Random(6)
    menu = [f"{prose(400 + k, 9)} {k}" for k in range(40)]
    pages = []
    for k in range(150):
        own = [prose(1000 + 20 * k + j, 12) for j in range(rng.randint(3, 6))]
        lines = own + rng.choices(menu, k=rng.randrange(40)) + [""]
        rng.shuffle(lines)
        pages.append((k, "\n".join(lines), rng.choice(["a", None]), "x"))
    pages += [pages[0], (None, pages[1][1], "a", "x"), (900, None, "a", "x"), (901, "", None, "x")]
    texts, hosts = defaultdict(lambda: defaultdict(set)), defaultdict(set)
    normal = lambda line: re.sub("[0-9]+", "0", line).lower().strip(" ")
    for _, text, host, _ in pages:
        hosts[host].add(text)
        for line in (text or "").split("\n"):
            texts[host][normal(line)].add(text)
    limit = {host: max(line_quality.LINE_TEXTS, line_quality.LINE_SHARE * len(found)) for host, found in hosts.items()}
    common = lambda line, host: bool(words_of(line)) and len(texts[host][normal(line)]) > limit[host]
    clean = [text and "\n".join(x for x in text.split("\n") if not common(x, host)) for _, text, host, _ in pages]
    docs = spark.createDataFrame(pages, "doc_id long, text string, source string, version string").repartition(3)
    got = line_quality.without_template_lines(docs).collect()
    key = lambda pair: (pair[0] is None, pair[0] or 0, pair[1] or "")
    assert sorted(((r["doc_id"], r["text"]) for r in got), key=key) == sorted(zip((p[0] for p in pages), clean), key=key)
    shares = {p[0]: sum(len(x) for x in (p[1] or "").split("\n") if not common(x, p[2])) + (p[1] or "").count("\n") for p in pages}
    verdicts = line_quality.judge(docs).collect()
    assert len(verdicts) == len(pages) and {r["kept"] for r in verdicts if not r["base_failed"]} == {True, False}
    for r in verdicts:
        text = next(p[1] for p in pages if p[0] == r["doc_id"]) or ""
        assert r["kept"] == (not r["base_failed"] and shares[r["doc_id"]] >= line_quality.MIN_REMAINING * len(text))


def test_licences_whatever_their_holder(spark, nothing):
    mit = KNOWN_TEXTS[0][1]
    texts = [
        mit.replace("\n\n", "\n\nCopyright (c) 2020 A Person\n\n", 1), mit.upper().replace("\n", "  "), mit + " More.", None, "",
        "Some text.\nReleased under the MIT Licence\nMore text.",
    ]
    given = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in licences.licensed_documents(given, licences.known_digests(spark)).collect()}
    assert [got[k]["licence"] for k in range(6)] == ["MIT", "MIT", None, None, None, None]
    assert got[5]["notices"] == ["MIT"] and got[3]["digest"] is None and got[4]["notices"] == []
    assert licences.licensed_documents(nothing, licences.known_digests(spark)).count() == 0


def test_long_licences_and_usual_notices(spark):
    folder = Path(licences.__file__).with_name("texts")
    whole = {p.stem: p.read_text() for p in folder.glob("*.txt")}
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"} <= set(whole)
    texts = [(name, [], text) for name, text in whole.items()]
    texts += [(name, [], " ".join(text.split())) for name, text in whole.items() if name in ("MPL-2.0", "CC0-1.0")]
    texts.append(("Apache-2.0", [], whole["Apache-2.0"].split("   APPENDIX")[0]))
    apache = whole["Apache-2.0"].split("[name of copyright owner]\n")[1]
    gnu = whole["GPL-3.0-only"].split("<name of author>\n")[1].split("This program is distributed")[0]
    texts += [(None, found, f"Some words.\n\n{text}\n\nMore words.") for found, text in [
        (["Apache-2.0"], apache), (["GPL-3.0-or-later"], gnu), (["GPL-3.0-or-later"], re.sub("(?m)^ *", " * ", gnu)),
        (["GPL-3.0-only"], "This program is distributed under the terms of the GNU GPL v3."), (["GPL-2.0-or-later"], "License: GPL-2.0+"),
        (["MIT"], "// SPDX-License-Identifier: MIT"), (["CC-BY-NC-4.0"], "The text is available under a Creative Commons Attribution-NonCommercial 4.0 International License."),
        (["MPL-2.0"], "Licensed under the Mozilla Public License 2.0"), ([], "Licensed under the terms that we agreed."),
    ]]
    given = spark.createDataFrame([(k, text) for k, (_, _, text) in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in licences.licensed_documents(given, licences.known_digests(spark)).collect()}
    assert [got[k]["licence"] for k in range(len(texts))] == [name for name, _, _ in texts]
    assert [got[k]["notices"] for k, t in enumerate(texts) if t[0] is None] == [found for name, found, _ in texts if name is None]


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    places = curve.hilbert_index(list(cells.T), 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_hold_every_row(spark, docs, nothing, rows):
    for table, n in ((docs, len(rows)), (nothing, 0)):
        path = tempfile.mkdtemp() + "/curve"
        curve.write_curve(table, path, ["source", "lang", "doc_id"])
        got = curve.read_shards(spark, path, 4).collect()
        slots = defaultdict(list)
        for r in got:
            slots[r["shard"]].append(r["slot"])
        assert len(got) == n and all(sorted(x) == list(range(len(x))) for x in slots.values())
        assert not n or max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_shards_keep_columns_of_their_own_names(spark):
    names = ["doc_id", "shard", "slot", "curve", "_cell", "text"]
    rows = [(k, f"a{k}", f"b{k}", f"c{k}", f"d{k}", "t") for k in range(9)]
    path = tempfile.mkdtemp() + "/curve"
    curve.write_curve(spark.createDataFrame(rows, names), path, ["shard", "curve"])
    got = curve.read_shards(spark, path, 3)
    assert got.columns == [*names, "shard_", "slot_"]
    assert sorted(tuple(r)[:6] for r in got.collect()) == rows


def test_a_filter_on_any_dimension_skips_files(spark):
    rng = random.Random(8)
    rows = [(k, rng.randrange(1000), rng.randrange(1000)) for k in range(20_000)]
    path = tempfile.mkdtemp() + "/curve"
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before, partitions = spark.conf.get(coalesce), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(coalesce, "false")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        curve.write_curve(spark.createDataFrame(rows, "doc_id long, x long, y long"), path, ["x", "y"])
    finally:
        spark.conf.set(coalesce, before)
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    files = [pq.ParquetFile(p).metadata.row_group(0) for p in Path(path).glob("*.parquet")]
    assert len(files) > 50
    for column in (1, 2):
        ranges = [(f.column(column).statistics.min, f.column(column).statistics.max) for f in files]
        assert sum(low <= 500 <= high for low, high in ranges) < len(files) / 3


def test_archives_round_trip(spark):
    same = "<p>" + "same " * 40
    pages = [(k, f"http://a.example/{k}", same) for k in (7, 5, 6)] + [(1, None, None), (2, "x y", "tiny"), (3, "u", "tiny"), (None, "n", same), (4, "u", "é" * 300)]
    path = tempfile.mkdtemp() + "/warc"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r["record_id"]: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        r, payload = got[f"<urn:page:{page_id}>"], (html or "").encode()
        revisit = page_id in (6, 7)
        assert r["record_type"] == ("revisit" if revisit else "response") and r["payload_bytes"] == len(payload)
        assert r["refers_to"] == ("<urn:page:5>" if revisit else None)
        assert revisit or (r["digest_ok"] and bytes(r["payload"]) == payload)


def test_archive_reader_reports_damage():
    member = warc.record(1, "u", b"payload", None, "1970-01-01T00:00:00Z")
    assert len(list(warc.read_records(memoryview(member + member)))) == 2
    with pytest.raises((ValueError, zlib.error)):
        list(warc.read_records(memoryview(member[:-20])))


def test_a_repeated_page_with_another_text_is_no_revisit(spark):
    same, other = "<p>" + "same " * 40, "<p>" + "other " * 40
    pages = [(1, "u", same), (2, "u", same), (2, "u", other), (2, "u", same)]
    path = tempfile.mkdtemp() + "/warc"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = sorted((r["record_type"], bytes(r["payload"] or b"").decode()) for r in warc.read_archives(spark, path).collect())
    assert got == [("response", other), ("response", same), ("revisit", ""), ("revisit", "")]
    path = tempfile.mkdtemp() + "/warc"
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0


def test_archives_of_other_crawlers():
    # Records made up for this test, as crawlers write them.
    def member(kind, block, *fields):
        head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:{kind}>", *fields, f"Content-Length: {len(block)}"]
        return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    http = "Content-Type: application/http; msgtype=response"
    base32 = lambda data: base64.b32encode(hashlib.sha1(data).digest()).decode()
    message = b"HTTP/1.1 200 OK\r\nServer:x\r\nodd line\r\n\r\nbody"
    archive = b"".join([
        member("warcinfo", b"software: x\r\n", "Content-Type: application/warc-fields"),
        member("request", b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n", "Content-Type: application/http;msgtype=request"),
        member("response", message, http, f"WARC-Payload-Digest: sha1:{base32(b'body')}", "WARC-Target-URI: http://a.example/\r\n  page"),
        member("response", message, http),
        member("response", message, http, f"WARC-Payload-Digest: sha1:{base32(b'other')}"),
        member("response", message, http, f"WARC-Block-Digest: sha1:{base32(message)}", "WARC-Payload-Digest: unknown:1"),
        member("metadata", b"fetchTimeMs: 5", "Content-Type: application/warc-fields"),
        member("revisit", b"HTTP/1.1 200 OK\r\n\r\n", http, "WARC-Refers-To: <urn:response>"),
        member("revisit", b""),
    ])
    got = list(warc.read_records(memoryview(archive)))
    assert [r["payload"] for r in got] == [b"software: x\r\n", b"", b"body", b"body", b"body", b"body", b"fetchTimeMs: 5", None, None]
    assert [r["digest_ok"] for r in got] == [None, None, True, None, False, True, None, None, None]
    assert got[2]["payload_digest"] == f"sha1:{hashlib.sha1(b'body').hexdigest()}" and got[2]["target_uri"] == "http://a.example/ page"
    assert [r["payload_bytes"] for r in got[-2:]] == [None, None]


def test_languages_of_held_out_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    model = language_id.train(docs.filter(~language_id.held_out()))
    found = language_id.predicted_languages(docs.filter(language_id.held_out()), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    assert model.predict([None, "", "12 !", "..."])[0] == ["und"] * 4
    assert language_id.KernelClassifier([], []).predict(["text"])[0] == ["und"]


def test_near_duplicates_read_the_documents_twice(spark, tmp_path, monkeypatch):
    """Once for the sketches, once for the texts of documents that share a list with others."""
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words), " ".join([*words[:-1], "other"]), " ".join(reversed(words))]
    folder = str(tmp_path / "docs")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(folder)
    reads = []

    def noted(df, name, *args, **options):
        if any(folder in file for file in df.inputFiles()):
            reads.append(name)
        return stored(df, name, *args, **options)

    monkeypatch.setattr(ngram_join, "stored", noted)
    found = ngram_join.similar_documents(spark.read.parquet(folder))
    assert {r.doc_id: r.component_id for r in found.collect()} == {0: 0, 1: 0, 2: 2}
    assert reads == ["ngram-sketches", "ngram-texts"]
