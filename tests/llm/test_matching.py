"""Benchmark text, near-duplicates, licences, addresses and archives, against brute force and round trips."""

from __future__ import annotations


import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from pulsekit.llm import contamination, licenses, near_duplicates, urls, vectors, warc
from pulsekit.llm.links import connect
from pulsekit.llm.shingles import ShingleHasher


def sentence(draw, n):
    return [f"w{i}" for i in draw.integers(0, 5000, n)]


def test_benchmark_words_match_brute_force_in_one_block_and_in_many(spark):
    draw = np.random.default_rng(1)
    items = [sentence(draw, n) for n in (20, 13, 30, 5, 0)] + [["be"] * 16]
    texts = [sentence(draw, 200) for _ in range(6)]
    texts[0][50:70] = items[0]
    texts[1][:9] = items[2][4:13]  # too short to be a window
    texts[2][195:200] = items[3]
    texts[3][10:25] = items[2][3:18]
    texts[4] = ["be"] * 400
    documents = [(i, " ".join(t).upper()) for i, t in enumerate(texts)] + [(6, None), (7, ""), (0, " ".join(texts[0]))]
    rows = spark.createDataFrame([(*d, 99) for d in documents], "doc_id long, text string, n_words int")
    benchmark = spark.createDataFrame([(i, "-".join(t)) for i, t in enumerate(items)] + [(8, None), (None, "w1"), (0, " ".join(items[0]))], "item_id long, text string")
    benchmark = benchmark.where("item_id is not null")
    for block_bytes in (1 << 20, 60):
        found = contamination.find_benchmark_text(rows, benchmark, block_bytes=block_bytes)
        got = sorted((r.doc_id, r.n_words, r.hit, sorted(r["items"])) for r in found.withColumn("hit", contamination.hit_words()).collect())
        want = []
        for doc_id, text in documents:
            words, hit, names = (text or "").lower().split(), set(), set()
            for item, own in enumerate(items):
                size = min(13, len(own))
                windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
                for i in range(len(words) - size + 1):
                    if tuple(words[i : i + size]) in windows:
                        hit.update(range(i, i + size))
                        names.add(str(item))
            want.append((doc_id, len(words), len(hit), sorted(names)))
        assert got == sorted(want)


def longest_passages(words, items):
    """Every verbatim match of at least a window that goes on in neither direction, by trying all pairs of places."""
    found = set()
    for name, own in items:
        for i in range(len(words)):
            for k in range(len(own)):
                if words[i] != own[k] or (i and k and words[i - 1] == own[k - 1]):
                    continue
                n = 0
                while i + n < len(words) and k + n < len(own) and words[i + n] == own[k + n]:
                    n += 1
                if n >= min(13, len(own)):
                    found.add((i, name, k, n))
    return found


def test_longest_passages_match_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(6)
    items = [sentence(draw, n) for n in (40, 60, 5, 30)] + [["be"] * 16]
    items[3][5:22] = items[0][10:27]  # two items share a passage
    texts = [sentence(draw, 120) for _ in range(4)] + [["be"] * 60]
    texts[0][20:45], texts[0][45:60] = items[0][5:30], items[1][30:45]  # two passages that touch
    texts[1][100:120] = items[3][4:24]
    texts[2][:5], texts[2][50:110] = items[2], items[1]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(9, None)], "doc_id long, text string")
    named = [(str(i), t) for i, t in enumerate(items)] + [(None, items[2])]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in [*named, named[0]]], "item_id string, text string")
    want = {i: longest_passages(t, named) for i, t in enumerate(texts)} | {9: set()}
    for block_bytes in (1 << 20, 300):
        found = contamination.find_benchmark_text(rows, benchmark, block_bytes=block_bytes).collect()
        assert {r.doc_id: {tuple(p) for p in r.passages} for r in found} == want
        assert sum(len(r.passages) for r in found) == sum(map(len, want.values()))
    monkeypatch.setattr(contamination, "JOINED_AT_ONCE", 7)
    windows = contamination.Windows(benchmark.selectExpr("item_id AS item", "cast(text AS binary) AS text").collect(), 13)
    _, found = windows.search([[w.encode() for w in texts[4]]])
    assert {(i, windows.names[item], k, n) for i, item, k, n in found.T.tolist()} == want[4]


def test_document_links_match_brute_force(spark):
    draw = np.random.default_rng(2)
    texts = [sentence(draw, 150) for _ in range(12)]
    for base in range(4):
        for edits in (1, 2, 3, 6):
            copy = list(texts[base])
            for at in draw.integers(0, 150, edits):
                copy[at] = "changed"
            texts.append(copy)
    texts += [texts[0], texts[0], ["one", "two"], ["one", "two"]]
    shared = sentence(draw, 40)
    texts += [shared + sentence(draw, 200) for _ in range(10)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(900, None), (901, ""), (902, "?!"), (None, "one two")]
    got = {r.doc_id: r for r in near_duplicates.join_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == len(rows)
    sets = [{tuple(t[i : i + 5]) for i in range(max(1, len(t) - 4))} for t in texts]
    linked = [[j for j, b in enumerate(sets) if j != i and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    assert [got[i].n_links for i in range(len(texts))] == [len(x) for x in linked]
    for i, own in enumerate(linked):
        assert all(got[i].class_id == got[j].class_id for j in own) and got[i].class_id <= i
    assert all(got[i].class_id == i and got[i].n_links == 0 for i in (900, 901, 902))


def test_different_texts_under_one_id_all_stay(spark):
    draw = np.random.default_rng(7)
    one, two, three = (" ".join(sentence(draw, 60)) for _ in range(3))
    rows = [(5, one), (5, two), (5, two), (3, one), (9, three), (None, three)]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, one), (5, two), (9, three), (None, three)], key=str)


def test_shingles_of_long_texts_are_hashed_in_parts_alike(monkeypatch):
    words = [b"w%d" % (i % 977) for i in range(3000)]
    whole = ShingleHasher()(words)
    monkeypatch.setattr("pulsekit.llm.shingles.WORDS_AT_ONCE", 100)
    assert np.array_equal(ShingleHasher()(words), whole) and len(np.unique(whole)) == 977


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(40, 24))
    points = np.concatenate([base, np.repeat(base[:10], 8, axis=0) + draw.normal(size=(80, 24)) * 0.12, base[:3]])
    rows = [(i, [float(x) for x in p], i % 2 if i >= 120 else 0) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] + [1.0] * 23]
    rows += [(500 + i, v, 0) for i, v in enumerate(odd)] + [(600, rows[0][1], None)]
    got = {r.vec_id: r for r in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[: len(points)]])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    assert [got[i].n_links for i in range(len(points))] == (near.sum(axis=1) - 1).tolist()
    assert all(got[i].component_id == got[int(j)].component_id for i in range(len(points)) for j in np.flatnonzero(near[i]))
    assert all(r.kept and r.n_links == 0 for i, r in got.items() if i >= 500)


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).select((F.col("id") + 1).alias("a"), F.col("id").alias("b")).union(spark.createDataFrame([(100, 101)], "a long, b long"))
    assert {(r.id, r.component) for r in connect(edges).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_rotation_keeps_lengths_and_is_its_own_inverse():
    rows = np.random.default_rng(5).normal(size=(7, 16))
    assert np.allclose(vectors.hadamard(vectors.hadamard(rows)), rows)


def test_notices_are_found_wherever_they_stand(spark):
    draw = np.random.default_rng(6)
    rows, want = [(0, None), (1, "")], {0: [], 1: []}
    for name, notices in licenses.NOTICES.items():
        for notice in notices:
            before = int(draw.integers(0, 90))
            rows.append((len(rows), " ".join([*sentence(draw, before), f"({notice.upper()})", *sentence(draw, 50)])))
            want[len(rows) - 1] = [(name, before)]
    got = {r.doc_id: list(zip(r.licenses, r.first_words, strict=True)) for r in licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == want


def test_every_copy_of_a_repeated_notice_is_found_at_its_first_word():
    finder = licenses.NoticeFinder(licenses.NOTICES, licenses.BANDS, licenses.CONTAINMENT)
    texts, want = [[b"x"]], [[]]
    for name, notices in licenses.NOTICES.items():
        for notice in (notices[0], max(notices, key=len)):
            words = contamination.words_of(notice.encode())
            for before in (0, 7, 40):
                texts.append([b"w%d" % i for i in range(before)] + words * 5)
                want.append([(before + i * len(words), name) for i in range(5)])
    assert [[(at, name) for at, name, _ in found] for found in finder.find(texts)] == want


def licenses_in(text):
    finder = licenses.NoticeFinder(licenses.NOTICES, licenses.BANDS, licenses.CONTAINMENT)
    return [name for _, name, _ in finder.find([contamination.words_of(text.encode())])[0]]


def test_neighbouring_versions_and_clauses_are_told_apart():
    assert licenses_in("This work is licensed under the GNU General Public License, version 2.") == ["GPL-2.0"]
    assert licenses_in("This work is licensed under the GNU General Public License, version 9.") != ["GPL-3.0"]
    clauses = licenses.full_text("BSD-3-Clause")
    assert licenses_in(clauses) == ["BSD-3-Clause"]
    start, end = clauses.index("3. Neither"), clauses.index("THIS SOFTWARE IS")
    assert licenses_in(clauses[:start] + clauses[end:]) == ["BSD-2-Clause"]


def test_common_short_notices_and_whole_texts_are_known():
    for text, name in {
        "Copyright Jo Doe. All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Licensed under the MIT License": "MIT",
        "it under the terms of the GNU General Public License as published by # the Free Software Foundation; either version 2 of the License, or": "GPL-2.0",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License": "LGPL-2.1",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "Released under CC0": "CC0-1.0", "SPDX-License-Identifier: ISC": "ISC", "Available under the GNU AGPLv3": "AGPL-3.0",
        licenses.full_text("ISC"): "ISC", licenses.full_text("GPL-3.0"): "GPL-3.0",
    }.items():
        assert licenses_in(text) == [name], text


def test_addresses_follow_the_longest_rule_and_else_their_words(spark):
    rules = (urls.Rule("allow", "org/"), urls.Rule("block", "example.org/es/"), urls.Rule("block", "net/bad"))
    # Made-up addresses for the test.
    cases = {
        "http://A.Example.ORG/es/1?q#f": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en": ("example.org", "/en", "org/", "allow"), "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://cheappills.net/bad": ("cheappills.net", "/bad", "net/bad", "block"), "x://cheappills.com/bad": ("cheappills.com", "/bad", None, "block"),
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "cheap pills and cheap things") for i, url in enumerate(cases)], "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_pages(pages, rules).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
    assert urls.split_name("cheappills", {"cheap": 9, "pills": 5, "c": 1}, 15) == ["cheap", "pills"]
    assert urls.judge_pages(pages.where("false"), rules).collect() == []


def test_archives_come_back_whole_and_records_are_found_by_their_place(spark, scratch, monkeypatch):
    pages = [(1, "http://a/", "same"), (2, None, "same"), (3, "http://b/\r\nX: 1", None), (4, "u", ""), (5, "u", "é" * 700_000), (6, "v", "WARC/1.1\r\n\r\n"), (None, "w", "alone")]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{scratch}/archives")
    rows = {r.page_id: r for r in warc.read_archives(index).collect()}
    assert len(rows) == len(pages)
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items() if r.record_type == "revisit"} == {1: ("revisit", 2), 3: ("revisit", 4)}
    for place in index.collect():
        frame = warc.read_frame(place.file, place.frame_start, place.frame_bytes)
        page, payload, end = warc.parse_record(frame, place.offset)
        html = (next(p[2] for p in pages if p[0] == place.page_id) or "").encode()
        assert (page["page_id"], page["payload_bytes"], end - place.offset) == (place.page_id, len(html), place.length)
        assert payload == (b"" if page["record_type"] == "revisit" else html) and page["payload_digest"] == warc.digest_of(html)
        assert (place.frame_start, place.frame_bytes) == warc.read_seek_table(place.file)[place.frame]
    assert warc.read_archives(index.where("false")).collect() == []
