"""Repeated text, the tree of conversations and the manifest of hashes, against plain versions of each."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsekit.llm import merkle, prefix_tree, repetition


def longest_repeats(tokens):
    n, found = len(tokens), [0] * len(tokens)
    for i in range(n):
        for j in range(n):
            shared = 0
            while i != j and max(i, j) + shared < n and tokens[i + shared] == tokens[j + shared]:
                shared += 1
            found[i] = max(found[i], shared)
    return found


def test_longest_repeats_match_brute_force():
    draw = np.random.default_rng(0)
    for _ in range(150):
        tokens = draw.integers(0, draw.integers(1, 6), draw.integers(0, 40))
        assert repetition.repeat_lengths(tokens).tolist() == longest_repeats(tokens.tolist())


def test_repeated_text_is_counted_within_each_document(spark):
    draw = random.Random(3)
    passage = [f"p{i}" for i in range(30)]
    plain = [f"w{i}" for i in range(300)]
    texts = {
        0: " ".join(plain),
        1: " ".join(plain),  # equal to another document, which is no repeat
        2: " ".join([*plain[:100], *passage, *plain[100:], *passage, "#|é"]),
        3: " ".join(["be"] * 5000),
        4: "one line here\n\n \none line here\r\none line here",
        5: "",
        6: None,
        7: " ".join(draw.choice("ab") for _ in range(60)),
        8: " ".join([*plain, *plain[:101]]),
    }
    rows = spark.createDataFrame([(i, t, -1) for i, t in texts.items()], "doc_id long, text string, n_words int")
    found = repetition.find_repeats(rows).withColumn("kept", repetition.is_kept())
    got = {r.doc_id: r for r in found.collect()}
    assert found.columns.count("n_words") == 1
    for i, text in texts.items():
        words = (text or "").split()
        windows = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        repeated = {k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(j, j + 3)} if i != 3 else set(range(5000))
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), len("".join(words)), len(repeated))
    assert [(x.start, x.words) for x in got[2].repeats] == [(100, 30), (330, 30)]
    assert (got[2].covered_words, got[2].longest_repeat, got[2].n_symbols) == (60, 30, 2)
    assert got[4].n_dup_lines == 1 and got[3].longest_repeat == 4999  # the line that ends in a carriage return differs
    assert {i for i, r in got.items() if r.kept} == {0, 1, 2}
    assert repetition.find_repeats(rows.where("false")).count() == 0


def plain_tree(conversations):
    """Every beginning with the numbers of its node; ``conversations`` has lists of (role, text)."""
    members, below = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    for node in members:
        if node:
            below.setdefault(node[:-1], []).append(node)
    rows, leaves, saved = [], {}, {}
    for node in sorted(members, key=len, reverse=True):
        children, own = below.get(node, []), members[node]
        leaves[node] = sum(leaves[x] for x in children) or 1
        saved[node] = sum(saved[x] for x in children) + (len(own) - 1) * (len(node[-1][1].split()) if node else 0)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        rows.append((min(own), len(node), above, len(own), len(children), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("block_rows", [1, 7, 50_000])
def test_tree_of_conversations_matches_brute_force(spark, block_rows):
    draw = random.Random(block_rows)
    # Made-up turns from few different ones, so that many conversations begin alike.
    chats = {i: [(draw.choice(["user", ""]), "so " * draw.randint(0, 2)) for _ in range(draw.randint(0, 5))] for i in draw.sample(range(-500, 5000), 250)}
    chats |= {10_000 + i: [("user", "the same first turn"), ("user", str(i % 2))] for i in range(1500)}
    turns = [(i, None if at == 0 else at, role or None, text or None, 0) for i, own in chats.items() for at, (role, text) in enumerate(own)]
    rows = spark.createDataFrame([*turns, (None, 1, "user", "no id", 0)], "conv_id long, turn long, role string, text string, n long")
    ids = spark.createDataFrame([(i,) for i in [*chats, *chats]] + [(None,)], "conv_id long")
    got = prefix_tree.build_tree(rows.repartition(5), ids, block_rows)
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_tree(chats)


def test_no_conversations_have_no_tree(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree.build_tree(rows).count() == 0


def joined_hash(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(leaves, passed, own):
    """Hashes runs of 16 up to one root; notes in ``passed`` the siblings on the way of leaf ``own``."""
    while len(leaves) > 1:
        run = leaves[own // 16 * 16 : own // 16 * 16 + 16]
        passed.append((run[: own % 16], run[own % 16 + 1 :]))
        leaves, own = [joined_hash(leaves[i : i + 16]) for i in range(0, len(leaves), 16)], own // 16
    return leaves[0]


def test_manifest_matches_plain_hashing_and_finds_changes(spark):
    sources = [None] * 17 + [""] + ["é"] * 300 + ["b"] * 16 + [f"s{i}" for i in range(20)]
    documents = [(1000 - i, source, None if i % 3 else "x", i, None if i % 7 == 0 else f"Text {i}") for i, source in enumerate(sources)]
    rows = spark.createDataFrame(documents, "doc_id long, source string, lang string, n_chars long, text string")
    changed = rows.where("doc_id <> 999").withColumn("text", F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text")))
    got = {r.doc_id: r for r in merkle.check_documents(merkle.write_manifest(rows), changed).collect()}

    def leaf(row, text):
        values = [row[0], row[1], row[2], row[3], text]
        return joined_hash("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)

    order = sorted(set(sources), key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted(d for d in documents if d[1] == s) for s in order] if None not in order else [sorted((d for d in documents if d[1] == s), key=lambda d: d[0]) for s in order]
    hashes = [[leaf(d, d[4]) for d in group] for group in groups]
    subroots = [plain_root(own, [], 0) for own in hashes]
    root = plain_root(subroots, [], 0)
    for number, group in enumerate(groups):
        for place, row in enumerate(group):
            passed = []
            plain_root(hashes[number], passed, place)
            plain_root(subroots, passed, number)
            folded = leaf(row, row[4].lower() if row[4] and row[0] % 5 == 0 else row[4])
            for before, after in passed:
                folded = joined_hash([*before, folded, *after])
            folded = None if row[0] == 999 else folded
            proof = joined_hash(h for before, after in passed for h in (*before, *after))
            assert tuple(got[row[0]]) == (row[0], hashes[number][place], subroots[number], root, proof, folded, folded == root)


def test_manifest_of_one_of_none_and_of_repeated_documents(spark):
    kind = "doc_id long, source string, lang string, n_chars long, text string"
    one = spark.createDataFrame([(1, "a", "x", 1, "t")], kind)
    row = merkle.check_documents(merkle.write_manifest(one), one).first()
    assert row.verified and row.leaf == row.subroot == row.root == row.folded_root
    assert merkle.check_documents(merkle.write_manifest(one.where("false")), one).count() == 0
    same = spark.createDataFrame([(1, "a", "x", 1, "t")] * 3 + [(1, "a", "x", 1, "u"), (None, None, None, None, None)] * 2, kind)
    assert [r.verified for r in merkle.check_documents(merkle.write_manifest(same), same).collect()] == [True] * 7
