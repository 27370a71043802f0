"""Exact, near, line and repeated-string deduplication against brute force."""

import hashlib
import random
import re
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.config import run_folder
from loglens.llm import digests, lines, near_copies, repeats
from loglens.llm.components import connected_components


def prose(draw, n, words=400):
    return " ".join(f"w{draw.randrange(words)}" for _ in range(n))


def open_index(spark):
    return digests.open_index(spark, f"digests_{uuid.uuid4().hex}", run_folder(spark, "index"), 4)


def test_exact_copies_keep_the_largest_id(spark, make_docs):
    texts = ["Same", "same", "SAME", "Été", "été", "other", None, ""]
    got = {r.doc_id: r for r in digests.deduplicate(make_docs(texts), open_index(spark)).collect()}
    fold = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    for i, text in enumerate(fold):
        group = [j for j, other in enumerate(fold) if other == text]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(group), len(group), i == max(group))
        assert bytes(got[i].digest) == hashlib.sha256(text.encode()).digest()


def test_index_remembers_earlier_batches(spark, make_docs):
    index = open_index(spark)
    digests.deduplicate(make_docs(["a", "b"]), index)
    second = {r.doc_id: r for r in digests.deduplicate(make_docs(["B", "c", "c"], first_id=10), index).collect()}
    assert (second[10].keep_id, second[10].kept) == (1, False)
    assert [second[i].kept for i in (11, 12)] == [False, True]
    assert spark.table(index).count() == 3


def test_exact_copies_of_odd_rows(spark, odd_docs, no_docs):
    found = digests.deduplicate(odd_docs, open_index(spark)).collect()
    assert len(found) == 14
    kept = Counter(bytes(r.digest) for r in found if r.kept)
    assert set(kept.values()) == {1} and len(kept) == len({bytes(r.digest) for r in found})
    assert digests.deduplicate(no_docs, open_index(spark)).count() == 0


def brute_removed(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        out.append((len(d), int(gone.sum()), bytes(np.frombuffer(d, np.uint8)[~gone])))
    return out


@pytest.mark.parametrize("hot", [4000, 3])
def test_repeated_strings_match_brute_force(make_docs, hot):
    draw = random.Random(1)
    shared = [prose(draw, 40) for _ in range(3)]
    texts = [prose(draw, draw.randrange(120)) + draw.choice(["", " ", "é"]) + draw.choice([*shared, shared[0][5:], ""])
             + prose(draw, draw.randrange(30)) for _ in range(40)]
    texts += [texts[0], texts[0][:90], "ab" * 300, "é" * 200, None, "", "x" * 99]
    got = {r.doc_id: r for r in repeats.remove_repeats(make_docs(texts), length=100, hot=hot, block_bytes=3000).collect()}
    for i, (n, removed, kept) in enumerate(brute_removed(texts, 100)):
        assert (got[i].n_bytes, got[i].n_removed, bytes(got[i].kept)) == (n, removed, kept), i
        gone = got[i].n_removed
        assert (got[i].n_spans == 0) == (gone == 0)


def test_repeated_strings_of_odd_rows(odd_docs, no_docs):
    found = repeats.remove_repeats(odd_docs.withColumn("block", F.lit(1)).withColumn("n_bytes", F.lit("x"))).collect()
    assert len(found) == 14
    assert {r.doc_id for r in found if r.n_removed} == {6, 7, 9}
    assert repeats.remove_repeats(no_docs).count() == 0


def test_merged_transforms_sort_all_suffixes():
    draw = random.Random(3)
    text = np.array([draw.randrange(1, 4) for _ in range(300)] + [0])
    n, depth = len(text), 8
    bounds = [0, 90, 200, n]
    shards = []
    for low, high in zip(bounds, bounds[1:]):
        place = np.arange(low, high)
        previous = np.where(place > low, place, high) - 1
        shards.append(repeats.transform(place, text[previous], previous - low, depth))
    places, common = repeats.merge(shards, depth)

    def suffix(i):
        low, high = next((a, b) for a, b in zip(bounds, bounds[1:]) if a <= i < b)
        ring = [*text[i:high], *text[low:high], *text[low:high]]
        return ring[:depth]

    order = [suffix(i) for i in places]
    assert order == sorted(order)
    for before, after, length in zip(order, order[1:], common[1:]):
        equal = next((k for k in range(depth) if before[k] != after[k]), depth)
        assert length == equal


def brute_groups(texts, words, percent):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i:i + words]) for i in range(max(len(found) - words + 1, 1))} if found else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [len(s) for s in sets], group


def test_shingles_are_sorted_and_distinct():
    draw = random.Random(4)
    texts = ["", " \n", "one", "One two", "a a a a a a", "a b a b a b a b", prose(draw, 300, 4), prose(draw, 300)]
    for text, size in zip(texts, brute_groups(texts, 3, 85)[0]):
        found = near_copies.shingles(text, 3)
        assert found.dtype == np.uint64 and len(found) == size and np.array_equal(found, np.unique(found))
    assert np.array_equal(near_copies.shingles("A b\tc d", 3), near_copies.shingles("a B c  d", 3))


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_near_copies_match_brute_force(make_docs, words, percent, monkeypatch):
    monkeypatch.setattr(near_copies, "SHARD", 12)
    draw = random.Random(words)
    texts = []
    for size in (4, 9, 30, 120):
        original = prose(draw, size).split()
        for _ in range(25):
            copy = list(original)
            for _ in range(draw.randrange(0, 2 + size // 25)):
                copy[draw.randrange(len(copy))] = f"n{draw.randrange(50)}"
            texts.append(" ".join(copy))
    texts += [prose(draw, 60) for _ in range(20)] + ["One", "one", "one two", "ONE\x0btwo", "", None, "  "]
    numbered = make_docs(texts).select(F.col("doc_id").alias("row"), "doc_id", "text")
    got = {r.doc_id: r for r in near_copies.near_copy_groups(numbered, words, percent).collect()}
    sizes, groups = brute_groups(texts, words, percent)
    assert [got[i].n_shingles for i in range(len(texts))] == sizes
    assert [got[i].component_id for i in range(len(texts))] == groups
    assert all(got[i].stays == (i == g) for i, g in enumerate(groups))


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    kept = near_copies.drop_near_copies(odd_docs.withColumn("row", F.lit("mine")).withColumn("component", F.lit(0)))
    assert kept.columns == [*odd_docs.columns, "row", "component"]
    texts = Counter(r.text for r in kept.collect())
    assert texts["one line"] == 1 and texts["no id"] == 1 and texts[None] == 2
    assert sum(n for t, n in texts.items() if t and len(t) > 5000) == 1
    assert near_copies.drop_near_copies(no_docs).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (300, 200), (200, 250)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)} | {200: 200, 250: 200, 300: 200}
    assert got == want


def brute_lines(texts):
    first, gone = {}, defaultdict(set)
    for i, text in enumerate(texts):
        rows = [line.strip() for line in (text or "").split("\n")]
        for at in range(max(len(rows) - 2, 1)):
            window = tuple(rows[at:at + 3])
            if any(window) and first.setdefault(window, (i, at)) != (i, at):
                gone[i] |= {at, at + 1, at + 2}
    return [None if t is None else "\n".join(line for j, line in enumerate(t.split("\n")) if j not in gone[i])
            for i, t in enumerate(texts)]


def test_repeated_lines_match_brute_force(make_docs):
    draw = random.Random(2)
    texts = ["\n".join(draw.choice(["a", "b ", "c", "d", "e", "", " f"]) + str(draw.randrange(2)) * draw.randrange(2)
                       for _ in range(draw.randrange(1, 14))) for _ in range(60)] + ["\n\n\n\n", "\n\n\n\n", None, ""]
    got = {r.doc_id: r.text for r in lines.remove_repeated_lines(make_docs(texts)).collect()}
    assert [got[i] for i in range(len(texts))] == brute_lines(texts)


def test_copies_of_short_documents_go(make_docs):
    texts = ["a long single line", "one\ntwo", " a long single line", "one\ntwo", "one", "one\ntwo\nthree"]
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in lines.remove_repeated_lines(make_docs(texts)).collect()}
    assert got == {0: (texts[0], 1, 0), 1: (texts[1], 2, 0), 2: ("", 1, 1), 3: ("", 2, 2), 4: ("one", 1, 0), 5: (texts[5], 3, 0)}


def test_repeated_lines_of_odd_rows(odd_docs, no_docs):
    named = odd_docs.withColumn("row", F.lit(5)).withColumn("n_lines", F.lit("old"))
    found = lines.remove_repeated_lines(named)
    assert found.columns == [*odd_docs.columns, "row", "n_lines", "n_removed"]
    by_id = {r.doc_id: r for r in found.where("doc_id > 1").collect()}
    assert by_id[8].text == "a\nb\nc" and by_id[8].n_removed == 3
    assert by_id[2].text is None and by_id[2].n_lines == 0
    assert found.count() == 14 and lines.remove_repeated_lines(no_docs).count() == 0
