import hashlib
import random
from collections import defaultdict

import numpy as np

from loglens.llm.prefix_trie import PerfectHash, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_force(rows, others=()):
    turns = defaultdict(list, {c: [] for c in others})
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(set), defaultdict(list)
    for conv in sorted(turns):
        path = tuple(t[2:] for t in sorted(turns[conv]))
        for d in range(len(path) + 1):
            members[path[:d]].add(conv)
        ends[path].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * len(node[-1][1] if node else "")
    return sorted((min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]), leaves[n],
                   saved[n], hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members)


def conversations(draw, count):
    """Made-up turns that often begin alike, with nulls, repeated rows and equal turn numbers."""
    rows = []
    for conv in range(-3, count):
        length = draw.choice([1, 2, 3, 4, 5, 9])
        for turn in range(length):
            text = draw.choice(["hi", "hi", "hi", "", None, "été", f"t{draw.randrange(9)}"])
            rows.append((conv, draw.choice([turn, turn, turn, None, 1]), ["user", "bot", None][turn % 3], text))
        if draw.random() < .1:
            rows.append(rows[-1])
    return rows


def found(spark, rows, others=None, **options):
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(4)
    others = others and spark.createDataFrame([(c,) for c in others], "conv_id long")
    return sorted(tuple(r) for r in prefix_trie(turns, others, **options).collect())


def test_nodes_equal_brute_force(spark):
    rows = conversations(random.Random(6), 400)
    assert found(spark, rows, [7, 1000, 1001]) == brute_force(rows, [7, 1000, 1001])


def test_long_conversations_are_cut(spark):
    draw = random.Random(7)
    rows = conversations(draw, 60)
    # Two conversations over several shards, alike for 150 turns, and one that ends where they part.
    for conv, length in ((20, 400), (41, 300), (50, 150)):
        rows = [r for r in rows if r[0] != conv]
        rows += [(conv, t, "user", f"turn {t}" if t < 150 else f"{conv} {t}") for t in range(length)]
    assert found(spark, rows, shard_turns=50) == brute_force(rows)


def test_no_conversation(spark):
    assert found(spark, []) == []
    assert found(spark, [(None, 1, "user", "x")]) == []
    assert found(spark, [], [5, 3]) == brute_force([], [5, 3])


def test_perfect_hash_leaves_no_gap():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64))
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(len(keys)))
