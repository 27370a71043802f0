import random
import re
from collections import Counter, defaultdict

from loglens.llm.collocations import collocations


def brute_force(rows, least, top=2000):
    pieces = defaultdict(list)
    for lang, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        pieces[lang or "und"] += [re.findall(r"[^\x20\x09]+", p) for p in re.split(r"[.,;:!?\x0A-\x0D]", lowered)]
    out = []
    for lang, parts in pieces.items():
        f = Counter(tuple(p[i:i + k]) for p in parts for k in range(1, 6) for i in range(len(p) - k + 1))
        n = sum(len(p) for p in parts)
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= least]
        inside = {tuple(q[i:i + k]) for q in candidates for k in range(2, len(q)) for i in range(len(q) - k + 1)
                  if f[q] >= f[tuple(q[i:i + k])]}
        scored = []
        for p in candidates:
            if p not in inside:
                score, _, left, right = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                            for k in range(1, len(p)))
                scored.append((-score, -f[p], " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def text(draw):
    words = ["the", "The", "of", "New", "york", "été", "x y", "state", "a", "b", "c-d"]
    weights = [9, 2, 7, 3, 3, 2, 1, 2, 4, 4, 1]
    parts = []
    for _ in range(draw.randrange(60)):
        parts.append("New York state of mind" if draw.random() < .1 else draw.choices(words, weights)[0])
        parts.append(draw.choices([" ", "  ", "\t", ". ", ",", "\n", "\x0b"], [30, 2, 2, 2, 1, 1, 1])[0])
    return "".join(parts)


def test_phrases_equal_brute_force(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["en", "en", "en", "fr", None, "und"]), text(draw)) for _ in range(300)]
    rows += [("en", None), (None, None), ("fr", ""), ("de", ",,. "), ("en", "the " * 5000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, word string").repartition(5)
    got = sorted(tuple(r) for r in collocations(docs, least=8).collect())
    assert got == brute_force(rows, 8) and len({r[0] for r in got}) == 3
    assert sorted(tuple(r) for r in collocations(docs, least=8, top=3).collect()) == brute_force(rows, 8, 3)


def test_no_frequent_phrase(spark, no_docs, odd_docs):
    assert collocations(no_docs).count() == 0
    assert collocations(odd_docs, least=10 ** 6).count() == 0
