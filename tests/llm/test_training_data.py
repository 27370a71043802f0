"""Trained operators, nearest neighbours, mixing and packing."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm import language, mixing, neighbours, packing, secrets, suffix_tree
from loglens.llm.queries import SPECIAL_TOKENS, VOCABULARY, document_languages, vocabulary_path

WORDS = {"en": "the of and house water with this other people from".split(),
         "de": "der und die haus wasser mit dieses andere leute über".split(),
         "fr": "le et la maison été avec cette autre gens où".split()}


def sentences(draw, lang, n):
    return " ".join(draw.choice(WORDS[lang]) for _ in range(n))


def test_languages_without_labels(spark, make_docs, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert document_languages(spark, str(tmp_path / "none")).count() == 0
    make_docs(["some text", None], [None, None]).write.parquet(str(tmp_path / "some" / "documents.parquet"))
    found = document_languages(spark, str(tmp_path / "some")).select("lang_pred", "score").collect()
    assert [tuple(r) for r in found] == [("und", 0.0)] * 2


def test_secrets_by_pattern_and_by_model(make_docs):
    # Made-up credentials for the test.
    draw = random.Random(1)
    key = lambda n: "".join(draw.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(n))
    plain = " ".join(sentences(draw, "en", 30) for _ in range(20)) + " responsibilities_of_interchange"
    texts = [f'é {plain} Password: "{key(20)}" x', "token=abc api_key = 'abcdef'", f"id AKIA{'Z9' * 8} " + "ab12" * 6,
             f"{plain} {key(40)} end", plain, None, "", "toKen=token=abcdef ſecret=abcdefgh"]
    models = secrets.MarkovPair.from_samples([key(30) for _ in range(200)], plain.split())
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in secrets.find_secrets(make_docs(texts), models).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        base = [("assign", m.start(), m.end()) for m in re.finditer(
            r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            text) if len(m[2]) >= 6]
        base += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        base += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [s for s in got[i] if s[0] != "markov"] == sorted(base, key=lambda s: (s[1], secrets.KINDS.index(s[0])))
    assert [s[0] for s in got[3]] == ["markov"] and texts[3][got[3][0][1]:got[3][0][2]].isalnum()
    assert got[4] == []


def test_secret_models_train_on_the_corpus(make_docs, odd_docs, no_docs):
    # Made-up credentials for the test.
    draw = random.Random(2)
    key = lambda n: "".join(draw.choice("QWXZkvjq0123456789") for _ in range(n))
    docs = make_docs([sentences(draw, "en", 40) + f" token={key(32)}" for _ in range(60)])
    models = secrets.train(docs)
    assert models.score(key(24)) > 12 > 0 > models.score("otherpeoplehousewater")
    assert secrets.find_secrets(odd_docs, models).count() == 14
    assert secrets.find_secrets(no_docs, secrets.train(no_docs)).count() == 0


def test_gradients_match_finite_differences():
    draw = np.random.default_rng(0)
    model = language.ByteGru(["a", "b"], seed=1)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    data, target = draw.integers(97, 100, (6, 5)).astype(np.uint8), draw.integers(0, 2, 5)
    _, grads = model.gradients(data, target)
    for name in ("state_f", "state_b", "in_f", "in_b", "out_f", "bias"):
        at = np.unravel_index(np.abs(grads[name]).argmax(), grads[name].shape)
        weight, loss = model.weights[name], []
        for step in (1e-2, -2e-2):
            weight[at] += step
            loss.append(model.gradients(data, target)[0])
        weight[at] += 1e-2
        assert (loss[0] - loss[1]) / 2e-2 == pytest.approx(grads[name][at], rel=0.05, abs=1e-5), name


def test_language_on_held_out_texts(make_docs, odd_docs, no_docs):
    draw = random.Random(3)
    langs = [draw.choice(list(WORDS)) for _ in range(400)]
    docs = make_docs([sentences(draw, lang, draw.randrange(5, 60)) for lang in langs], langs)
    model = language.train(docs.where("doc_id < 300"))
    found = language.identify_language(docs.where("doc_id >= 300"), model).select("lang", "lang_pred", "score").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    assert all(0 <= r.score <= 1 for r in found)
    odd = language.identify_language(odd_docs.withColumn("score", F.lit("old")), model)
    assert odd.columns == [*odd_docs.columns, "lang_pred", "score"]
    by_id = {r.doc_id: r.lang_pred for r in odd.collect()}
    assert [by_id[i] for i in (2, 3, 4, 5)] == ["und"] * 4 and by_id[6] in WORDS
    assert language.identify_language(no_docs, model).count() == 0
    assert language.train(no_docs) is None


def test_rare_languages_are_learned(make_docs):
    draw = random.Random(9)
    langs = ["en"] * 600 + ["de"] * 3 + ["fr"]
    docs = make_docs([sentences(draw, lang, 12) for lang in langs], langs)
    assert language.train(docs, sample_texts=20).languages == ["de", "en", "fr"]


def test_padding_does_not_count():
    model = language.ByteGru(["a", "b"])
    text = b"some words in a text that is longer than one segment of sixty-four bytes, and more"
    one = language.pooled(model, [text])[0]
    several = language.pooled(model, [b"", text, b"x"])
    assert several[1] == pytest.approx(one) and several[1].sum() == pytest.approx(1)
    assert several[0].sum() == 0 and several[2].sum() == pytest.approx(1)


def vectors(spark, n, dims, seed):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(20, dims)) * 2
    values = (centres[draw.integers(0, 20, n)] + draw.normal(size=(n, dims))).astype(np.float32)
    values[5] = values[6]
    return values, spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<float>")


def test_neighbours_recall_and_exact_distances(spark):
    values, table = vectors(spark, 3000, 24, 1)
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0 OR vec_id = 5"), k=10, block_rows=900).collect()
    wide, hits, total = values.astype(float), 0, 0
    by_query = {}
    for r in found:
        by_query.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert len(by_query) == 61
    for query, rows in by_query.items():
        rows.sort()
        far = np.sqrt(((wide - wide[query]) ** 2).sum(axis=1))
        assert [r[0] for r in rows] == list(range(1, 11))
        assert [r[2] for r in rows] == sorted(far[r[1]] for r in rows)
        best = sorted((d, i) for i, d in enumerate(far) if i != query)[:10]
        hits += len({i for _, i in best} & {r[1] for r in rows})
        total += 10
    assert hits / total >= 0.9
    assert sorted(by_query[5])[0][1:] == (6, 0.0)


def test_neighbour_search_stops_early():
    draw = np.random.default_rng(5)
    values = draw.normal(size=(200, 32))[draw.integers(0, 200, 20_000)] * 2 + draw.normal(size=(20_000, 32)) * .5
    tree, hits = neighbours.ProjectionTree(np.arange(20_000), values, 3), 0
    for query in range(0, 20_000, 200):
        ids, _ = tree.search(query, values[query], 10, neighbours.farthest_ratio(.96))
        far = ((values - values[query]) ** 2).sum(axis=1)
        hits += len(set(ids) & set(np.argsort(far)[1:11]))
    assert hits >= 900
    assert tree.compared < 100 * 20_000 / 4


def test_neighbours_of_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [math.nan, 1.0]),
            (7, [math.inf, 1.0]), (8, []), (9, [1.0, 2.0, 3.0]), (None, [1.0, 1.0]), (1, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("block", F.lit("x"))
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in neighbours.nearest_neighbours(table, table, k=3).collect())
    assert got == [(0, 1, 1, 0.0), (0, 2, 1, 0.0), (0, 3, 2, 0.0), (1, 1, 0, 0.0), (1, 2, 2, 0.0),
                   (2, 1, 0, 0.0), (2, 2, 1, 0.0), (2, 3, 1, 0.0)]
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_mixing_reaches_target_shares(spark, make_docs):
    texts = [f"text number {i:06d} " * 3 for i in range(6000)]
    sources = ["big" if i % 10 else "small" for i in range(6000)]
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "mix_source string, weight double")
    docs = make_docs(texts, sources=sources)
    mixed = mixing.mix_sources(docs, weights)
    n = Counter(r.source for r in mixed.select("source").collect())
    assert sum(n.values()) == pytest.approx(6000, rel=0.06) and n["small"] == pytest.approx(3000, rel=0.1)
    copies = Counter(r.doc_id for r in mixed.where("source = 'small'").collect())
    share = Counter(copies.values())
    # The rate of the small source is 5: compare with the Poisson distribution.
    assert share[5] / 600 == pytest.approx(math.exp(-5) * 5 ** 5 / 120, abs=0.05)
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(docs, weights).collect())
    order = [r.doc_id for r in mixed.collect()]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.1


def test_mixing_repeats_a_tiny_source_many_times(spark, make_docs):
    docs = make_docs(["abcdefghi"] * 2000, sources=["tiny"] + ["rest"] * 1999)
    weights = spark.createDataFrame([("tiny", 1.0), ("rest", 1.0)], "mix_source string, weight double")
    assert mixing.mix_sources(docs, weights).where("source = 'tiny'").count() == pytest.approx(1000, rel=0.15)


def test_mixing_of_odd_rows(odd_docs, no_docs, spark):
    named = odd_docs.withColumn("mix_source", F.lit("x")).withColumn("count", F.lit(1))
    mixed = mixing.mix_sources(named, mixing.tempered_weights(mixing.source_sizes(named)))
    assert mixed.columns == named.columns
    assert {r.doc_id for r in mixed.collect()} <= {None, *range(1, 10)}
    assert mixing.mix_sources(no_docs, mixing.tempered_weights(mixing.source_sizes(no_docs))).count() == 0


def test_packing_round_trip(make_docs):
    draw = random.Random(5)
    texts = [sentences(draw, "fr", n) for n in (0, 1, 30, 700, 5000)] + [
        "It's  12,5 €\r\n\t\tdon't <|endoftext|> 東京 🙂 " + "x" * 5000, None, "a" + " " * 1_200_000 + "b", "\n" * 1_200_000]
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY.replace(".tiktoken", ".json")))
    rows = sorted(packing.pack(make_docs(texts), vocabulary_path(), special=SPECIAL_TOKENS).collect(), key=lambda r: (r.doc_id, r.start))
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(texts):
        own, ids = [r for r in rows if r.doc_id == i], []
        for r in own:
            assert r.start == len(ids) and len(r.ids) == 4 * r.length
            assert r.length <= 1024 and r.length & (r.length - 1) == 0
            ids += np.frombuffer(r.ids, "<u4").tolist()
        assert ids == [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        assert own[0].doc_tokens == len(ids)


def test_packing_of_odd_rows(odd_docs, no_docs):
    found = packing.pack(odd_docs.withColumn("ids", F.lit(1)).withColumn("start", F.lit(1)), vocabulary_path())
    assert found.where("start = 0").count() == 14
    assert packing.pack(no_docs, vocabulary_path()).count() == 0


def test_scores_match_brute_force_baseline(make_docs, odd_docs, no_docs):
    draw = random.Random(6)
    texts = [sentences(draw, draw.choice(["en", "fr"]), draw.randrange(60)).title() for _ in range(200)] + [None, "", "new\x0bword"]
    held = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    got = {r.doc_id: r for r in suffix_tree.score_documents(make_docs(texts), fold != 0, block_bytes=3000).collect()}
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    counts = Counter(t for own, out in zip(tokens, held) if not out for t in own)
    total = sum(counts.values())
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        row = got[i]
        assert (row.n_tokens, row.n_known, row.train_tokens, row.learned) == (
            len(own), sum(counts[t] > 0 for t in own), total, not held[i])
        assert row.base_score == pytest.approx(base)
    out = [i for i, h in enumerate(held) if h]
    assert sum(got[i].score for i in out) > sum(got[i].base_score for i in out)
    assert suffix_tree.score_documents(odd_docs.withColumn("block", F.lit(1)), F.col("doc_id") > 3).count() == 14
    assert suffix_tree.score_documents(odd_docs, F.lit(False)).where("score > 0 OR n_known > 0").count() == 0
    assert suffix_tree.score_documents(no_docs, F.lit(True)).count() == 0


def every_next_byte(contexts):
    return np.sort(np.array([int.from_bytes(c.rjust(5, b"\0")) << 8 | b for c in contexts for b in range(256)], np.uint64))


def learned_scores(texts, asked):
    """Scores of runs ``asked`` after learning from ``texts``, by run."""
    runs, n = suffix_tree.count_runs(iter(texts))
    known = np.union1d(runs, asked)
    times = np.zeros(len(known), np.int64)
    times[np.searchsorted(known, runs)] = n
    scores = suffix_tree.run_scores(known, times, suffix_tree.count_runs(iter(texts), suffix_tree.SHORT + 1))
    return scores[np.searchsorted(known, asked)]


def test_tree_probabilities_sum_to_one():
    contexts = [b"", b"a", b"acada", b"abrac", b"banan", b"zzzzz", b"zzzra", b"zbrac", "\u6771".encode()]
    scores = learned_scores(["abracadabra " * 30, "banana bandana"], every_next_byte(contexts))
    assert (10 ** scores).reshape(-1, 256).sum(axis=1) == pytest.approx(np.ones(len(contexts)), rel=1e-6)


def test_known_text_scores_above_shuffled_text(make_docs):
    got = {r.doc_id: r.score for r in suffix_tree.score_documents(
        make_docs(["abracadabra " * 30, "banana bandana", "abracadabra", "arbacadabra"]), F.col("doc_id") < 2).collect()}
    assert got[2] > got[3]


def test_rare_bytes_keep_their_contexts(make_docs):
    # Over 63 more frequent bytes stand beside the Greek words; what follows a Greek letter must still be known.
    draw = random.Random(10)
    common = "".join(chr(c) for c in [*range(33, 65), *range(91, 127), *range(0xe0, 0xf0)])
    filler = ["".join(draw.choice(common) for _ in range(20_000))] * 3
    docs = make_docs([*filler, *["\u03b1\u03b2\u03b3\u03b4 " * 5] * 4, "\u03b1\u03b2\u03b3\u03b4", "\u03b4\u03b2\u03b1\u03b3"])
    got = {r.doc_id: r.score for r in suffix_tree.score_documents(docs, F.col("doc_id") < 7).collect()}
    assert got[7] > got[8] + 2


def test_rare_contexts_count_in_a_large_corpus(make_docs):
    # "qzxvk" is always followed by "w"; three times in over a million bytes must be enough to know it.
    draw = random.Random(8)
    filler = [" ".join(draw.choice(["kw", "ka", "ko", "vka", "vko", "xvke"]) for _ in range(10_000))] * 50
    docs = make_docs([*filler, *["qzxvkw"] * 3, "qzxvkw", "qzxvka"])
    got = {r.doc_id: r.score for r in suffix_tree.score_documents(docs, F.col("doc_id") < 53).collect()}
    assert got[53] > got[54] + 0.5
