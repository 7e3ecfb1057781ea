"""Exact vector search, phrases and the conversation tree against brute force."""
import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermostar.llm import collocations as phrases
from thermostar.llm import exact_search
from thermostar.llm.collocations import collocations
from thermostar.llm.conversation_tree import conversation_tree, ordered_turns
from thermostar.llm.exact_search import best, nearest_by_inner_product, scores

VECTORS = "vec_id long, embedding array<float>"


def brute_search(rows, k):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for at, (query, v) in enumerate(kept):
        if query is not None and query % 5 == 0:
            ranked = sorted((-sum(a * b for a, b in zip(v, w)), i is None, i or 0) for n, (i, w) in enumerate(kept) if n != at)
            found += [(query, rank, None if missing else i, -score) for rank, (score, missing, i) in enumerate(ranked[:k], 1)]
    return Counter(found)


@pytest.mark.parametrize("components", [exact_search.BLOCK_COMPONENTS, 40])
def test_search_equals_brute_force(spark, monkeypatch, components):
    monkeypatch.setattr(exact_search, "BLOCK_COMPONENTS", components)
    rng = random.Random(4)
    rows = [(i, [rng.choice([0.0, 0.5, -0.25, float(np.float32(rng.gauss(0, 1)))]) for _ in range(6)]) for i in range(70)]
    rows += [(i, [0.5] * 6) for i in range(100, 130)]  # ties
    rows += [(200, None), (205, [1.0, None]), (210, [float("nan")]), (215, [float("inf")]), (220, []), (225, [1.0]), (230, [3e5] * 6),
             (None, [0.5] * 6), (5, [0.25] * 6), (5, [0.25] * 6)]
    table = spark.createDataFrame(rows, VECTORS)
    found = nearest_by_inner_product(table, F.col("vec_id") % 5 == 0, k=7)
    assert Counter(map(tuple, found.collect())) == brute_search(rows, 7)


def test_search_in_small_tables(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], VECTORS)
    assert [tuple(r) for r in nearest_by_inner_product(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2 << 20)]
    assert nearest_by_inner_product(table, F.col("vec_id") == 7).count() == 0
    assert nearest_by_inner_product(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_scores_and_ties():
    a, b = np.array([[0, 2], [3, 0]]), np.array([[1, 1], [0, 5], [0, 0]])
    assert (scores(a, b) == a @ b.T).all()
    assert scores(np.array([[1 << 20]]), np.array([[1 << 20]]))[0, 0] == 1 << 40
    assert sorted(best(np.array([5, 1, 5, 7, 5]), 3)) == [0, 2, 3]


def brute_phrases(rows, longest, least, top, share):
    counts, words_of = defaultdict(Counter), Counter()
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            words_of[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = {}
    for lang, f in counts.items():
        frequent = [g for g, a in f.items() if len(g) > 1 and a >= least]
        inside = {g[i:i + size] for g in frequent for size in range(2, len(g)) for i in range(len(g) - size + 1)
                  if 100 * f[g] >= share * f[g[i:i + size]]}
        scored = []
        for g in set(frequent) - inside:
            score, k = min((1000000 * f[g] ** 2 // (f[g[:k]] * f[g[k:]]), k) for k in range(1, len(g)))
            scored.append((-score, -f[g], " ".join(g).encode(), f[g[:k]], f[g[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result[lang, rank] = (phrase.decode(), -a, left, right, words_of[lang], -score)
    return result


@pytest.mark.parametrize("longest,least,top,chunk", [(3, 4, 50, 1 << 24), (2, 3, 1000, 200), (4, 3, 1000, 200)])
def test_phrases_equal_brute_force(spark, monkeypatch, longest, least, top, chunk):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", chunk)
    rng = random.Random(5)
    words = ["New", "york", "city", "Éa", "\x1c", "of", "the", "a\xa0b", "日本"]
    rows = [(i, "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", "\x0b", "!"]) for _ in range(rng.randint(0, 60))),
             rng.choice(["en", "de", None])) for i in range(60)]
    rows += [(1, None, "en"), (2, "", "fr"), (3, " .,\n", "es"), (4, "new york city " * 300, "en"), (4, "new york city " * 300, "en")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("size", F.lit("clash"))
    found = collocations(table, longest, least, top, 50)
    assert {(r.lang, r["rank"]): tuple(r)[2:] for r in found.collect()} == brute_phrases(rows, longest, least, top, 50)
    assert collocations(table.limit(0)).count() == 0


def brute_tree(talks):
    members, children = defaultdict(list), defaultdict(list)
    for talk, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(talk)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
    return Counter((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
                    hashlib.sha256(",".join(str(c) for c in sorted(m) if len(talks[c]) == len(n)).encode()).hexdigest()) for n, m in members.items())


def test_conversation_tree_equals_brute_force(spark):
    # Turns made up for the test: bushy beginnings, long shared chains, many equal conversations.
    rng = random.Random(3)
    talks = {i - 5: [("user", rng.choice(["a", "b c", ""]))] * rng.randint(0, 3) + [("assistant", "x y")] * rng.choice([0, 4, 40]) for i in range(50)}
    talks |= {i: [("user", "same to all")] for i in range(1000, 6000)} | {99: [("user", "q")] * 90}
    table = spark.createDataFrame(list(talks.items()), "conv_id long, turns array<struct<role:string,text:string>>")
    odd = spark.createDataFrame([(None, [("user", "nobody's")])], table.schema)
    assert Counter(map(tuple, conversation_tree(table.union(odd)).collect())) == brute_tree(talks)
    assert conversation_tree(table.limit(0)).count() == 0
    single = conversation_tree(table.limit(0).union(spark.createDataFrame([(4, None)], table.schema)))
    assert [tuple(r)[:7] for r in single.collect()] == [(4, 0, None, 1, 0, 1, 0)]


def test_turns_are_ordered_by_number(spark):
    rows = [(1, 2, "b", "later"), (1, None, None, None), (1, 1, "a", "first"), (1, 1, "a", "first")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert [tuple(t) for t in ordered_turns(table).first().turns] == [("", ""), ("a", "first"), ("a", "first"), ("b", "later")]
