"""Source mixing and sharding."""
import random

import pytest
from pyspark.sql import functions as F

from thermostar.llm.mixing import mix_sources, repeat_documents
from thermostar.llm.sharding import kd_tree, shard_by_bytes


def plain_targets(sizes, weights=(5, 2, 1), cap=3):
    """Share by weight, cut at the cap and share the excess again, until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped, left = {}, float(sum(sizes.values()))
    while True:
        free = [s for s in sizes if s not in capped]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > cap * sizes[s]]
        if not over:
            return share | capped
        for s in over:
            capped[s] = cap * sizes[s]
            left -= capped[s]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(4)
    rows = [(i, " ".join("w" * rng.choice([1, 5, 40, 300])), rng.choice(["a", "b", "b", "b", "b", "b", "ç", None]), 0) for i in range(1200)]
    rows += [(5000, None, "a", 0), (5001, "", "empty", 0), (5002, "one two", "tiny", 0), (None, "no id", "a", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")


def test_taken_words_reach_the_targets(corpus):
    rows = mix_sources(corpus).toPandas()
    assert len(rows) == 1204 and rows.copies.between(0, 3).all()
    rows["source"] = rows.source.where(rows.source.notna(), None).astype(object)
    sizes = {s: int(rows["size"][[x is s or x == s for x in rows.source]].sum()) for s in ["a", "b", "ç", None, "empty", "tiny"]}
    expected = plain_targets(sizes)
    for source, target in expected.items():
        own = rows[[x is source or x == source for x in rows.source]]
        assert own.target.iloc[0] == pytest.approx(target) and own.source_size.iloc[0] == sizes[source]
        assert abs((own["size"] * own.copies).sum() - target) <= max(3, 0.01 * target)
    again = mix_sources(corpus.repartition(5)).toPandas()
    key = ["doc_id", "size", "copies"]
    assert sorted(map(str, rows[key].values.tolist())) == sorted(map(str, again[key].values.tolist()))


def test_longer_documents_are_tilted_more(corpus):
    rates = mix_sources(corpus).where("source = 'b' and size > 0").groupBy("size").agg(F.min("rate"), F.max("rate")).orderBy("size").collect()
    assert all(r[1] == pytest.approx(r[2]) for r in rates)
    assert [r[1] for r in rates] == sorted((r[1] for r in rates), reverse=True)


def test_documents_are_repeated_with_all_columns(corpus):
    copies = {r.doc_id: r.copies for r in mix_sources(corpus).collect()}
    repeated = repeat_documents(corpus)
    assert repeated.columns == corpus.columns
    assert {r.doc_id: r["count"] for r in repeated.groupBy("doc_id").count().collect()} == {k: v for k, v in copies.items() if v}
    assert mix_sources(corpus.limit(0)).count() == 0 == repeat_documents(corpus.limit(0)).count()


def test_documents_without_an_id_are_repeated_as_promised(documents):
    rows = documents([(None, f"text {i} " * (i % 9 + 1)) for i in range(600)] + [(i, "with an id " * 5) for i in range(100)], sources=("a", "b", "c"))
    promised = mix_sources(rows).where("doc_id is null").agg(F.sum("copies")).first()[0]
    repeated = repeat_documents(rows)
    assert promised > 300 and abs(repeated.where("doc_id is null").count() - promised) <= 0.05 * promised
    assert repeated.columns == rows.columns


def test_shards_are_even_and_keep_copies_together(documents):
    rng = random.Random(9)
    texts = ["x" * rng.randint(1, 400) + str(rng.randint(0, 300)) for _ in range(3000)] + ["many copies"] * 1500 + [None, ""]
    rows = shard_by_bytes(documents(texts), 12).toPandas()
    assert len(rows) == len(texts) and set(rows.shard) == set(range(12))
    assert rows["size"].sum() == sum(len(t or "") + 16 for t in texts)
    weights = rows.groupby("shard")["size"].sum()
    assert weights.max() <= 1.15 * weights.mean() and weights.min() >= 0.85 * weights.mean()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    spread = rows.groupby(["text_crc32", "size"]).shard.nunique()
    assert spread.max() == 1


def test_copies_that_outweigh_a_shard_stay_together(documents):
    texts = [f"text {i:04}" for i in range(1000)] + ["the same again"] * 1000 + [None, ""] * 50
    rows = shard_by_bytes(documents(texts, sources=("a", "b", None)), 10, metadata=["source", "n_chars"]).toPandas()
    assert len(rows) == len(texts) and rows.groupby(["text_crc32", "size"]).shard.nunique().max() == 1
    weights = rows.groupby("shard")["size"].sum().sort_values()
    assert weights.iloc[-1] == 30 * 1000
    assert weights.iloc[0] >= 0.95 * weights.iloc[-2]


def test_shards_follow_metadata(spark):
    values = random.Random(2).sample(range(10_000), 640)
    rows = spark.createDataFrame([(i, f"{i:05}", v, 1) for i, v in enumerate(values)], "doc_id long, text string, day long, size long")
    shard = shard_by_bytes(rows, 16, metadata=["day"]).toPandas().set_index("doc_id").shard
    in_order = [shard[i] for i in sorted(range(640), key=values.__getitem__)]
    assert in_order == [i // 40 for i in range(640)]


def test_more_shards_than_documents(documents):
    rows = shard_by_bytes(documents(["a", "b", "c"]), 8).toPandas()
    assert len(rows) == 3 and rows.shard.between(0, 7).all()
    assert shard_by_bytes(documents(["a"]).limit(0), 8).count() == 0


def test_tree_cuts_at_weighted_medians(spark):
    rows = spark.createDataFrame([(float(i), 0.5, 1 + 9 * (i < 10)) for i in range(110)], "x double, y double, size long")
    tree = kd_tree(rows, ["x", "y"], 2)
    assert tree.dimension == "x" and tree.cut == 9.0
