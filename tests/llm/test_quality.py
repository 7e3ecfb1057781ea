"""Quality rules and the rule classifier."""
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermostar.llm.quality_rules import keep_good_documents, quality_rules
from thermostar.llm.rule_classifier import classify_quality, covered, fit_rules, tree_rules
from thermostar.llm.statistics import RATIOS, count_text
from thermostar.llm.trees import fit_forest

SYMBOLS = "#*$%&|<>"


def plain_counts(text):
    """The first five counts, written out by definition."""
    words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in text or "").split(" ") if w]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    again = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if again[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return (len(words), sum(map(len, words)), sum(c in SYMBOLS for c in text or ""), len(lines) - len(set(lines)), len(inside))


@pytest.mark.parametrize("text", [
    None, "", " \n\t", "one", "a b c d e f", "a b c d e a b c d e", "x " * 30, "éé ß\x85漢\xa0字 a#*|\n\nb\nb\n b", "a b c d e f g a b c d e h a b c d e",
])
def test_counts_follow_their_definition(text):
    assert count_text(text.encode() if text is not None else None)[:5] == plain_counts(text)


def test_counts_of_a_text_with_very_many_distinct_words():
    words = [f"w{i}" for i in range(9000)]
    text = " ".join(words + words[100:107])
    assert count_text(text.encode())[:5] == plain_counts(text)


def test_constrained_feature_never_raises_the_prediction():
    rng = np.random.default_rng(1)
    x = rng.uniform(size=(4000, 2))
    y = (np.sin(6 * x[:, 0]) + x[:, 1] + rng.normal(0, 0.3, 4000) > 0.5).astype(float)
    forest = fit_forest(x, y, np.array([-1, 1]))
    grid = np.linspace(0, 1, 200)
    for other in (0.1, 0.5, 0.9):
        assert (np.diff(forest.margin(np.column_stack([grid, np.full(200, other)]))) <= 1e-9).all()
        assert (np.diff(forest.margin(np.column_stack([np.full(200, other), grid]))) >= -1e-9).all()


def test_rules_agree_with_labels_that_were_not_learned(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    learned, held_out = labels.where("doc_id % 3 != 0"), labels.where("doc_id % 3 = 0")
    judged = quality_rules(docs, learned).join(held_out, "doc_id").where("n_words >= 10")
    right, rows = judged.agg(F.sum((F.col("kept") == (F.col("quality") == 1)).cast("int")), F.count("*")).first()
    assert right >= 0.97 * rows
    scored = classify_quality(docs, learned).join(held_out, "doc_id")
    right, rows = scored.agg(F.sum((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert right >= 0.95 * rows


def test_odd_documents_get_defined_verdicts(spark, documents):
    good = " ".join(f"word{i}" for i in range(40))
    docs = documents([(1, None), (2, ""), (3, good), (3, good), (None, good), (5, "x " * 50)]).withColumn("score", F.lit(7))
    none = spark.createDataFrame([], "doc_id long, quality int")
    rows = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules(docs, none).collect()}
    assert rows == {1: (True, False), 2: (True, False), 3: (False, True), None: (False, True), 5: (True, False)}
    kept = keep_good_documents(docs, none)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 3]
    one_class = spark.createDataFrame([(3, 1), (2, None), (9, 0)], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in classify_quality(docs, one_class).collect())
    assert quality_rules(docs.limit(0), one_class).count() == 0 == classify_quality(docs.limit(0), one_class).count()


def test_compiled_rules_score_like_the_matrix(spark):
    rng = np.random.default_rng(2)
    x = rng.uniform(size=(1500, len(RATIOS)))
    y = ((x[:, 0] > 0.5) & (x[:, 3] < 0.7)).astype(float)
    ensemble = fit_rules(x, y)
    assert 0 < len(ensemble.rules) < len(tree_rules(fit_forest(x, y, np.zeros(len(RATIOS)), 40)))
    expected = 1 / (1 + np.exp(-(covered(ensemble.rules, x) @ ensemble.weights + ensemble.intercept)))
    table = spark.createDataFrame(x.tolist(), RATIOS)
    scores = [r[0] for r in table.select(ensemble.score([F.col(n) for n in RATIOS])).collect()]
    assert np.allclose(scores, expected) and ((expected > 0.5) == y).mean() > 0.97
