"""A document quality classifier made of few readable rules.

Boosted trees over text statistics propose rules: every path from a root to
a node is a conjunction of thresholds.  A logistic model with a lasso
penalty then keeps the rules that matter and weighs them.  The result is a
plain Spark expression, so scoring needs neither the trees nor Python.
"""
from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermostar.llm.quality_rules import labelled_sample
from thermostar.llm.statistics import RATIOS, counts_of, ratios
from thermostar.llm.trees import Forest, fit_forest

Rule = tuple[tuple[int, float, float], ...]


@dataclass
class RuleEnsemble:
    """Weighted rules; each is a tuple of (feature, above, up to) with open or infinite ends."""

    rules: list[Rule]
    weights: np.ndarray
    intercept: float

    def score(self, features: list[Column]) -> Column:
        """Probability of the positive class for the given feature columns."""
        terms = [F.when(_condition(rule, features), float(w)).otherwise(0.0) for rule, w in zip(self.rules, self.weights, strict=True)]
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.intercept))))

    def describe(self) -> list[tuple[float, str]]:
        """(weight, rule as text), the heaviest first."""
        order = np.argsort(-np.abs(self.weights))
        return [(float(self.weights[i]), " and ".join(f"{low:.4g} < {RATIOS[f]} <= {high:.4g}" for f, low, high in self.rules[i])) for i in order]


def _condition(rule: Rule, features: list[Column]) -> Column:
    ends = [(features[f] > low) if np.isfinite(low) else None for f, low, _ in rule]
    ends += [(features[f] <= high) if np.isfinite(high) else None for f, _, high in rule]
    return reduce(and_, [e for e in ends if e is not None])


def tree_rules(forest: Forest) -> list[Rule]:
    """All distinct paths of the forest, as the range that each leaves to its features."""
    def walk(tree: int, node: int, ranges: dict[int, tuple[float, float]]) -> Iterator[Rule]:
        if ranges:
            yield tuple(sorted((f, *ends) for f, ends in ranges.items()))
        if node >= forest.feature.shape[1] or not np.isfinite(forest.threshold[tree, node]):
            return
        f, cut = int(forest.feature[tree, node]), float(forest.threshold[tree, node])
        low, high = ranges.get(f, (-np.inf, np.inf))
        yield from walk(tree, 2 * node + 1, ranges | {f: (low, min(high, cut))})
        yield from walk(tree, 2 * node + 2, ranges | {f: (max(low, cut), high)})

    return list(dict.fromkeys(r for t in range(len(forest.feature)) for r in walk(t, 0, {})))


def covered(rules: list[Rule], x: np.ndarray) -> np.ndarray:
    """Which rules (columns) hold for which rows."""
    found = np.ones((len(x), len(rules)), bool)
    for i, rule in enumerate(rules):
        for f, low, high in rule:
            found[:, i] &= (x[:, f] > low) & (x[:, f] <= high)
    return found


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise mean logistic loss + penalty * sum of |weights|.

    Accelerated proximal gradient; the intercept is free of the penalty.
    """
    design = np.column_stack([x, np.ones(len(x))]).astype(np.float32)
    vector = np.ones(design.shape[1], np.float32)
    for _ in range(20):
        vector = design.T @ (design @ vector)
        size = np.linalg.norm(vector)
        vector /= size
    rate = 4 * len(x) / (1.05 * size)
    weights = ahead = np.zeros(design.shape[1])
    momentum = 1.0
    for _ in range(steps):
        gradient = design.T @ (1 / (1 + np.exp(-(design @ ahead))) - y) / len(y)
        moved = ahead - rate * gradient
        shrunk = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
        shrunk[-1] = moved[-1]
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = shrunk + (momentum - 1) / following * (shrunk - weights)
        weights, momentum = shrunk, following
    return weights[:-1], float(weights[-1])


def fit_rules(x: np.ndarray, y: np.ndarray, penalty: float = 5e-4, trees: int = 40, depth: int = 3) -> RuleEnsemble:
    """Rules from boosted trees, thinned out by the lasso.

    With one class only, or no rows, there are no rules and the intercept
    carries the smoothed share of positives.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    if len(np.unique(y)) < 2:
        return RuleEnsemble([], np.zeros(0), float(np.log(share / (1 - share))))
    rules = tree_rules(fit_forest(x, y, np.zeros(x.shape[1]), trees, depth))
    holds = covered(rules, x)
    _, distinct = np.unique(np.packbits(holds, axis=0), axis=1, return_index=True)
    distinct = np.sort(distinct)
    weights, intercept = lasso_logistic(holds[:, distinct], y, penalty)
    kept = np.flatnonzero(np.abs(weights) > 1e-6)
    return RuleEnsemble([rules[distinct[i]] for i in kept], weights[kept], intercept)


def classify_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, max_labelled: int = 20_000,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, the features of its text, score (0 to 1) and predicted (0 or 1).

    ``labels`` has the id and ``quality`` of the documents to learn from; at
    most ``max_labelled`` of them are used, chosen by a hash of the id.  Only
    the text enters a score.  Null and empty texts are scored like any other,
    by features that are all zero.  Other columns are ignored; repeated rows
    give repeated results.
    """
    ensemble = fit_rules(*labelled_sample(docs, labels, "quality", max_labelled, id_col, text_col))
    measured = (docs.select(id_col, counts_of(F.col(text_col)).alias("counts"))
                .select(id_col, *[c.alias(n) for n, c in ratios(F.col("counts")).items()]))
    scored = measured.withColumn("score", ensemble.score([F.col(n) for n in RATIOS]))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
