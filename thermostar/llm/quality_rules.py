"""Keep or reject documents by fixed rules and boosted trees.

Fixed rules come first: a document with too few words, or with too many
words inside repeated five-word windows, fails.  The others are scored by
gradient-boosted trees over statistics of the whole text.  The trees learn
from labelled documents under monotonic constraints: more symbols, repeated
words or repeated lines can never raise a document's score.
"""
from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermostar.llm.statistics import RATIOS, counts_of, ratios
from thermostar.llm.trees import Forest, fit_forest

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SIGNS = {"symbol_share": -1, "repeat_share": -1, "duplicate_line_share": -1, "pipe_share": -1, "exclaim_share": -1}


def base_failed(counts: Column) -> Column:
    """Fixed rules over the counts of a text."""
    words = counts["n_words"]
    return (words < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * words)


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, max_rows: int, id_col: str = "doc_id",
                    text_col: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Features and 0/1 targets of at most ``max_rows`` labelled documents.

    Larger label tables are sampled by a hash of the id, so a rerun learns
    from the same rows.  Rows without a label are left out.  The sampled ids
    are few by that bound, so they are broadcast to the scan of ``docs`` and
    no text is shuffled.
    """
    sample = (labels.select(F.col(id_col).alias("_id"), F.col(target).cast("double").alias("_target"))
              .where("_id is not null and _target is not null")
              .orderBy(F.xxhash64("_id"), "_id", "_target").limit(max_rows).toPandas())
    if sample.empty:
        return np.zeros((0, len(RATIOS))), np.zeros(0)
    chosen = docs.sparkSession.createDataFrame(sample[["_id"]].drop_duplicates())
    texts = docs.select(id_col, text_col).join(F.broadcast(chosen), F.col(id_col) == F.col("_id"), "left_semi")
    counted = texts.select(F.col(id_col).alias("_id"), counts_of(F.col(text_col)).alias("counts"))
    rows = counted.select("_id", *[c.alias(n) for n, c in ratios(F.col("counts")).items()]).toPandas()
    rows = rows.merge(sample, on="_id").sort_values(["_id", *RATIOS, "_target"])
    return rows[RATIOS].to_numpy(float), rows["_target"].to_numpy(float)


def fit_quality_trees(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, id_col: str = "doc_id",
                      text_col: str = "text") -> Forest:
    """Trees that tell documents of quality 1 from those of quality 0."""
    x, y = labelled_sample(docs, labels, "quality", max_rows, id_col, text_col)
    return fit_forest(x, y, np.array([SIGNS.get(f, 0) for f in RATIOS]))


def scored_by(forest: Forest, counts: Column) -> Column:
    """The forest's probability for a row of counts, an Arrow batch at a time."""
    def score(*features: pd.Series) -> pd.Series:
        return pd.Series(forest.probability(np.column_stack(features).astype(float)))

    return F.pandas_udf(score, "double")(*ratios(counts).values())


def quality_rules(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, max_labelled: int = 20_000,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, the counts of its text, base_failed, score and kept.

    ``labels`` has the id and ``quality`` (0 or 1) of some documents; at most
    ``max_labelled`` of them are used.  A null or empty text has no words and
    fails.  Without labels every document that passes the fixed rules is
    kept.  Other columns of ``docs`` are ignored; repeated rows give
    repeated results.
    """
    forest = fit_quality_trees(docs, labels, max_labelled, id_col, text_col)
    counts = F.col("counts")
    judged = (docs.select(id_col, counts_of(F.col(text_col)).alias("counts"))
              .select(id_col, "counts.*", base_failed(counts).alias("base_failed"), scored_by(forest, counts).alias("score")))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, max_labelled: int = 20_000,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``quality_rules`` keeps, with all their columns.

    The verdict is a function of the text alone, so rows are filtered where
    they are read and no text is shuffled.
    """
    forest = fit_quality_trees(docs, labels, max_labelled, id_col, text_col)

    counts = counts_of(F.col(text_col))
    return docs.where(~base_failed(counts) & (scored_by(forest, counts) >= threshold))
