"""Mix sources to target token counts by entropy balancing.

Every source has a target number of words.  Among all ways to repeat or
drop documents that reach it, entropy balancing changes the documents'
weights as little as possible: the solution tilts them exponentially,
rate = min(cap, exp(multiplier * size / mean size)).  The multiplier of each
source solves a convex dual problem, here by Newton steps over a table of
how many documents each source has of each size.  That table stays small
when the corpus grows, and nothing but it is read again in a step.

Rates are then rounded to whole copies.  Within groups of a few hundred
documents of one source, the longest first, each document takes the copies
that bring the group's words closest to what its rates promise, so what one
document gets too much or too little is made up by shorter ones.

Only DataFrame expressions are used.
"""
from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermostar.llm.scratch import free_name, stored

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
GROUP = 500
STEPS = 60
TOLERANCE = 1e-7


def word_count(text: Column) -> Column:
    """Runs of characters other than space and tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def weighted_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), cap: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target): shares of all words by weight.

    Sources in code-point order, null last, take ``weights`` in turn.  No
    target exceeds ``cap`` times its source; what is cut off goes to the
    others by weight.  The common level of words per unit of weight is the
    largest that any number of capped sources leaves to the rest.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    capped = F.coalesce(F.sum(cap * F.col("source_size")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - capped) / rest
    return (weighted.withColumn("level", level)
            .select("source", "source_size",
                    F.least(cap * F.col("source_size"), F.col("weight") * F.max("level").over(everything)).cast("double").alias("target")))


def _rate(cap: int) -> Column:
    return F.least(F.lit(float(cap)), F.exp(F.least(F.col("multiplier") * F.col("size") / F.col("mean"), F.lit(50.0))))


def solve_multipliers(sizes: DataFrame, targets: DataFrame, cap: int = MAX_COPIES) -> DataFrame:
    """``targets`` with each source's mean size and multiplier.

    A step evaluates the words that the present multipliers take and their
    slope, both summed per source.  A step that leaves the bracket around the
    solution is replaced by the bracket's middle, so all sources converge.
    """
    of_size = stored(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "sizes")
    means = of_size.groupBy(F.col("source").alias("_source")).agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    full = F.col("target") >= cap * F.col("source_size")
    top = F.col("mean") * math.log(cap)
    state = (targets.join(means, F.col("source").eqNullSafe(F.col("_source"))).where("target > 0")
             .select("source", "source_size", "target", "mean", F.when(full, top).otherwise(0.0).alias("multiplier"),
                     (-F.col("mean") * F.log(F.greatest(F.lit(1.0), F.col("source_size") / F.col("target")))).alias("low"),
                     top.alias("high"), full.alias("done")))
    state = stored(state, "multipliers")
    words = F.col("n") * F.col("size")
    for _ in range(STEPS):
        if state.where("not done").isEmpty():
            break
        keys = state.columns
        tilted = (of_size.withColumnRenamed("source", "_source").join(state, F.col("source").eqNullSafe(F.col("_source")))
                  .withColumn("rate", _rate(cap)).groupBy(*keys)
                  .agg(F.sum(words * F.col("rate")).alias("taken"),
                       F.sum(F.when(F.col("rate") < cap, words * F.col("rate") * F.col("size") / F.col("mean")).otherwise(0.0)).alias("slope")))
        over = F.col("taken") - F.col("target")
        low, high = F.when(over < 0, F.col("multiplier")).otherwise(F.col("low")), F.when(over > 0, F.col("multiplier")).otherwise(F.col("high"))
        newton = F.col("multiplier") - F.try_divide(over, F.col("slope"))
        following = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        done = F.col("done") | (F.abs(over) <= TOLERANCE * F.col("target"))
        state = stored(tilted.select("source", "source_size", "target", "mean",
                                     F.when(done, F.col("multiplier")).otherwise(following).alias("multiplier"),
                                     low.alias("low"), high.alias("high"), done.alias("done")), "multipliers")
    return state.select("source", "mean", "multiplier")


def _fold(entries: Column) -> Column:
    """Copies of each entry (size, rate), carrying over the words still owed."""
    def step(state: Column, entry: Column) -> Column:
        whole = F.floor(entry["rate"] + 1e-9)
        part = F.greatest(entry["rate"] - whole, F.lit(0.0))
        owed = state["owed"] + part * entry["size"]
        extra = F.when((part > 1e-9) & (owed * 2 > entry["size"]), 1).otherwise(0)
        return F.struct((owed - extra * entry["size"]).cast("double").alias("owed"),
                        F.array_append(state["copies"], (whole + extra).cast("int")).alias("copies"))

    start = F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<int>").alias("copies"))
    return F.aggregate(entries, start, step, lambda state: state["copies"])


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), cap: int = MAX_COPIES, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: id, source, size, source_size, target, rate and copies.

    size counts the words of the text (0 for null).  copies is how often the
    mix takes the document, at most ``cap``; documents without words are
    taken once and count for nothing.  A null source is a source of its own.
    Repeated rows are separate documents.  The result depends on ids, sizes
    and sources only, so reruns agree; other columns are ignored.
    """
    # Rows without an id are dealt by their place, so that they spread over the groups like others.
    deal = F.when(F.col(id_col).isNull(), F.xxhash64(F.monotonically_increasing_id())).otherwise(F.xxhash64(id_col))
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                               deal.alias("deal")), "word-counts")
    targets = stored(weighted_targets(sizes, weights, cap), "targets")
    solved = solve_multipliers(sizes, targets, cap)
    counts = sizes.groupBy(F.col("source").alias("_source")).agg(F.ceil(F.count("*") / GROUP).alias("groups"))
    known = (targets.join(counts, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .join(solved.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source"))
    known = stored(known.withColumnRenamed("source", "_source"), "source-rates")
    rated = (sizes.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumn("rate", F.when(F.col("size") == 0, 1.0).otherwise(F.coalesce(_rate(cap), F.lit(0.0))))
             .withColumn("part", F.pmod("deal", "groups")))
    entry = F.struct((-F.col("size")).alias("order"), F.col("deal").alias("tie"), "id", "size", "rate")
    grouped = (rated.groupBy("source", "part", "source_size", "target").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
               .withColumn("copies", _fold(F.col("entries"))))
    return (grouped.select("source", "source_size", "target", F.inline(F.arrays_zip("entries", "copies")))
            .select(F.col("entries.id").alias(id_col), F.col("source").alias(source_col), F.col("entries.size").alias("size"),
                    "source_size", "target", F.col("entries.rate").alias("rate"), "copies"))


def repeat_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), cap: int = MAX_COPIES, id_col: str = "doc_id",
                     text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it, all columns kept.

    Rows that share an id are taken equally often, as the first of them is;
    rows without an id are taken each by itself.
    """
    place, key, mixed, times = (free_name(docs, c) for c in ("place", "mix_key", "mixed_key", "copies"))
    unnamed = stored(docs.where(F.col(id_col).isNull()).withColumn(place, F.monotonically_increasing_id()), "documents-without-id")
    keyed = (docs.where(F.col(id_col).isNotNull()).withColumn(place, F.lit(None).cast("bigint")).unionByName(unnamed)
             .withColumn(key, F.struct(id_col, place)))
    copies = (mix_sources(keyed, weights, cap, key, text_col, source_col)
              .groupBy(F.col(key).alias(mixed)).agg(F.min("copies").alias(times)))
    taken = keyed.join(copies, F.col(key).eqNullSafe(F.col(mixed)))
    return (taken.select(*[F.col(f"`{c}`") for c in docs.columns], F.explode(F.array_repeat(F.lit(1), F.col(times))).alias(times))
            .drop(times))
