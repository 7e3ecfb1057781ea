"""Exact search for the vectors with the largest inner products.

Vectors hold whole numbers, and every score is summed term at a time: a block
of vectors is turned into one posting list per component, and each query adds
its weight times the posted weights into a dense array of scores.  The best
of a block are then selected, and the best of all blocks merged.

Queries and candidates meet as pairs of blocks.  Each block holds a bounded
number of components, so memory does not depend on the size of the tables.
"""
from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermostar.llm.scratch import stored

BLOCK_COMPONENTS = 1 << 20
QUERY_BLOCKS = 4  # how many times larger a block of queries is than one of candidates
QUERIES_AT_ONCE = 64


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component x; NULL if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("bigint")))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of whole numbers, filled up with zeros to ``width``."""
    rows = vectors.combine_chunks()
    sizes, values = rows.value_lengths().to_numpy(zero_copy_only=False), rows.flatten().to_numpy()
    dense = np.zeros((len(rows), width), np.int64)
    dense[np.arange(width) < sizes[:, None]] = values
    return dense


def scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner product of every query with every candidate, summed one component at a time."""
    reach = int(np.abs(queries).max(initial=0)) * int(np.abs(candidates).max(initial=0)) * queries.shape[1]
    kind = np.int32 if reach < 1 << 31 else np.int64
    total = np.zeros((len(queries), len(candidates)), kind)
    for term in range(queries.shape[1]):
        posted, asking = np.flatnonzero(candidates[:, term]), np.flatnonzero(queries[:, term])
        if len(posted) and len(asking):
            weights = np.outer(queries[asking, term].astype(kind), candidates[posted, term].astype(kind))
            if weights.size == total.size:
                total += weights
            else:
                total[np.ix_(asking, posted)] += weights
    return total


def best(row: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest values; of equal ones, the first."""
    if len(row) <= k:
        return np.arange(len(row))
    least = np.partition(row, len(row) - k)[len(row) - k]
    above = np.flatnonzero(row > least)
    return np.concatenate([above, np.flatnonzero(row == least)[:k - len(above)]])


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
                             id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query, rank, neighbour, score): the ``k`` best other rows for every row that ``is_query`` picks.

    Components are scaled and rounded down first.  Ranks start at 1, and equal
    scores are ordered by id, a missing id last.  Vectors that are null or hold
    a null or non-finite component take no part; shorter vectors count as
    filled up with zeros.  Rows that repeat an id stand for themselves.
    """
    rows = stored(vectors.select(F.col(id_col).alias("id"), whole_numbers(F.col(vector_col), scale).alias("v"),
                                 F.coalesce(is_query, F.lit(False)).alias("asks"))
                  .where("v is not null").withColumn("row", F.monotonically_increasing_id()), "whole-vectors")
    count, asking, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("v"))).first()
    per_block = max(1, BLOCK_COMPONENTS // max(width or 1, 1))
    blocks, query_blocks = -(-count // per_block) or 1, -(-asking // (per_block * QUERY_BLOCKS)) or 1

    def tiles(table: DataFrame, own: int, own_name: str, other: int, other_name: str) -> DataFrame:
        return (table.withColumn(own_name, F.pmod(F.xxhash64("row"), F.lit(own)))
                .withColumn(other_name, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(other - 1).cast("bigint")))))

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not (len(queries) and len(candidates)):  # a missing side has no columns of its own
            none, ids = pa.array([], pa.int64()), (queries if len(queries) else candidates)["id"].slice(0, 0)
            return pa.table({"query_row": none, "query": ids, "row": none, "neighbour": ids, "score": none})
        candidates = candidates.sort_by([("id", "ascending"), ("row", "ascending")])
        asked, found = _matrix(queries["v"], width), _matrix(candidates["v"], width)
        own, places = queries["row"].to_numpy(), candidates["row"].to_numpy()
        who, whom, score = [], [], []
        for start in range(0, len(asked), QUERIES_AT_ONCE):
            for i, row in enumerate(scores(asked[start:start + QUERIES_AT_ONCE], found), start):
                top = best(row, k + 1)
                top = top[places[top] != own[i]]
                who.append(np.full(len(top), i))
                whom.append(top)
                score.append(row[top].astype(np.int64))
        who, whom, score = (pa.array(np.concatenate(c)) for c in (who, whom, score))
        return pa.table({"query_row": queries["row"].take(who), "query": queries["id"].take(who),
                         "row": candidates["row"].take(whom), "neighbour": candidates["id"].take(whom), "score": score})

    kind = vectors.schema[id_col].dataType.simpleString()
    asked = tiles(rows.where("asks").drop("asks"), query_blocks, "query_block", blocks, "block").groupBy("query_block", "block")
    given = tiles(rows.drop("asks"), blocks, "block", query_blocks, "query_block").groupBy("query_block", "block")
    # Stored whole: if a reader wanted fewer columns, Spark would also keep columns from ``search``.
    found = stored(asked.cogroup(given).applyInArrow(search, f"query_row bigint, query {kind}, row bigint, neighbour {kind}, score bigint"),
                   "best-of-blocks")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("neighbour"), "row")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query", "rank", "neighbour", "score"))
