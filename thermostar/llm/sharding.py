"""Deal documents into shards of near equal size with a k-d tree.

A node that has to make several shards is split in two where the bytes on
either side match the room of the shards they must fill: at a weighted median
if all are empty.  The split runs along the metadata dimension in which the
node is widest, measured against the whole table.  All nodes of a level are
measured together.  What reaches the driver is a histogram per node, whose
size depends on the number of shards and not on the documents.

Equal texts are one point of the tree, so they never part.  Texts that fill a
good part of a shard, alone or with their copies, are too coarse for a median:
they are dealt first, and the tree fills the room that they leave.
"""
from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from thermostar.llm.scratch import stored

OVERHEAD = 16
BINS = 256
PRECISION = 0.002
LARGE = 0.125
LEVELS = 1 << 30
PART = 50_000
TEXT = ["text_hash", "text_crc32"]


@dataclass
class Node:
    """A box that makes ``shards`` shards from number ``first`` on; ``cut`` sends values up to it to the left."""

    first: int
    shards: int
    dimension: str | None = None
    cut: float = 0.0
    left: Node | None = None
    right: Node | None = None

    def at(self) -> Column:
        """First shard number of the leaf that a row is in."""
        if self.left is None:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) <= self.cut, self.left.at()).otherwise(self.right.at())

    def leaves(self) -> list[Node]:
        return [self] if self.left is None else self.left.leaves() + self.right.leaves()


def kd_tree(rows: DataFrame, dimensions: list[str], shards: int, weight: str = "size", room: list[float] | None = None) -> Node:
    """Split ``rows`` by its numeric ``dimensions`` until every leaf makes one shard.

    Shards get weight in proportion to their ``room``, or equal parts.
    """
    root, room = Node(0, shards), room or [1.0] * shards
    whole: dict[str, float] = {}
    while open_nodes := {n.first: n for n in root.leaves() if n.shards > 1}:
        bounds = [f(d).alias(f"{name}_{d}") for d in dimensions for name, f in (("low", F.min), ("high", F.max))]
        found = {r["node"]: r for r in rows.groupBy(root.at().alias("node")).agg(F.sum(weight).alias("weight"), *bounds).collect()}
        if not found:
            return root
        whole = whole or {d: max(found[0][f"high_{d}"] - found[0][f"low_{d}"], 1e-9) for d in dimensions}
        searches = {}
        for first, node in open_nodes.items():
            box = found.get(first)
            widest = max(dimensions, key=lambda d: (box[f"high_{d}"] - box[f"low_{d}"]) / whole[d]) if box else dimensions[0]
            node.dimension = widest
            low, high = (box[f"low_{widest}"], box[f"high_{widest}"]) if box else (0.0, 0.0)
            total = float(box["weight"] or 0) if box else 0.0
            half = sum(room[first:first + node.shards // 2])
            share = half / (sum(room[first:first + node.shards]) or 1.0)
            searches[first] = Search(widest, low, high, total * share, PRECISION * total / node.shards)
        _find_cuts(rows, root, dimensions, searches, weight)
        for first, node in open_nodes.items():
            half = node.shards // 2
            node.cut = searches[first].cut
            node.left, node.right = Node(first, half), Node(first + half, node.shards - half)
    return root


@dataclass
class Search:
    """Where the rows of a node reach ``goal``: between low and high, with ``below`` counted under low."""

    dimension: str
    low: float
    high: float
    goal: float
    close: float
    below: float = 0.0
    cut: float = 0.0
    done: bool = False

    def narrow(self, bins: list[tuple[int, float, float, float]]) -> None:
        """Keep the bin (number, weight, least value, greatest value) that crosses the goal, or take an edge of it."""
        last = None
        for _, weight, low, high in sorted(bins):
            if self.below + weight >= self.goal:
                if low == high or weight <= self.close:
                    before = last if last is not None else math.nextafter(low, -math.inf)
                    self.cut = high if self.below + weight - self.goal <= self.goal - self.below else before
                    self.done = True
                self.low, self.high = low, high
                return
            self.below += weight
            last = high
        self.cut, self.done = self.high, True


def _find_cuts(rows: DataFrame, root: Node, dimensions: list[str], searches: dict[int, Search], weight: str) -> None:
    """Narrow all searches together; what each looks for is a table of one row per node."""
    values = F.array(*[F.col(d).cast("double") for d in dimensions])
    placed = rows.select(root.at().alias("node"), values.alias("values"), F.col(weight).alias("weight"))
    while pending := {k: s for k, s in searches.items() if not s.done}:
        table = [(k, dimensions.index(s.dimension), float(s.low), float(s.high), (s.high - s.low) / BINS or 1.0) for k, s in pending.items()]
        sought = rows.sparkSession.createDataFrame(table, "node int, dimension int, low double, high double, step double")
        inside = (placed.join(F.broadcast(sought), "node").withColumn("value", F.get("values", F.col("dimension")))
                  .where("value between low and high"))
        bins = (inside.groupBy("node", F.floor((F.col("value") - F.col("low")) / F.col("step")).alias("bin"))
                .agg(F.sum("weight").alias("weight"), F.min("value").alias("least"), F.max("value").alias("greatest")))
        by_node: dict[int, list] = {k: [] for k in pending}
        for r in bins.collect():
            by_node[r["node"]].append((r["bin"], float(r["weight"]), r["least"], r["greatest"]))
        for k, search in pending.items():
            search.narrow(by_node[k])


def numbered(rows: DataFrame, group: str, order: list[str], column: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in parts of bounded size."""
    parts = max(1, -(-rows.count() // PART))
    split = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = split.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_at")).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_group").orderBy("_at")) - F.col("_n")
    starts = sizes.select("_group", "_at", before.alias("_start"))
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return (split.withColumn("_place", place).join(starts, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_at")))
            .withColumn(column, (F.col("_start") + F.col("_place")).cast("bigint")).select(*rows.columns, column))


def _dealt(weights: list[float], rest: float, shards: int) -> tuple[list[int], list[float]]:
    """A shard for each of the descending ``weights``, and the room that ``rest`` finds in every shard.

    Each weight goes to the emptiest shard.  The room levels the shards, as
    far as none is above the level already.
    """
    loads, places = [(0.0, shard) for shard in range(shards)], []
    for weight in weights:
        load, shard = heapq.heappop(loads)
        places.append(shard)
        heapq.heappush(loads, (load + weight, shard))
    by_load, level, below = sorted(loads), 0.0, 0.0
    for n, (load, _) in enumerate(by_load, 1):
        below += load
        level = (rest + below) / n
        if n == shards or level <= by_load[n][0]:
            break
    room = {shard: max(0.0, level - load) for load, shard in loads}
    return places, [room[shard] for shard in range(shards)]


def _dimensions(texts: DataFrame, columns: list[str]) -> DataFrame:
    """Turn metadata into numbers from 0 to ``LEVELS``, and tell equal values apart by a hash of the text.

    Numbers keep their order; other values are placed by a hash.  The hash of
    the text takes less than one level, so it decides only within a value.
    """
    numeric = [c for c in columns if isinstance(texts.schema[c].dataType, NumericType)]
    finite = {c: F.when(F.abs(F.col(c).cast("double")) < float("inf"), F.col(c).cast("double")) for c in numeric}
    ends = texts.agg(F.lit(0), *[f(v).alias(f"{n}_{c}") for c, v in finite.items() for n, f in (("low", F.min), ("high", F.max))]).first()
    within = F.pmod("text_hash", F.lit(1 << 20)) / F.lit(float(1 << 20))

    def level(c: str) -> Column:
        if c not in finite:
            return F.pmod(F.xxhash64(F.col(c).cast("string")), F.lit(LEVELS))
        low, high = ends[f"low_{c}"] or 0.0, ends[f"high_{c}"] or 0.0
        return F.coalesce(F.floor((finite[c] - low) / ((high - low) or 1.0) * (LEVELS - 1)), F.lit(0))

    return texts.withColumns({c: level(c) + within for c in columns} or {"within": within})


def shard_by_bytes(docs: DataFrame, shards: int, metadata: Sequence[str] = (), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, size, text_crc32, shard and slot.

    size is the text's UTF-8 bytes (none for null) and a fixed overhead.
    Documents that are alike in the columns ``metadata`` tend to share a
    shard; without such columns, a hash of the text deals them.  Nulls count
    as the smallest number, or as a value of their own.

    Equal texts always share a shard, also null and empty ones, and take the
    smallest of their metadata.  If their copies outweigh an even share,
    their shard is larger than the others, which stay even.  Slots number a
    shard's documents from 0.  Shards may stay empty where there are fewer
    texts; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    names = [f"by{i}" for i in range(len(metadata))]
    rows = stored(docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + OVERHEAD).cast("bigint").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
                              *[F.col(f"`{c}`").alias(name) for c, name in zip(metadata, names)]), "sizes")
    texts = stored(rows.groupBy(*TEXT).agg(F.sum("size").alias("size"), F.count("*").alias("copies"),
                                           *[F.min(name).alias(name) for name in names]), "texts")
    total = texts.agg(F.sum("size").alias("size"), F.sum("copies").alias("copies")).first()
    # Fewer than shards / LARGE texts can weigh that much, and as many can have that many copies.
    is_large = ((F.col("size") > LARGE * (total["size"] or 0) / shards) | (F.col("copies") > LARGE * (total["copies"] or 0) / shards))
    large = sorted(texts.where(is_large).select("size", *TEXT).collect(), reverse=True)
    places, room = _dealt([float(r["size"]) for r in large], float((total["size"] or 0) - sum(r["size"] for r in large)), shards)
    dealt = rows.sparkSession.createDataFrame([(r["text_hash"], r["text_crc32"], shard) for r, shard in zip(large, places)],
                                              "text_hash bigint, text_crc32 bigint, dealt int")
    small = stored(_dimensions(texts.where(~is_large), names), "points")
    tree = kd_tree(small, names or ["within"], shards, room=room)
    found = small.select(*TEXT, tree.at().cast("int").alias("shard"))
    split = stored(rows.select("id", "size", *TEXT).join(F.broadcast(dealt), TEXT, "left"), "dealt")
    placed = (split.where("dealt is not null").select("id", "size", "text_crc32", F.col("dealt").alias("shard"))
              .union(split.where("dealt is null").join(found, TEXT).select("id", "size", "text_crc32", "shard")))
    return numbered(stored(placed, "placed"), "shard", ["id", "text_crc32"], "slot").withColumnRenamed("id", id_col)
