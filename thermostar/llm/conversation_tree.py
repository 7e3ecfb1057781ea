"""Totals over the prefix tree of conversations, by parallel tree contraction.

Conversations that begin alike share nodes: every distinct sequence of first
turns is one.  What a node's subtree holds is summed without walking the tree
level by level, since a single long conversation would then cost a round per
turn.  Instead the tree shrinks in rounds of joins:

* rake: every leaf is settled and hands its total to its parent;
* compress: about half of the nodes in unary chains leave, each handing what
  it holds to its only child, which now hangs below the next node up.

Once nothing is left, the nodes that were compressed return in reverse order
and take their total from the child they had.  The number of rounds grows with
the logarithm of the tree's size.
"""
from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermostar.llm.scratch import stored

WORD = r"[^\x20\x09-\x0D]+"
IDS_AT_ONCE = 4096
NOBODY = hashlib.sha256(b"").hexdigest()


def ordered_turns(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(id, turns) from a row per turn: turns by number, a missing one first, then by role and text."""
    said = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    talks = conversations.groupBy(id_col).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    return talks.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))


def _prefixes(turns: Column) -> Column:
    """A digest of every beginning of a conversation, from no turn to all."""
    def longer(digests: Column, turn: Column) -> Column:
        before = F.element_at(digests, -1)
        return F.array_append(digests, F.sha2(F.concat_ws("\n", before, F.length(turn["role"]), turn["role"], turn["text"]), 256))

    return F.aggregate(turns, F.array(F.lit(NOBODY)), longer)


def _tree(talks: DataFrame) -> DataFrame:
    """One row per node: its parent, depth, smallest member, members and own saving."""
    words = F.concat(F.array(F.lit(0)), F.transform("turns", lambda t: F.regexp_count(t["text"], F.lit(WORD))))
    steps = F.arrays_zip(F.col("path").alias("node"), F.concat(F.array(F.lit(None).cast("string")), "path").alias("parent"), words.alias("words"))
    passed = talks.select("id", F.posexplode(F.slice(steps, F.lit(1), F.size("path"))).alias("depth", "step")).select("id", "depth", "step.*")
    nodes = passed.groupBy("node", "parent", "depth", "words").agg(F.min("id").alias("id"), F.count("*").alias("members"))
    return stored(nodes.withColumn("saved", (F.col("members") - 1) * F.col("words")), "tree-nodes")


def subtree_totals(nodes: DataFrame, sums: list[str]) -> DataFrame:
    """(node, and each of ``sums``) totalled over the subtree of every node.

    ``nodes`` has the columns node, parent (null at a root), depth and
    ``sums``; every parent is a node and less deep than its children.
    """
    held = [f"above_{c}" for c in sums]  # what a node owes its parent beside its own total
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))
    tree = stored(nodes.select("node", "parent", "depth", *sums, *[F.lit(0).cast("bigint").alias(c) for c in held])
                  .join(children, "node", "left").fillna(0, ["children"]), "tree")
    bits = max((nodes.agg(F.max("depth")).first()[0] or 0).bit_length(), 1)
    settled, removed, step = [], [], 0
    while not tree.isEmpty():
        tree, leaves = _rake(tree, sums, held)
        settled.append(leaves)
        tree, gone = _compress(tree, sums, held, step % bits)
        if gone is not None:
            removed.append(gone)
        step += 1
    totals = settled[0].select("node", *sums) if settled else nodes.select("node", *sums)
    for leaves in settled[1:]:
        totals = totals.union(leaves)
    for gone in reversed(removed):
        below = totals.withColumnsRenamed({"node": "child", **{c: f"below_{c}" for c in sums}})
        back = gone.join(below, "child").select("node", *[(F.col(c) + F.col(f"below_{c}")).alias(c) for c in sums])
        totals = totals.union(stored(back, "expanded"))
    return totals


def _rake(tree: DataFrame, sums: list[str], held: list[str]) -> tuple[DataFrame, DataFrame]:
    """The tree without its leaves, whose totals went to their parents, and the leaves' totals."""
    leaves = tree.where("children = 0")
    given = leaves.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("fewer"), *[F.sum(F.col(c) + F.col(h)).alias(f"more_{c}") for c, h in zip(sums, held, strict=True)])
    left = tree.where("children > 0").join(given, "node", "left").select(
        "node", "parent", "depth", *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in sums], *held,
        (F.col("children") - F.coalesce("fewer", F.lit(0))).alias("children"))
    return stored(left, "raked"), leaves.select("node", *sums)


def _compress(tree: DataFrame, sums: list[str], held: list[str], bit: int) -> tuple[DataFrame, DataFrame | None]:
    """The tree without some of the nodes that have one child, and these nodes with that child, if any.

    A node leaves if digit ``bit`` of its depth is 1 and that of its child is
    0, so no two neighbours leave together.
    """
    digit = F.shiftright("depth", bit) % 2
    middle = tree.where((F.col("children") == 1) & F.col("parent").isNotNull() & (digit == 1)).select(
        F.col("node").alias("gone"), F.col("parent").alias("up"), *[F.col(c).alias(f"own_{c}") for c in sums], *[F.col(h).alias(f"own_{h}") for h in held])
    pairs = stored(tree.where(digit == 0).select(F.col("node").alias("child"), F.col("parent").alias("gone"), *held)
                   .join(middle, "gone"), "compressed")
    if pairs.isEmpty():
        return tree, None
    removed = pairs.select(F.col("gone").alias("node"), "child", *[(F.col(f"own_{c}") + F.col(h)).alias(c) for c, h in zip(sums, held, strict=True)])
    moved = pairs.select(F.col("child").alias("node"), "up", *[
        (F.col(h) + F.col(f"own_{c}") + F.col(f"own_{h}")).alias(f"new_{h}") for c, h in zip(sums, held, strict=True)])
    left = (tree.join(pairs.select(F.col("gone").alias("node")), "node", "left_anti").join(moved, "node", "left")
            .select("node", F.coalesce("up", "parent").alias("parent"), "depth", *sums,
                    *[F.coalesce(f"new_{h}", h).alias(h) for h in held], "children"))
    return stored(left, "shrunk"), removed


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    node, digest = None, None
    for batch in batches:
        done = []
        for at, ids in zip(batch["node"], batch["ids"], strict=True):
            if at != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = at, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def _ends(talks: DataFrame) -> DataFrame:
    """(node, ends_sha256): digest of the ids of the conversations that end at a node.

    A digest needs its input in order, so the ids of a node pass through one
    task, but as a stream of short pieces that are never held together.
    """
    piece = F.floor(F.col("id") / F.lit(IDS_AT_ONCE))
    pieces = (talks.select(F.element_at("path", -1).alias("node"), "id").groupBy("node", piece.alias("piece"))
              .agg(F.concat_ws(",", F.sort_array(F.collect_list("id")).cast("array<string>")).alias("ids")))
    return (pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
            .mapInPandas(_digests, "node string, ends_sha256 string"))


def conversation_tree(talks: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per node of the prefix tree, from the root that all conversations share.

    ``talks`` has one row per conversation: a whole-number id and ``turns``, an
    array of (role, text) that may be empty (see ``ordered_turns``).  Null
    turns, roles and texts are empty ones.  Ids are unique; a conversation
    without one takes no part.  An empty table has no nodes.

    Result: conv_id, the smallest conversation that begins like this; depth in
    turns; the parent's conv_id; n_convs that begin like this; n_children;
    and over the subtree n_leaves and saved_tokens, the words that need not be
    repeated because each shared turn is stored once.  ends_sha256 digests the
    ids of the conversations that end at the node.
    """
    empty = F.array().cast("array<struct<role:string,text:string>>")
    clean = F.transform(F.coalesce("turns", empty), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    known = stored(talks.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), clean.alias("turns"))
                   .withColumn("path", _prefixes(F.col("turns"))), "talks")
    nodes = _tree(known)
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    counted = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"])
                     .withColumn("leaves", (F.col("n_children") == 0).cast("bigint")), "counted-nodes")
    totals = subtree_totals(counted.select("node", "parent", "depth", "leaves", "saved"), ["leaves", "saved"])
    totals = totals.select("node", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("id").alias("parent_conv_id"))
    return (counted.join(parents, "parent", "left").join(totals, "node").join(_ends(known), "node", "left")
            .select(F.col("id").alias("conv_id"), F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", F.col("members").alias("n_convs"),
                    "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NOBODY)).alias("ends_sha256")))
