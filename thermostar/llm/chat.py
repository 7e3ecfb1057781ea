"""Format conversations for training, with shared first turns stored once.

Conversations that begin alike form a prefix tree whose nodes are turns.  The
tree is written depth-first, so the tokens of a shared turn appear once.
Every node says where its tokens stand in the stream, which position ids they
have (counted along its own conversation), and up to where later tokens may
attend to them: to the end of the node's subtree.  A token thus sees its
ancestors and nothing of other branches.

A turn reads ``<|role|>``, a line break, the text, ``<|end|>`` and a line
break.  Inside texts and roles a backslash is put into every ``<|``, and one
more where backslashes already stand between the two signs, so that markers
in a text can be told from real ones and the text can be restored exactly.
"""
from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermostar.llm.scratch import stored
from thermostar.llm.tokens import encode, load_encoding, rank_path

END = "<|end|>\n"
TURN = re.compile(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)
TRAINED_ROLE = "assistant"
PACK = 400
NODE = ("pack bigint, node int, parent int, ids array<int>, start bigint, position bigint, visible_until bigint, "
        "loss_from int, loss_to int, conversations array<{id}>")


def escape(text: str) -> str:
    """Put one more backslash between the signs of every marker's beginning or end."""
    return re.sub(r"\|(\\*)>", r"|\1\\>", re.sub(r"<(\\*)\|", r"<\1\\|", text))


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", re.sub(r"\|(\\*)\\>", r"|\1>", text))


def header(role: str) -> str:
    return f"<|{escape(role)}|>\n"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def _tree_writer(ranks: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def write(rows: pd.DataFrame) -> pd.DataFrame:
        encoding, pack = load_encoding(ranks, special=False), rows["pack"].iloc[0]
        paths = [[(t["role"] or "", t["text"] or "") for t in turns] for turns in rows["turns"]]
        nodes, stack, at = [], [], 0
        for path, talk in sorted(zip(paths, rows["id"], strict=True), key=lambda r: (r[0], pd.isna(r[1]), r[1])):
            shared = 0
            while shared < min(len(stack), len(path)) and stack[shared][0] == path[shared]:
                shared += 1
            for _, node in stack[shared:]:
                node["visible_until"] = at
            del stack[shared:]
            for role, text in path[shared:]:
                parts = [encode(encoding, p).tolist() for p in (header(role), escape(text), END)]
                above = stack[-1][1] if stack else None
                trained = role == TRAINED_ROLE
                node = {"pack": pack, "node": len(nodes), "parent": above["node"] if above else -1, "ids": sum(parts, []), "start": at,
                        "position": above["position"] + len(above["ids"]) if above else 0, "visible_until": at,
                        "loss_from": len(parts[0]) if trained else 0, "loss_to": len(parts[0]) + len(parts[1]) if trained else 0,
                        "conversations": []}
                at += len(node["ids"])
                nodes.append(node)
                stack.append(((role, text), node))
            stack[-1][1]["conversations"].append(talk)
        for _, node in stack:
            node["visible_until"] = at
        return pd.DataFrame(nodes)

    return write


def _path(turns: Column) -> Column:
    """Hashes of a conversation's beginnings: of none, one, two turns and so on, and last of the whole with its end."""
    def longer(path: Column, turn: Column) -> Column:
        return F.array_append(path, F.xxhash64(F.element_at(path, -1), F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))))

    return F.aggregate(turns, F.array(F.lit(0)).cast("array<bigint>"), longer,
                       lambda path: F.array_append(path, F.xxhash64(F.element_at(path, -1), F.lit(END))))


def _dealt(talks: DataFrame) -> DataFrame:
    """(id, turns, pack): conversations stay together for as long as those with the same beginning fit a pack.

    A beginning is crowded if more than ``PACK`` conversations have it.  Those
    that leave the same crowded beginning are dealt by their next turn, or by
    id where they are equal to the end.
    """
    steps = talks.select("id", F.explode(F.slice("path", F.lit(2), F.size("path"))).alias("beginning"))
    crowded = stored(steps.groupBy("beginning").agg(F.count("*").alias("n")).where(F.col("n") > PACK).select("beginning"), "crowded")
    depths = steps.join(crowded, "beginning", "left_semi").groupBy(F.col("id").alias("deep_id")).agg(F.count("*").cast("int").alias("deep"))
    depth = F.coalesce("deep", F.lit(0))
    placed = stored(talks.join(depths, F.col("id").eqNullSafe(F.col("deep_id")), "left")
                    .select("id", "turns", F.get("path", depth).alias("shared"),
                            F.coalesce(F.get("path", depth + 1), F.xxhash64("id")).alias("branch")), "branches")
    parts = stored(placed.groupBy(F.col("shared").alias("at")).agg(F.ceil(F.count("*") / PACK).alias("parts")), "parts")
    return (placed.join(parts, F.col("shared") == F.col("at"))
            .select("id", "turns", F.xxhash64("shared", F.pmod("branch", "parts")).alias("pack")))


def conversation_trees(conversations: DataFrame, ranks: str | None = None, id_col: str = "conv_id") -> DataFrame:
    """One row per node of the prefix trees, with its token ids and attention span.

    ``conversations`` has a row per turn: id, turn, role and text.  Turns are
    ordered by number, then role and text; repeated rows are repeated turns.
    Null roles and texts are empty ones, and a null id is a conversation of
    its own.  ``conversations`` in the result lists those that end at a node;
    loss_from and loss_to bound the tokens of an assistant's text.

    Trees are written in packs of bounded size, and offsets count from the
    start of a pack.  Where more conversations begin alike than fit a pack,
    they are dealt over several by the first turn in which they differ, and
    each pack has its own copy of the turns before it.
    """
    id_type = conversations.schema[id_col].dataType.simpleString()
    talks = stored(conversations.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
                   .withColumn("path", _path(F.col("turns"))), "conversations")
    return _dealt(talks).groupBy("pack").applyInPandas(_tree_writer(rank_path(ranks)), NODE.format(id=id_type))


def read_conversations(nodes: DataFrame, ranks: str | None = None) -> DataFrame:
    """(id, formatted, trained) of every conversation, read back from its tokens.

    trained lists the texts under the loss mask, still escaped, in order.
    """
    path = rank_path(ranks)
    id_type = nodes.schema["conversations"].dataType.elementType.simpleString()

    def read(rows: pd.DataFrame) -> pd.DataFrame:
        encoding = load_encoding(path, special=False)
        by_node = {r.node: r for r in rows.itertuples()}

        def upwards(node: int) -> Iterator:
            while node >= 0:
                yield by_node[node]
                node = by_node[node].parent

        found = []
        for last in (r for r in by_node.values() if len(r.conversations)):
            way = list(upwards(last.node))[::-1]
            formatted = encoding.decode([i for n in way for i in n.ids], errors="strict")
            trained = [encoding.decode(list(n.ids[n.loss_from:n.loss_to]), errors="strict") for n in way if n.loss_to]
            found += [(c, formatted, trained) for c in last.conversations]
        return pd.DataFrame(found, columns=["id", "formatted", "trained"])

    return nodes.groupBy("pack").applyInPandas(read, f"id {id_type}, formatted string, trained array<string>")
