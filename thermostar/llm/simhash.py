"""Near-duplicate documents by SimHash, found by ball hashing.

Every document gets a 64-bit fingerprint of its word shingles.  Documents
whose fingerprints differ in few bits are linked, and linked documents form
a group.

Candidates meet in the middle.  Two fingerprints that differ in three bits
would have to emit all variants within two flipped bits, 2,081 of them, to
share one.  Instead the fingerprint is cut into three blocks, and one block
at a time is blanked.  For any two fingerprints that differ in one to three
bits, some block holds a differing bit; with that block blanked, at most two
differences remain, and the variants within one flipped bit on either side
share a value.  That makes 131 variants of 42 or 43 bits each.  Variants
that meet are verified on the full fingerprints.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermostar.llm.components import connected_components
from thermostar.llm.scratch import free_name, stored, task_count

SEED = 42
BITS = 64
BLOCKS = 3
MAX_DISTANCE = 3
CHUNK = 1 << 16
VARIANTS_PER_TASK = 4_000_000
BIT_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def simhash(text: bytes | None, width: int) -> int:
    """Majority bits of the hashes of all ``width``-word shingles, as a signed number.

    ASCII capitals are lowered.  Fewer words than ``width`` count as one
    shingle, and no words give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - width + 1)
    last = ends[-n:]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, CHUNK):
        spans = zip(starts[i:min(n, i + CHUNK)].tolist(), last[i:i + CHUNK].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans], "<u8")
        for k, column in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            ones[8 * k:8 * k + 8] += np.bincount(column, minlength=256) @ BIT_OF_BYTE
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def simhash_of(text: Column, width: int) -> Column:
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, width) for t in texts], dtype="int64")

    return F.pandas_udf(fingerprints, "bigint")(text.cast("binary"))


def variants(fingerprint: Column) -> Column:
    """All values of a fingerprint with one block blanked and at most one other bit flipped."""
    edges = [BITS * k // BLOCKS for k in range(BLOCKS + 1)]
    masks = []
    for low, high in zip(edges, edges[1:], strict=False):
        keep = [b for b in range(BITS) if not low <= b < high]
        kept = _signed(sum(1 << b for b in keep))
        masks += [(kept, 0), *((kept, _signed(1 << b)) for b in keep)]
    table = F.array(*[F.struct(F.lit(k).cast("bigint").alias("keep"), F.lit(f).cast("bigint").alias("flip")) for k, f in masks])
    return F.transform(table, lambda m: fingerprint.bitwiseAND(m["keep"]).bitwiseXOR(m["flip"]))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within the runs of equal variants; rows arrive sorted by variant.

    A run may continue in the next batch, so its rows wait for it.
    """
    held = np.zeros((2, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([held, [batch.column(0).to_numpy(), batch.column(1).to_numpy()]], axis=1)
        if not rows.shape[1]:
            continue
        cut = np.searchsorted(rows[0], rows[0, -1])
        held = rows[:, cut:]
        yield _run_links(rows[:, :cut])
    yield _run_links(held)


def _run_links(rows: np.ndarray) -> pa.RecordBatch:
    keys, prints = rows
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(keys)))
    pair = starts[sizes == 2]
    a, b = prints[pair], prints[pair + 1]
    near = np.bitwise_count((a ^ b).view(np.uint64)) <= MAX_DISTANCE
    found = [np.stack([a[near], b[near]])]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
        found.append(_spanning_links(prints[start:start + size]))
    a, b = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _spanning_links(prints: np.ndarray) -> np.ndarray:
    """Links that join whatever is linked in one run, one fewer than its members at most."""
    rest, queue, found = np.unique(prints), [], []
    while len(rest):
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        at = queue.pop()
        near = np.bitwise_count((rest ^ at).view(np.uint64)) <= MAX_DISTANCE
        reached, rest = rest[near], rest[~near]
        if len(reached):
            found.append(np.stack([np.full(len(reached), at), reached]))
            queue.extend(reached)
    return np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)


def near_duplicate_groups(docs: DataFrame, width: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, fingerprint (signed) and component_id.

    component_id is the smallest id among all documents that can be reached
    over links of at most three differing bits, the document itself
    included.  Copies share a fingerprint and are compared once.  Texts
    without words, null ones too, have fingerprint 0 and are linked like any
    others.  Other columns of ``docs`` are ignored; repeated rows give
    repeated results, and a null id is never the smallest of several.
    """
    marked = stored(docs.select(F.col(id_col).alias("id"), simhash_of(F.col(text_col), width).alias("fingerprint")), "simhash")
    prints = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "prints")
    tasks = task_count(docs, 131 * prints.count(), VARIANTS_PER_TASK)
    emitted = prints.select(F.explode(variants(F.col("fingerprint"))).alias("variant"), "fingerprint")
    links = (emitted.repartition(tasks, "variant").sortWithinPartitions("variant")
             .mapInArrow(_links, "a bigint, b bigint").distinct())
    groups = connected_components(stored(links, "links"))
    linked = prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint")
    firsts = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = linked.join(firsts, "component").select("fingerprint", "component_id")
    named = prints.join(classes, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return (marked.join(stored(named, "print-groups"), "fingerprint")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of every group, with all its columns.

    Rows that repeat an id count as one document.  Documents without an id
    stay, since they cannot be told apart.
    """
    groups = near_duplicate_groups(docs, width, id_col, text_col)
    other = free_name(docs, "other_id")
    others = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias(other))
    return docs.join(others, F.col(id_col) == F.col(other), "left_anti")
