"""Document fingerprints by consistent weighted sampling.

The terms of a document are its word shingles, weighted by how often they
occur.  Consistent weighted sampling draws one (term, level) pair so that two
documents draw the same pair with a probability equal to their generalised
Jaccard similarity, the sum of the smaller weights over the sum of the
larger ones.  Weights are counts, so a term of weight w has the levels 0 to
w - 1, and every pair of a document is as likely to be drawn as any other.

Every slot of a fingerprint draws among all pairs.  The draws share their
work: in each round every pair falls into one slot, at a cost, and a slot
keeps the cheapest pair of the first round that reaches it.  Long documents
fill all slots in a round or two.  Slots and costs depend on the pair alone,
so no pair is favoured, and the share of equal slots estimates the similarity
without bias.
"""
from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SLOTS = 128
WIDTH = 5
EMPTY = 0
FALLS = 7
LEVEL = np.uint64(0x9E3779B97F4A7C15)
UNFILLED = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mixed(values: np.ndarray, salt: int) -> np.ndarray:
    """A well-spread 64-bit number for each value and salt."""
    values = values ^ np.uint64(salt * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


class Words(dict):
    """Hashes of words, computed once each while the table is of reasonable size."""

    limit = 500_000

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < self.limit:
            self[word] = value
        return value


def shingle_hashes(text: bytes, known: Words, width: int = WIDTH) -> np.ndarray:
    """One 64-bit number per shingle of ``width`` words; fewer words make one shingle, none make no shingle."""
    words = text.split()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    n = max(1, len(words) - width + 1) if words else 0
    total = np.full(n, len(words) if len(words) < width else width, np.uint64)
    for i in range(min(width, len(words))):
        total = _mixed(total ^ hashes[i:i + n], i + 1)
    return total


def pairs(terms: np.ndarray) -> np.ndarray:
    """One number per (term, level), where a term that occurs w times has levels 0 to w - 1."""
    terms = np.sort(terms)
    place = np.arange(len(terms))
    first = np.maximum.accumulate(np.where(np.diff(terms, prepend=~terms[:1]) != 0, place, 0))
    return terms + (place - first).astype(np.uint64) * LEVEL


def draw(drawn_from: np.ndarray, slots: int) -> np.ndarray:
    """What each slot draws: round and cost of a pair, which together identify it.

    Rounds are worked off in batches that probably fill all slots.  In the
    first ``slots`` rounds a hash chooses the slot.  In as many further ones
    all pairs meet in one slot after the other, so none stays empty.
    """
    best = np.full(slots, UNFILLED)
    batch, start = -(-FALLS * slots // len(drawn_from)), 0
    while start < 2 * slots and (best == UNFILLED).any():
        turn = np.arange(start, min(start + batch, 2 * slots), dtype=np.uint64)[:, None]
        fall = _mixed(drawn_from ^ _mixed(turn, 11), 12)
        slot = np.where(turn < slots, fall % np.uint64(slots), turn - np.uint64(slots)) if start + batch > slots else fall % np.uint64(slots)
        np.minimum.at(best, slot.astype(np.int64).ravel(), (turn << np.uint64(48) | fall >> np.uint64(16)).ravel())
        start += batch
    return best


def fingerprint(text: bytes | None, known: Words, slots: int = SLOTS, width: int = WIDTH) -> str:
    """Four hexadecimal digits per slot; all are 0 for a text without words, and no slot is 0000 otherwise."""
    terms = shingle_hashes(text or b"", known, width)
    drawn = np.zeros(slots, np.uint16)
    if len(terms):
        drawn[:] = _mixed(draw(pairs(terms), slots), 17) % np.uint64(0xFFFF) + np.uint64(1)
    return drawn.astype(">u2").tobytes().hex()


def fingerprint_of(text: Column, slots: int = SLOTS, width: int = WIDTH) -> Column:
    """Fingerprint of each whole text; null and wordless texts have an empty one."""
    def fingerprints(texts: pd.Series) -> pd.Series:
        known = Words()
        return pd.Series([fingerprint(t, known, slots, width) for t in texts], dtype=object)

    return F.pandas_udf(fingerprints, "string")(text.cast("binary"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated similarity of two fingerprints, 0 to 1; two empty ones are alike."""
    def shares(left: pd.Series, right: pd.Series) -> pd.Series:
        if left.empty:
            return pd.Series(dtype=float)
        x, y = (np.frombuffer(bytes.fromhex("".join(s)), ">u2").reshape(len(s), -1) for s in (left, right))
        filled = ((x != EMPTY) | (y != EMPTY)).sum(axis=1)
        same = ((x == y) & (x != EMPTY)).sum(axis=1)
        return pd.Series(np.where(filled > 0, same / np.maximum(filled, 1), 1.0))

    return F.pandas_udf(shares, "double")(a, b)
