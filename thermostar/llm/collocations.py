"""Phrases whose words occur together more often than apart.

Only the longest windows are counted: every word with the words that lead it
by one, two and so on, padded with nulls at the end of a piece.  The counts of
all shorter phrases are sums over windows that begin with them, which ROLLUP
gives.

Most windows of a large corpus are unique and of no interest.  So earlier
passes find the pairs of words that occur often enough, then the triples whose
pairs do, and so on; windows end where no such phrase goes on.  Each pass
leaves a table of bits of fixed size.  Two phrases that share a bit let more
windows through but change no count.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermostar.llm.scratch import stored

BREAKS = b".,;:!?\n\x0b\x0c\r"
# Small letters for A-Z, a stop for every character that ends a piece, a space for a tab.
PLAIN = bytes(ord(".") if c in BREAKS else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
CHUNK_BYTES = 4 << 20
BATCH_ROWS = 1 << 16
TABLE_BITS = 27  # 16 MB, enough for some ten million frequent phrases of a size; more of them need more bits
UNKNOWN = "und"


def read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """(lang, distinct words, text as word numbers) of a bounded number of texts; number 0 ends a piece."""
    waiting: dict[str, list[bytes]] = {}
    size = 0

    def numbered() -> Iterator[tuple[str, list[bytes], np.ndarray]]:
        for lang, texts in waiting.items():
            tokens = b"\n".join([*texts, b""]).translate(PLAIN).replace(b".", b" . ").split()
            words = list(dict.fromkeys([b".", *tokens]))
            numbers = {w: i for i, w in enumerate(words)}
            yield lang, words, np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            waiting.setdefault(lang, []).append(text)
            size += len(text)
            if size > CHUNK_BYTES:
                yield from numbered()
                waiting, size = {}, 0
    yield from numbered()


def _hashes(lang: str, words: list[bytes], text: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` words from every place of the text on, and of the language."""
    codes = pd.util.hash_array(np.array([lang.encode(), *words], object), categorize=False)
    found = np.full(len(text), codes[0])
    for lead in range(size):
        found = found[:len(text) - lead] * np.uint64(0x9E3779B97F4A7C15) + codes[1:][text[lead:]]
    return found


def _reach(lang: str, words: list[bytes], text: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """How many words a window may take from every place on, by the tables for two, three and more words."""
    reach = (text > 0).astype(np.int64)
    for size, table in enumerate(tables, 2):
        places = _extensible(reach, size)
        bits = _hashes(lang, words, text, size)[places] >> np.uint64(64 - TABLE_BITS)
        known = table[bits >> np.uint64(6)] >> (bits & np.uint64(63)).astype(np.int64) & 1
        reach[places[known == 1]] = size
    return reach


def _extensible(reach: np.ndarray, size: int) -> np.ndarray:
    """Places where both parts of ``size`` words that leave out the last or first are frequent."""
    return np.flatnonzero((reach[:-1] >= size - 1) & (reach[1:] >= size - 1))


def frequent_phrases(texts: DataFrame, least: int, tables: list[Broadcast]) -> np.ndarray:
    """Bits, 64 to a number, at the hashes of all phrases one word longer than the last table's that are frequent."""
    size = len(tables) + 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, text in read_words(batches):
            places = _extensible(_reach(lang, words, text, [t.value for t in tables]), size)
            keys, counts = np.unique(_hashes(lang, words, text, size)[places], return_counts=True)
            for start in range(0, len(keys), BATCH_ROWS):
                yield pa.record_batch([keys.view(np.int64)[start:start + BATCH_ROWS], counts[start:start + BATCH_ROWS]], ["phrase", "n"])

    frequent = texts.mapInArrow(count, "phrase bigint, n bigint").groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    places = frequent.select(F.shiftrightunsigned("phrase", 64 - TABLE_BITS).alias("place"))
    bit = F.expr("shiftleft(1L, CAST(place & 63 AS INT))")
    found = places.groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()  # at most a row per number of the table
    table = np.zeros(1 << TABLE_BITS - 6, np.int64)
    table[found["at"].to_numpy()] = found["bits"].to_numpy()
    return table


def windows(text: np.ndarray, reach: np.ndarray, distinct_words: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct windows as columns of word numbers, 0 being padding, and their counts."""
    starts = np.flatnonzero(reach)
    ahead = np.append(text, np.zeros(longest, np.int64))
    kept = np.stack([np.where(reach[starts] > lead, ahead[starts + lead], 0) for lead in range(longest)])
    keys, distinct = kept[0], distinct_words
    for column in kept[1:]:
        if distinct * distinct_words >= 1 << 62:
            values, keys = np.unique(keys, return_inverse=True)
            distinct = len(values)
        keys = keys * distinct_words + column
        distinct *= distinct_words
    _, places, counts = np.unique(keys, return_index=True, return_counts=True)
    return kept[:, places], counts


def phrase_counts(docs: DataFrame, longest: int, least: int, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """(lang, words, n) of every phrase of up to ``longest`` words with at least ``least`` occurrences.

    An empty array of words stands for the language: its n counts all words.
    """
    names = [f"w{i}" for i in range(1, longest + 1)]
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    tables: list[Broadcast] = []
    for _ in range(2, longest + 1):
        tables.append(docs.sparkSession.sparkContext.broadcast(frequent_phrases(texts, least, list(tables))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, text in read_words(batches):
            found, counts = windows(text, _reach(lang, words, text, [t.value for t in tables]), len(words), longest)
            spelled = pa.array([None, *words[1:]], pa.binary()).cast(pa.string())
            for start in range(0, len(counts), BATCH_ROWS):
                part = found[:, start:start + BATCH_ROWS]
                yield pa.record_batch([pa.array([lang] * part.shape[1]), *(spelled.take(pa.array(c)) for c in part), counts[start:start + BATCH_ROWS]],
                                      ["lang", *names, "n"])

    counted = texts.mapInArrow(count, f"lang string, {', '.join(f'{c} string' for c in names)}, n bigint")
    sums = (counted.groupBy("lang", *names).agg(F.sum("n").alias("n")).rollup("lang", *names)
            .agg(F.sum("n").alias("n"), F.grouping_id().alias("level")).where("lang is not null"))
    # Padding repeats the count of a shorter phrase in part; only a full row of words is a phrase of its level.
    phrases = (sums.withColumn("words", F.array_compact(F.array(*names))).where(F.size("words") == longest - F.bit_count("level"))
               .where((F.col("n") >= least) | (F.size("words") == 0)))
    return stored(phrases.select("lang", "words", "n"), "phrase-counts")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, share: int = 50,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language whose parts belong together most.

    Texts are lower-cased (A-Z) and split into pieces at ``.,;:!?`` and line
    ends; phrases of 2 to ``longest`` words lie within a piece.  A phrase that
    occurs a times is cut where a * a / (l * r) is smallest, l and r being the
    occurrences of its two parts; its score is that value in millionths,
    rounded down.  Phrases inside a longer one are left out if the longer one
    has at least ``share`` percent of their occurrences.

    Null texts are empty, a null language is ``und``, and repeated rows count
    each time.  Result: lang, rank, phrase, a, l, r, n (all words of the
    language) and score.
    """
    grams = phrase_counts(docs, longest, least, lang_col, text_col)
    candidates = grams.where(F.size("words") > 1)
    parts = grams.select("lang", F.col("words").alias("part"), F.col("n").alias("f"))
    cut = F.posexplode(F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.struct(
        F.slice("words", F.lit(1), k).alias("left"), F.slice("words", k + 1, F.size("words") - k).alias("right"))))
    cuts = candidates.select("lang", "words", F.col("n").alias("a"), cut.alias("k", "cut")).select("lang", "words", "a", "k", "cut.*")
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.withColumnsRenamed({"part": side, "f": count}), ["lang", side])
    wide = {c: F.col(c).cast("decimal(38,0)") for c in "alr"}
    exact = cuts.withColumns({f"_{c}": v for c, v in wide.items()}).withColumn("score", F.expr("(_a * _a * 1000000) div (_l * _r)"))
    scored = exact.groupBy("lang", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda start: F.slice("words", start, size)))))
    covered = (candidates.where(F.size("words") > 2).select("lang", inner.alias("words"), F.col("n").alias("longer"))
               .groupBy("lang", "words").agg(F.max("longer").alias("longer")))
    alone = scored.join(covered, ["lang", "words"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))
    phrase = F.concat_ws(" ", "words")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (alone.select("lang", phrase.alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))
    totals = grams.where(F.size("words") == 0).select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
