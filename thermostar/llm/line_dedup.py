"""Remove lines that repeat an earlier line of the corpus, exactly or nearly.

Equal lines are found by grouping, whatever their length.  Lines that are long
enough are also joined on edit distance by segments: if two lines are within k
edits, at least one of k + 1 segments of the shorter line occurs unchanged in
the longer one, and only at a few places, given both lengths.  Each distinct
long line is indexed under its own segments, and looks up the substrings that
could be segments of a line of its length or up to k shorter.  Letter counts
sort out most of the lines that meet; the rest are compared by the banded
edit distance.  All keys are computed where the text is read, and texts
travel only for lines that meet.

Where many lines share a segment, as log lines do that differ in a number, a
single edit is narrowed down further: the rest of the line is cut into parts,
and two lines meet if they agree in all but one part.

Only DataFrame expressions are used.
"""
from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from thermostar.llm.scratch import free_name, stored

LETTERS = "entiaors"
BUCKETS = 1 << 20
POSITIONS = 1 << 31
CROWD = 100
PARTS = 8
LINE = ["h", "g"]
PAIR = ["a_h", "a_g", "b_h", "b_g"]


def lookups(edits: int) -> list[tuple[int, int, int]]:
    """(shorter by, segment, shift) of every substring that a line looks up.

    The first edits + 1 entries, neither shorter nor shifted, are the line's
    own segments.  A segment with i others before it can be shifted by at most
    i edits on its left, and by what the edits on its right leave of the
    difference in length.
    """
    found = [(0, i, 0) for i in range(edits + 1)]
    for less in range(edits + 1):
        for i in range(edits + 1):
            low, high = max(-i, less - (edits - i)), min(i, less + (edits - i))
            found += [(less, i, shift) for shift in range(low, high + 1) if (less, shift) != (0, 0)]
    return found


def _key(line: Column, size: Column, edits: int, less: int, segment: int, shift: int) -> Column:
    of = size - less
    start = F.floor(of * segment / (edits + 1)).cast("int")
    end = F.floor(of * (segment + 1) / (edits + 1)).cast("int")
    return F.xxhash64(F.lit(segment), of, line.substr(start + shift + 1, end - start))


def _letters(line: Column) -> Column:
    """How often each of eight letters occurs, modulo 256, in the bytes of one number."""
    counts = [F.length(line) - F.length(F.replace(line, F.lit(c), F.lit(""))) for c in LETTERS]
    return reduce(Column.bitwiseOR, [F.shiftleft(c.cast("bigint").bitwiseAND(255), 8 * i) for i, c in enumerate(counts)])


def _letter_distance(a: Column, b: Column) -> Column:
    def byte(value: Column, i: int) -> Column:
        return F.shiftrightunsigned(value, 8 * i).bitwiseAND(255)

    gaps = [F.abs(byte(a, i) - byte(b, i)) for i in range(len(LETTERS))]
    return reduce(add, [F.least(gap, 256 - gap) for gap in gaps])


def _lines(docs: DataFrame, min_chars: int, id_col: str, text_col: str) -> DataFrame:
    """(id, number, line, h, g, place) of every line, except blank ones under ``min_chars``.

    h and g identify the line's text.  place orders lines by document, then
    by number; ids that are not whole numbers are ordered by a hash.
    """
    whole = isinstance(docs.schema[id_col].dataType, IntegralType)
    split = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(F.col(text_col), "\n")).alias("number", "line"))
    order = F.coalesce(F.col("id").cast("bigint") if whole else F.xxhash64("id"), F.lit(-(1 << 63)))
    return (split.where((F.length("line") >= min_chars) | F.col("line").rlike(r"\S"))
            .withColumns({"h": F.xxhash64("line"), "g": F.hash("line"),
                          "place": order.cast("decimal(20,0)") * F.lit(POSITIONS).cast("decimal(10,0)") + F.col("number").cast("decimal(10,0)")}))


def _among(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """Leave out most lines that are not ``wanted`` before a shuffle.

    The filter is a table of at most ``BUCKETS`` numbers, whatever the size
    of ``wanted``, and so it can be broadcast.
    """
    buckets = wanted.select(F.pmod("h", F.lit(BUCKETS)).alias("bucket")).distinct()
    return lines.join(F.broadcast(buckets), F.pmod(F.col("h"), F.lit(BUCKETS)) == F.col("bucket"), "left_semi")


def _crowded(index: DataFrame) -> DataFrame:
    """The keys under which more than ``CROWD`` lines are indexed."""
    return stored(index.groupBy("key").agg(F.count("*").alias("lines")).where(F.col("lines") > CROWD).select("key"), "crowded-keys")


def _narrowed_pairs(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs of lines that differ in a short part only, among lines that share a crowded half.

    ``members`` names lines (h, g) and the lookup ``at`` by which they met:
    the first or second half, of a line of equal length or one shorter.  A
    single edit must lie in the other half.  That stretch is cut into parts,
    and lines meet again if all but one part agree.  Parts that are still
    crowded are cut further, down to one character: there, the lines that
    meet are bounded by the alphabet, and nearly all are within one edit.
    """
    wanted = stored(members.select(*LINE).distinct(), "crowded-names")
    texts = stored(_among(lines, wanted).join(wanted, LINE, "left_semi").groupBy(*LINE).agg(F.first("line").alias("line")), "crowded-texts")
    less, size = F.floor(F.col("at") / 2).cast("int"), F.length("line") - F.col("less")
    half, first = F.floor(size / 2).cast("int"), F.col("at") % 2 == 0
    stretches = (members.join(texts, LINE).withColumn("less", less)
                 .select(*LINE, "line", "less", F.when(first, half).otherwise(0).alias("low"), F.when(first, size).otherwise(half).alias("high")))
    pairs = None
    while True:
        start, end = (F.col("low") + F.floor((F.col("high") - F.col("low")) * (F.col("part") + i) / PARTS).cast("int") for i in (0, 1))
        before, after = F.col("line").substr(F.lit(1), F.col("start")), F.col("line").substr(F.col("end") + F.col("less") + 1, F.length("line"))
        cut = stored(stretches.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))).withColumns({"start": start, "end": end})
                     .where("end > start").select(*LINE, "less", "start", "end", F.xxhash64("start", "end", size, before, after).alias("key")), "cut-lines")
        crowded = _crowded(cut.where("less = 0 and end - start > 1"))
        open_keys = cut.join(crowded, "key", "left_anti")
        a = open_keys.where("less = 0").select("key", F.col("h").alias("a_h"), F.col("g").alias("a_g"))
        b = open_keys.select("key", "less", F.col("h").alias("b_h"), F.col("g").alias("b_g"))
        met = stored(a.join(b, "key").where("a_h < b_h or (less = 1 and a_h != b_h)").select(*PAIR).distinct(), "narrowed-pairs")
        pairs = met if pairs is None else pairs.union(met)
        if crowded.isEmpty():
            return pairs
        stretches = (cut.join(crowded, "key", "left_semi").join(texts, LINE)
                     .select(*LINE, "line", "less", F.col("start").alias("low"), F.col("end").alias("high")))


def near_lines(lines: DataFrame, known: DataFrame, edits: int) -> DataFrame:
    """(h, g) of the distinct lines that are within ``edits`` edits of one that comes earlier."""
    found = lookups(edits)
    keys, traits = [F.col(f"key{i}") for i in range(len(found))], [*LINE, "letters"]
    same_length = sum(less == 0 for less, _, _ in found)
    index = known.select(F.explode(F.array(*keys[:edits + 1])).alias("key"), *[F.col(c).alias(f"a_{c}") for c in traits])
    probes = known.select(F.posexplode(F.array(*keys)).alias("at", "key"), *[F.col(c).alias(f"b_{c}") for c in traits])
    narrowed = None
    if edits == 1:
        crowded = _crowded(index)
        if not crowded.isEmpty():
            members = probes.join(crowded, "key", "left_semi").select("at", F.col("b_h").alias("h"), F.col("b_g").alias("g"))
            narrowed = _narrowed_pairs(lines, stored(members, "crowded-lines"))
            index = index.join(crowded, "key", "left_anti")
    # Lines of equal length look each other up, so one direction is enough.
    once = F.when(F.col("at") < same_length, F.col("a_h") < F.col("b_h")).otherwise(F.col("a_h") != F.col("b_h"))
    other = once & (_letter_distance(F.col("a_letters"), F.col("b_letters")) <= 2 * edits)
    met = index.join(probes, (index["key"] == probes["key"]) & other).select(*PAIR)
    met = stored((met if narrowed is None else met.union(narrowed)).distinct(), "line-pairs")
    wanted = stored(met.select(F.col("a_h").alias("h"), F.col("a_g").alias("g")).union(met.select("b_h", "b_g")).distinct(), "met-lines")
    texts = stored(_among(lines, wanted).join(wanted, LINE, "left_semi").groupBy(*LINE)
                   .agg(F.first("line").alias("line"), F.min("place").alias("place")), "met-texts")
    a, b = (texts.select(*[F.col(c).alias(f"{side}_{c}") for c in texts.columns]) for side in "ab")
    close = met.join(a, ["a_h", "a_g"]).join(b, ["b_h", "b_g"]).where(F.levenshtein("a_line", "b_line", edits) >= 0)
    later = F.col("a_place") > F.col("b_place")
    return close.select(F.when(later, F.col("a_h")).otherwise(F.col("b_h")).alias("h"),
                        F.when(later, F.col("a_g")).otherwise(F.col("b_g")).alias("g")).distinct()


def repeated_lines(docs: DataFrame, min_chars: int = 40, edits: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, numbers): the lines of each document, from 0, that repeat an earlier line."""
    lines = _lines(docs, min_chars, id_col, text_col)
    keys = {f"key{i}": _key(F.col("line"), F.length("line"), edits, *at) for i, at in enumerate(lookups(edits))}
    traits = {c: F.when(F.length("line") >= min_chars, value) for c, value in {**keys, "letters": _letters(F.col("line"))}.items()}
    known = stored(lines.withColumns(traits).groupBy(*LINE)
                   .agg(F.min("place").alias("first"), F.count("*").alias("copies"), *[F.max(c).alias(c) for c in traits]), "lines")
    near = near_lines(lines, known.where("letters is not null"), edits).withColumn("near", F.lit(True))
    repeats = stored(known.select(*LINE, "first", "copies").join(near, LINE, "left")
                     .where("near or copies > 1").select(*LINE, "first", F.coalesce("near", F.lit(False)).alias("near")), "repeated-lines")
    found = (_among(lines, repeats).select("id", "number", "place", *LINE).join(repeats, LINE, "left")
             .groupBy("id", "number").agg(F.min(F.coalesce(F.col("near") | (F.col("place") != F.col("first")), F.lit(False))).alias("again")))
    return found.where("again").groupBy("id").agg(F.sort_array(F.collect_list("number")).alias("numbers"))


def _without(lines: Column, numbers: Column) -> Column:
    """``lines`` without those at the sorted places ``numbers``, joined from the stretches between them."""
    starts = F.concat(F.array(F.lit(0)), F.transform(numbers, lambda n: n + 1))
    ends = F.concat(numbers, F.array(F.size(lines)))
    return F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, F.greatest(b - a, F.lit(0)))))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, edits: int = 1, id_col: str = "doc_id", text_col: str = "text",
                        numbers_col: str | None = None) -> DataFrame:
    """``docs`` with repeated lines taken out of the texts; no row is dropped.

    A line goes if an equal one comes earlier: in a document with a smaller
    id, or further up in the same one.  Among lines of at least ``min_chars``
    characters, one within ``edits`` edits is enough.  The earliest of all
    stays, and so do blank lines under ``min_chars``.  A text that loses all its lines becomes empty; null stays null.
    Where rows share an id, a line goes only if it is a repeat in all of them.
    Other columns are kept; with ``numbers_col``, the numbers of the dropped
    lines are added under that name.
    """
    repeat_id, repeats = free_name(docs, "repeat_id"), free_name(docs, "repeats")
    repeated = repeated_lines(docs, min_chars, edits, id_col, text_col).select(F.col("id").alias(repeat_id), F.col("numbers").alias(repeats))
    joined = docs.join(repeated, F.col(id_col).eqNullSafe(F.col(repeat_id)), "left")
    text = F.when(F.col(repeats).isNull(), F.col(text_col)).otherwise(
        F.array_join(_without(F.split(F.col(text_col), "\n"), F.col(repeats)), "\n"))
    added = [F.coalesce(repeats, F.array().cast("array<int>")).alias(numbers_col)] if numbers_col else []
    return joined.select(*[text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns], *added)
