"""SimHash groups, connected components and repeated lines."""
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from thermostar.llm.components import connected_components
from thermostar.llm import line_dedup
from thermostar.llm.line_dedup import drop_repeated_lines
from thermostar.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash


def union(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 240)] + [(900, 900)]
    links += [(rng.randint(300, 420), rng.randint(300, 420)) for _ in range(70)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    proper = [(a, b) for a, b in links if a != b]
    assert found == union({n for link in proper for n in link}, proper)


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_follows_its_definition():
    for text in ["", "One", "one TWO", "a b c d É", "x y " * 40]:
        words = "".join(c.lower() if c.isascii() else c for c in text).split(" ")
        words = [w for w in words if w]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash(text.encode(), 3) % (1 << 64) == expected


def near_copies(rng):
    """Made-up texts with exact copies and copies that differ in a few words."""
    texts = []
    for _ in range(12):
        words = [f"w{rng.randint(0, 10**6)}" for _ in range(rng.choice([3, 60, 400]))]
        for _ in range(rng.choice([1, 3, 12])):
            changed = list(words)
            for _ in range(rng.choice([0, 0, 1, 2])):
                changed[rng.randrange(len(changed))] = "changed"
            texts.append(" ".join(changed))
    return texts


def test_groups_match_all_pairs(documents):
    texts = [*near_copies(random.Random(3)), None, "", " \n"]
    prints = [simhash((t or "").encode(), 3) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if ((prints[i] ^ prints[j]) % (1 << 64)).bit_count() <= 3]
    expected = union(range(len(texts)), links)
    docs = documents(texts).withColumns({"fingerprint": F.lit(1), "other_id": F.lit(2), "component_id": F.lit(3)})
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()} == expected
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(expected.values())
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def within(a, b, k):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1] <= k


def edited(rng, line):
    for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 4])):
        at = rng.randint(0, len(line))
        line = rng.choice([line[:at] + rng.choice("abx") + line[at:], line[:at] + line[at + 1:], line[:at] + "z" + line[at + 1:]])
    return line


@pytest.mark.parametrize("edits", [1, 2])
def test_repeated_lines_match_all_pairs(documents, edits):
    rng = random.Random(edits)
    lines = ["".join(rng.choices("abcde fgh", k=rng.randint(8, 24))) for _ in range(40)]
    texts = ["\n".join(edited(rng, rng.choice(lines)) for _ in range(rng.randint(0, 5))) for _ in range(90)]
    seen, expected = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in text.split("\n"):
            again = line in seen if len(line) < 8 else any(within(line, s, edits) for s in seen if len(s) >= 8)
            seen += [line] if line.strip() or len(line) >= 8 else []
            kept += [] if again else [line]
        expected[i] = "\n".join(kept)
    docs = documents(texts).withColumns({"repeats": F.lit(1), "repeat_id": F.lit(2), "line": F.lit("x")})
    cleaned = drop_repeated_lines(docs, min_chars=8, edits=edits)
    assert cleaned.columns == docs.columns and {r.doc_id: r.text for r in cleaned.collect()} == expected


def test_crowded_lines_match_all_pairs(documents, monkeypatch):
    """Lines that share long parts are narrowed down; the crowd is small here so that several steps are taken."""
    monkeypatch.setattr(line_dedup, "CROWD", 2)
    rng = random.Random(8)
    lines = [f"{rng.choice('ab')} request {rng.randint(0, 400)} took {rng.choice([7, 12, 120])} ms" for _ in range(150)]
    lines += [edited(rng, rng.choice(lines)) for _ in range(50)]
    kept = [line for i, line in enumerate(lines) if not any(within(line, earlier, 1) for earlier in lines[:i])]
    cleaned = drop_repeated_lines(documents(["\n".join(lines[:90]), "\n".join(lines[90:])]), min_chars=8).orderBy("doc_id").collect()
    assert "\n".join(r.text for r in cleaned).split("\n") == kept


def test_equal_lines_go_at_every_length(documents):
    text = "a heading\n\nThis line is long enough to be compared by edits.\n}\n \t\nthe end"
    docs = documents([text, text, "a headinG\n}\n\n\nthe end\nnew"])
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == {0: text, 1: "\n \t", 2: "a headinG\n\n\nnew"}


def test_repeated_lines_of_odd_documents(documents):
    line = "a line that is long enough to be looked at by the filter"
    docs = documents([(1, None), (2, ""), (3, line), (3, line), (4, f"{line}\nshort\nshort\n"), (None, f"{line} too, really")])
    rows = sorted((r.doc_id or 0, r.text) for r in drop_repeated_lines(docs).where("doc_id is null or doc_id > 1").collect())
    assert rows == [(0, f"{line} too, really"), (2, ""), (3, line), (3, line), (4, "short\n")]
    assert drop_repeated_lines(docs).where("text is null").count() == 1
    assert drop_repeated_lines(docs.limit(0)).count() == 0
