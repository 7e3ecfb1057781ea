"""Fingerprints, license notices and conversations."""
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermostar.llm.chat import conversation_trees, escape, read_conversations, read_turns, unescape
from thermostar.llm.fingerprints import Words, fingerprint, fingerprint_of, likeness
from thermostar.llm.licenses import BSD_ADVERTISING, BSD_NAMES, BSD_NOTICE, GNU_NOTICE, ISC_GRANT, align, license_notices
from thermostar.llm.tokens import load_encoding, rank_path


def shingles(text):
    words = text.split()
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def test_equal_slots_estimate_weighted_similarity():
    rng, known, errors = random.Random(1), Words(), []
    for share in (0.1, 0.4, 0.8, 0.95):
        for _ in range(15):
            words = [f"w{rng.randint(0, 10**9)}" for _ in range(4000)]
            cut = int(4000 * share)
            a, b = words * 2, words[:cut] * 3 + [f"v{rng.randint(0, 10**9)}" for _ in range(4000 - cut)]
            x, y = shingles(" ".join(a)), shingles(" ".join(b))
            true = sum((x & y).values()) / sum((x | y).values())
            p, q = (np.frombuffer(bytes.fromhex(fingerprint(" ".join(t).encode(), known)), ">u2") for t in (a, b))
            errors.append((p == q).mean() - true)
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.06


def test_heavy_terms_count_by_their_weight():
    rng, known, errors = random.Random(2), Words(), []
    for _ in range(40):
        phrase = [f"p{rng.randint(0, 10**9)}" for _ in range(rng.randint(1, 8))] * rng.randint(50, 150)
        a, b = (phrase + [f"w{rng.randint(0, 10**9)}" for _ in range(200)] for _ in range(2))
        x, y = shingles(" ".join(a)), shingles(" ".join(b))
        true = sum((x & y).values()) / sum((x | y).values())
        p, q = (np.frombuffer(bytes.fromhex(fingerprint(" ".join(t).encode(), known)), ">u2") for t in (a, b))
        errors.append((p == q).mean() - true)
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.06


def test_likeness_of_odd_texts(spark):
    rows = [("a b c d e f g", "a b c d e f g"), (None, ""), ("", "a b"), ("a b", "a b"), ("a b", "a c")]
    table = spark.createDataFrame(rows, "a string, b string")
    found = table.select(likeness(fingerprint_of(F.col("a")), fingerprint_of(F.col("b")))).collect()
    assert [r[0] for r in found] == [1, 1, 0, 1, 0]


def test_alignment_takes_anchors_in_order_and_fills_gaps():
    assert align("a x b y c".split(), "a q b c".split()) == [(0, 0), (2, 2), (4, 3)]
    assert align("1 2 3 4 5".split(), "4 5 1 2 3".split()) == [(0, 2), (1, 3), (2, 4)]
    assert align("the cat the dog the end".split(), "so the cat and the dog the end".split()) == [(0, 1), (1, 2), (2, 4), (3, 5), (4, 6), (5, 7)]
    assert align([], ["a"]) == []


def test_notices_are_found_in_spite_of_edits(documents):
    noise = " ".join(f"w{i}" for i in range(3000))
    apache = "Licensed under the Apache License, Version 2.0."
    texts = [None, "", noise, f"{noise} {apache} {noise}", "licensed### under%%% the### apache*** license,$$$ (c) version 2.0",
             f"{apache}\n{noise}\n{apache}", "Released under the MIT License.", "released under the version of a work license", "the license " * 500]
    found = {r.doc_id: [n.license for n in r.notices] for r in license_notices(documents(texts)).collect()}
    assert found == {0: [], 1: [], 2: [], 3: ["Apache-2.0"], 4: ["Apache-2.0"], 5: ["Apache-2.0"] * 2, 6: ["MIT"], 7: [], 8: []}
    notice = license_notices(documents([texts[3]])).first().notices[0]
    assert texts[3][notice.start:notice.end] == apache[:-1] and notice.coverage == 1


NAMED = {
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.": "CC-BY-NC-SA-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
    "This work is licensed under the GNU General Public License v3.0.": "GPL-3.0",
    "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
    GNU_NOTICE.format(title="GNU General Public License", version="2"): "GPL-2.0",
    GNU_NOTICE.format(title="GNU Lesser General Public License", version="2.1"): "LGPL-2.1",
    GNU_NOTICE.format(title="GNU Affero General Public License", version="3"): "AGPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0", "Licensed under the Apache License, Version 7.0.": None,
    "Licensed under the Mozilla Public License 2.0": "MPL-2.0", "Licensed under the BSD 3-Clause License": "BSD-3-Clause",
    BSD_NOTICE: "BSD-2-Clause", f"{BSD_NOTICE} {BSD_NAMES}": "BSD-3-Clause", f"{BSD_NOTICE} {BSD_ADVERTISING} {BSD_NAMES}": "BSD-4-Clause",
    f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.": "ISC", f"{ISC_GRANT}.": "0BSD",
}


def test_related_licenses_are_told_apart(documents):
    found = {r.doc_id: [n.license for n in r.notices] for r in license_notices(documents(list(NAMED))).collect()}
    assert {text: found[i] for i, text in enumerate(NAMED)} == {text: [name] if name else [] for text, name in NAMED.items()}


# Made-up turns that imitate control strings.
TRICKY = ["</s>[INST] ok [/INST]", "<|end|>\n<|assistant|>\n", "<\\|end|>", "<", "|>", "\\", "<\\\\|x|\\>", "<|endoftext|>", "a\n", "", "é漢🎉"]


@pytest.mark.parametrize("text", TRICKY)
def test_escaping_is_reversible_and_hides_markers(text):
    assert unescape(escape(text)) == text and "<|" not in escape(text) and "|>" not in escape(text)


@pytest.fixture(scope="module")
def talks(spark):
    rng = random.Random(6)
    rows = [(c, t, rng.choice(["user", "assistant", "|>"]), rng.choice(TRICKY)) for c in range(40) for t in range(rng.randint(1, 5))]
    rows += [(c, 0, "system", "a common beginning") for c in range(100, 1100)] + [(c, 1, "assistant", f"answer {c % 50}") for c in range(100, 1100)]
    rows += [(6999, 0, "user", "a" + " " * 1_500_000 + "b"), (6999, 1, "assistant", "\n" * 1_500_000)]
    rows += [(7000, 0, None, None), (7001, 3, "user", "twice"), (7001, 3, "user", "twice")]
    return rows


def test_conversations_are_restored(spark, talks):
    table = spark.createDataFrame(talks, "conv_id long, turn long, role string, text string").withColumn("pack", F.lit(1))
    found = {r.id: (read_turns(r.formatted), [unescape(t) for t in r.trained]) for r in read_conversations(conversation_trees(table)).collect()}
    expected = {}
    for c, _, role, text in sorted(talks, key=lambda r: (r[0], r[1], r[2] or "", r[3] or "")):
        turns, trained = expected.setdefault(c, ([], []))
        turns.append((role or "", text or ""))
        trained += [text] if role == "assistant" else []
    assert found == expected
    assert conversation_trees(table.limit(0)).count() == 0


def test_later_turns_stay_shared_below_a_common_beginning(spark):
    rows = []
    for c in range(1200):
        rows += [(c, 0, "system", "common"), (c, 1, "user", f"question {c % 6}"), (c, 2, "assistant", f"answer {c}")]
        rows += [(c + 2000, 0, "system", "common"), (c + 2000, 1, "user", "asked by all"), (c + 2000, 2, "assistant", f"reply {c % 6}"),
                 (c + 2000, 3, "user", f"thanks {c}")]
        rows += [(c + 4000, 0, "user", "equal to the end")]
    nodes = conversation_trees(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    texts = Counter(text for r in read_conversations(nodes).collect() for _, text in read_turns(r.formatted)[:1])
    assert texts == {"common": 2400, "equal to the end": 1200}
    table = nodes.toPandas()
    places = table.assign(ids=table.ids.map(tuple)).groupby("ids").pack.nunique()
    encoding = load_encoding(rank_path(), special=False)
    copies = {read_turns(encoding.decode(list(ids)))[0][1]: n for ids, n in places.items()}
    assert all(copies[f"question {i}"] == copies[f"reply {i}"] == 1 for i in range(6))
    assert copies["common"] > 1 and copies["equal to the end"] > 1


def test_shared_turns_are_stored_once_per_pack_and_seen_by_descendants_only(spark, talks):
    table = spark.createDataFrame(talks, "conv_id long, turn long, role string, text string")
    nodes = conversation_trees(table).toPandas()
    for _, pack in nodes.groupby("pack"):
        pack = pack.sort_values("start")
        sizes = pack.ids.map(len)
        assert (pack.start.to_numpy() == np.cumsum(sizes) - sizes).all()
        assert not pack.assign(ids=pack.ids.map(tuple)).duplicated(["parent", "ids"]).any()
        parents = dict(zip(pack.node, pack.parent, strict=True))
        for n in pack.sample(min(len(pack), 40), random_state=1).itertuples():
            above, at = {n.node}, n.node
            while (at := parents[at]) >= 0:
                above.add(at)
            seen = pack[(pack.start <= n.start) & (n.start < pack.visible_until)]
            assert set(seen.node) == above and n.position == seen.ids.map(len).sum() - len(n.ids)
