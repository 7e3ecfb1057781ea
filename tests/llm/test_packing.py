"""Token pieces and their sequences."""
import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from thermostar.llm.packing import best_fit, cut, least_bins, pack_documents
from thermostar.llm.tokens import encode, load_encoding, rank_path


def test_ids_equal_those_of_the_published_tokenizer():
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoding = load_encoding(rank_path())
    pool = [" ", "  ", "\n", "\t", "\xa0", "\x85", "a", "Be", "é", "ß", "1", "²", "漢", "🎉", "'s", "'ll", "<|endoftext|>", "-", "...", "\x00", "é"]
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choices(pool, k=rng.randint(0, 14)))
        assert encoding.encode(text, allowed_special="all") == reference.encode(text, add_special_tokens=False).ids


LONG_GAPS = [" " * 2_000_000, "a" + "\n" * 2_000_000 + "b", "w" + " " * 150_000 + " x " + "\t\n" * 80_000 + "<|endoftext|> y", "\u3000" * 120_000 + "z"]


def test_very_long_white_space_is_encoded_alike(documents):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoding, expected = load_encoding(rank_path()), []
    for text in LONG_GAPS:
        expected.append(reference.encode(text, add_special_tokens=False).ids)
        assert encode(encoding, text).tolist() == expected[-1]
    packed = pack_documents(documents(LONG_GAPS)).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    assert {r.doc_id: r.n for r in packed} == {i: len(ids) + 1 for i, ids in enumerate(expected)}


def test_only_the_first_piece_is_short():
    assert list(cut(5, 10)) == [(0, 5)]
    assert list(cut(20, 10)) == [(0, 10), (10, 10)]
    assert list(cut(21, 10)) == [(0, 1), (1, 10), (11, 10)]


def test_best_fit_fills_bins_and_bounds_hold():
    rng = np.random.default_rng(0)
    for high in (20, 60, 100):
        lengths = np.sort(rng.integers(1, high + 1, 400))[::-1]
        bins, offsets, filled = best_fit(lengths, 100)
        for b in range(len(filled)):
            order = np.argsort(offsets[bins == b])
            sizes = lengths[bins == b][order]
            assert (offsets[bins == b][order] == np.cumsum(sizes) - sizes).all() and sizes.sum() == filled[b] <= 100
        assert least_bins(lengths, 100) <= len(filled) <= 1.05 * least_bins(lengths, 100) + 1
    assert least_bins(np.array([60] * 7), 100) == 7
    assert least_bins(np.array([34] * 9), 100) == 5


def test_packing_restores_every_document(documents):
    rng = random.Random(7)
    texts = [" ".join(rng.choices(["alpha", "beta", "漢字", "x"], k=rng.choice([0, 3, 40, 200]))) for _ in range(60)] + [None]
    docs = documents([*texts, (3, texts[3]), (None, "no id")])
    rows = pack_documents(docs, capacity=64).toPandas()
    encoding = load_encoding(rank_path())
    expected = {}
    for i, text in enumerate(texts):
        ids = np.array([*encoding.encode(text or ""), 2], "<u4")
        expected[i] = [(p, s, n, zlib.crc32(ids[s:s + n].tobytes())) for p, (s, n) in enumerate(cut(len(ids), 64))]
    for i, pieces in expected.items():
        found = rows[rows.doc_id == i].sort_values("piece")
        got = list(zip(found.piece, found.start, found.length, found.ids_crc32, strict=True))
        assert got == sorted(pieces * (2 if i == 3 else 1))
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 64
    assert rows.sequence_id.nunique() <= 1.05 * least_bins(rows.length.to_numpy(), 64) + 1
    assert pack_documents(docs.limit(0)).count() == 0


def test_groups_exchange_what_does_not_fit(documents, monkeypatch):
    monkeypatch.setattr("thermostar.llm.packing.GROUP", 12)
    rng = random.Random(2)
    docs = documents([" x" * rng.randint(1, 60) for _ in range(200)])
    rows = pack_documents(docs, capacity=64).toPandas()
    lengths = rows.sort_values("doc_id").length.to_numpy()
    alone = sum(len(best_fit(np.sort(g)[::-1], 64)[2]) for g in np.array_split(lengths, 17))
    assert len(rows) == 200 and rows.groupby("sequence_id").length.sum().max() <= 64
    assert least_bins(lengths, 64) <= rows.sequence_id.nunique() < alone


def test_rows_without_an_id_are_dealt_over_groups(documents, monkeypatch):
    monkeypatch.setattr("thermostar.llm.packing.GROUP", 12)
    rows = pack_documents(documents([(None, "x x")] * 100), capacity=64).toPandas()
    assert len(rows) == 100 and rows.doc_id.isna().all()
    assert (rows.sequence_id // (1 << 24)).nunique() > 4
