"""Counts over whole texts, and the ratios that quality models read.

Words are maximal runs of characters other than space and the controls
tab to carriage return; ``bytes.split`` separates UTF-8 text in just this
way, so texts are handled as bytes and never decoded.
"""
from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_lines",
          "n_upper", "n_digits", "n_exclaims", "n_pipes", "n_stops"]
WINDOW = 5
SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)


def repeated_words(codes: np.ndarray, size: int, window: int = WINDOW) -> int:
    """Words inside a window of ``window`` words that occurs twice or more.

    ``codes`` numbers the words from 0 to ``size`` - 1.  Windows are compared
    by an exact number: word codes are appended as digits, and renumbered
    whenever the next digit could overflow 64 bits.
    """
    if len(codes) <= window:
        return 0
    keys, distinct = codes, size
    for step in range(1, window):
        if distinct * size >= 1 << 62:
            values, keys = np.unique(keys, return_inverse=True)
            distinct = len(values)
        keys = keys[:-1] * size + codes[step:]
        distinct *= size
    ordered = np.sort(keys)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    starts = np.flatnonzero(np.isin(keys, again))
    edges = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def count_text(text: bytes | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one UTF-8 text; a null text has no words."""
    text = text or b""
    words = text.split()
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    spaces = seen[32] + seen[9:14].sum()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), int(len(text) - seen[0x80:0xC0].sum() - spaces), int(seen[SYMBOLS].sum()),
            len(lines) - len(set(lines)), repeated_words(codes, len(numbers)), len(numbers), len(lines),
            int(seen[65:91].sum()), int(seen[48:58].sum()), int(seen[33]), int(seen[124]), int(seen[46]))


def _count(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(np.array([count_text(t) for t in texts], np.int64).reshape(-1, len(COUNTS)), columns=COUNTS)


def counts_of(text: Column) -> Column:
    """A struct with the ``COUNTS`` of each whole text."""
    return F.pandas_udf(_count, ", ".join(f"{c} bigint" for c in COUNTS))(text.cast("binary"))


def ratios(counts: Column) -> dict[str, Column]:
    """Features in comparable units, as expressions over a struct of ``COUNTS``."""
    def per(count: str, base: str) -> Column:
        return counts[count] / F.greatest(counts[base], F.lit(1))

    return {
        "symbol_share": per("n_symbols", "word_chars"),
        "repeat_share": per("n_repeat_words", "n_words"),
        "duplicate_line_share": per("n_dup_lines", "n_lines"),
        "distinct_share": per("n_distinct_words", "n_words"),
        "upper_share": per("n_upper", "word_chars"),
        "digit_share": per("n_digits", "word_chars"),
        "exclaim_share": per("n_exclaims", "n_words"),
        "pipe_share": per("n_pipes", "n_words"),
        "stop_share": per("n_stops", "n_words"),
        "word_length": per("word_chars", "n_words"),
        "log_words": F.log1p(counts["n_words"].cast("double")),
    }


RATIOS = ["symbol_share", "repeat_share", "duplicate_line_share", "distinct_share", "upper_share", "digit_share",
          "exclaim_share", "pipe_share", "stop_share", "word_length", "log_words"]
