"""Byte-level BPE token ids from a published rank file."""
from __future__ import annotations

import base64
import os
import re

import numpy as np
import tiktoken

RANK_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The splitting pattern runs out of stack on about a million white-space characters in a row.
LONG_GAP = 100_000
GAPS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_GAP)


def rank_path(path: str | None = None) -> str:
    """``path``, or the rank file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def load_encoding(path: str, special: bool = True) -> tiktoken.Encoding:
    """The tokenizer of a rank file; with ``special`` the end-of-text string has an id of its own."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)} if special else {})


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of any text.

    A very long run of white space is taken out of the text and encoded as the
    one piece that the splitting pattern makes of it: all of it before the end
    of a text or a special string, else all but its last character.
    """
    found, start = [], 0
    for gap in GAPS.finditer(text) if len(text) >= LONG_GAP else ():
        closed = gap.end() == len(text) or any(text.startswith(s, gap.end()) for s in encoding.special_tokens_set)
        end = gap.end() - (not closed)
        found += [encoding.encode_to_numpy(text[start:gap.start()], allowed_special="all"),
                  np.array(encoding._encode_single_piece(text[gap.start():end]), np.uint32)]
        start = end
    found.append(encoding.encode_to_numpy(text[start:], allowed_special="all"))
    return np.concatenate(found) if len(found) > 1 else found[0]
