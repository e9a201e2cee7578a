"""Byte-level vocabulary parsing and pre-tokenization."""

import base64
import sys
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from signfold.llm.arrays import string_bytes

# The pattern that the byte-level vocabularies were trained with. Each match is a pre-token.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse the ``<base64 token> <rank>`` lines of a ``.tiktoken`` file into a token-to-id map."""
    lines = (line.split() for line in rank_file.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def pretoken_starts(texts: pa.Array) -> np.ndarray:
    """Return the byte offset of each `SPLIT_PATTERN` match in the concatenated texts.

    Match boundaries depend on only a few characters of context, so the search is vectorized.
    """
    data, offsets = string_bytes(texts)
    char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    classes = _char_classes()[code_points]
    is_space = classes == _SPACE

    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[np.searchsorted(char_offsets, offsets)] = True
    is_match_start = is_text_start.copy()
    # A change of character class starts a match, unless a preceding space already started it.
    is_match_start[1:-1] |= (classes[1:] != classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    # The last character of a whitespace run starts a new match, unless the run ends the text.
    is_match_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1]

    apostrophes = np.flatnonzero(is_match_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_start[matches + step]]
            matches = matches[code_points[matches + step] == ord(letter)]
        is_match_start[matches + 1] = False
        is_match_start[matches + len(suffix) + 1] = True
    return char_offsets[is_match_start[:-1]]


@cache
def _char_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Regex engines follow different Unicode versions and disagree on thousands of letters, so the
    classes are derived from tiktoken, the reference implementation.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    characters = code_points.astype("<u4").tobytes().decode("utf-32-le")
    byte_ranks = {bytes([value]): value for value in range(256)}
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        encoding = tiktoken.Encoding(
            "bytes", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched_chars = bytes(encoding.encode_ordinary(characters)).decode()
        classes[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = char_class
    return classes
