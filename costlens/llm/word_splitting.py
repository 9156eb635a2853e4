"""Pre-tokenization for byte-level tokenizers: split text into words that merges never cross."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import regex

# The published pre-tokenization pattern for byte-level tokenizers.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16, as hexadecimal code points. The regex module
# recognises them, whereas the tokenizers library treats them as symbols.
NEWER_CHARACTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""


def build_word_splitter() -> Callable[[str], list[str]]:
    """Build a function that splits any text at the same boundaries as the tokenizers library."""
    pattern = regex.compile(WORD_PATTERN)
    is_newer = np.zeros(0x110000, bool)
    for code_range in NEWER_CHARACTERS.split():
        bounds = [int(bound, 16) for bound in code_range.split("-")]
        is_newer[bounds[0] : bounds[-1] + 1] = True

    def split(text: str) -> list[str]:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        mask = is_newer.take(code_points)
        if not mask.any():
            return pattern.findall(text, concurrent=False)
        masked = (
            np.where(mask, ord("#"), code_points)
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
        )
        return [text[slice(*word.span())] for word in pattern.finditer(masked)]

    return split
