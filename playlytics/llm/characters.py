"""Texts as arrays of lower-cased letter codes, in pieces of bounded length."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

#: Characters handled at once, which bounds memory for very long texts.
PIECE_CHARS = 1 << 19


@cache
def _folded() -> np.ndarray:
    """For every code point its lower-case letter's code point, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        low = chr(code).lower() if not 0xD800 <= code < 0xE000 else ""
        if len(low) == 1 and low.isalpha():
            table[code] = ord(low)
    return table


def letter_pieces(text: str | None, overlap: int = 0) -> Iterator[np.ndarray]:
    """The letters of ``text`` as code points, 0 for other characters, piece by piece.

    Each piece begins ``overlap`` characters before the end of the one before it.
    """
    text = text or ""
    for start in range(0, max(1, len(text) - overlap), PIECE_CHARS):
        piece = text[start:start + PIECE_CHARS + overlap]
        yield _folded()[np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)]
