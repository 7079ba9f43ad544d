"""Normalize text to arrays of lowercase code points, collapsing each run of separators to one space."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from exitcast.llm.batches import to_code_points

SPACE = 32
# Delimiter between concatenated texts.
GAP = 0

# Scripts that are written without spaces: Thai and Lao, Myanmar, Khmer, and Chinese and Japanese.
_UNSPACED_SCRIPT_RANGES = (
    (0xE00, 0xF00),
    (0x1000, 0x10A0),
    (0x1780, 0x1800),
    (0x2E80, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x40000),
)
# There are no letters or digits at or above this code point.
_N_CODE_POINTS = 0x34000
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def build_normalization_table(
    is_word_char: Callable[[str], bool] = str.isalnum,
) -> np.ndarray:
    """Build a code point lookup table that maps word characters to lowercase and all others to a space."""
    characters = map(chr, range(_N_CODE_POINTS))
    return np.fromiter(
        (ord(char.lower()[0]) if is_word_char(char) else SPACE for char in characters),
        np.uint32,
    )


def normalize_text(
    text: str, normalization_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized code points and their offsets in the original ``text``."""
    letters = normalization_table.take(to_code_points(text), mode="clip")
    keep_mask = letters != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    offsets = np.flatnonzero(keep_mask)
    return letters.take(offsets), offsets


def as_text(letters: np.ndarray) -> str:
    """Decode an array of code points to a string."""
    return letters.astype("<u4").tobytes().decode("utf-32-le")


def is_unspaced_script(letters: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that belong to scripts written without spaces between words."""
    return np.searchsorted(np.ravel(_UNSPACED_SCRIPT_RANGES), letters, "right") % 2 == 1


def hash_char_ngrams(
    letters: np.ndarray, ngram_size: int, bits: int = 32
) -> np.ndarray:
    """Return a ``bits``-bit hash for each sliding window of ``ngram_size`` characters."""
    ngram_count = max(len(letters) - ngram_size + 1, 0)
    hashes = np.zeros(ngram_count, np.uint32)
    for offset in range(ngram_size):
        hashes += letters[offset : offset + ngram_count]
        hashes *= _HASH_MULTIPLIER
    return hashes >> np.uint32(32 - bits)
