"""Pre-tokenization regex for byte-level tokenizers, with letter and number classes pinned to Unicode 16.0.

This matches the version used by the ``tokenizers`` library. The classes are expanded into explicit
ranges on the driver, so token ids do not depend on any executor's Unicode tables.
"""

from __future__ import annotations

import unicodedata
from itertools import groupby

UNICODE_VERSION = (16, 0, 0)
FIRST_ASTRAL = 0x10000
# There are no letters or numbers at or above this code point.
N_CODE_POINTS = 0x34000

# Letters and numbers added in Unicode 15.1 and 16.0, which Python before 3.14 does not fully support.
ADDED_CODE_POINTS = {
    "L": "1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E"
    " 11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0"
    " 2EBF0-2EE5D",
    "N": "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA",
}
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _build_char_classes(n_code_points: int) -> tuple[str, str]:
    """Return the regex character ranges, without brackets, for letters and numbers below ``n_code_points``."""
    if tuple(map(int, unicodedata.unidata_version.split("."))) > UNICODE_VERSION:
        raise RuntimeError(
            f"Python's Unicode {unicodedata.unidata_version} is newer than that of the word pattern"
        )
    categories = [
        unicodedata.category(chr(code_point))[0] for code_point in range(N_CODE_POINTS)
    ]
    for category, hex_ranges in ADDED_CODE_POINTS.items():
        for first, _, last in (
            hex_range.partition("-") for hex_range in hex_ranges.split()
        ):
            for code_point in range(int(first, 16), int(last or first, 16) + 1):
                categories[code_point] = category
    spans = [
        (category, list(code_points))
        for category, code_points in groupby(
            range(n_code_points), categories.__getitem__
        )
    ]
    return tuple(
        "".join(
            f"{chr(span[0])}-{chr(span[-1])}"
            for category, span in spans
            if category == target
        )
        for target in "LN"
    )


def word_pattern(n_code_points: int = N_CODE_POINTS) -> str:
    """Build the pattern for Python's ``re``. Limiting it to code points below ``FIRST_ASTRAL`` is much faster."""
    (letters, numbers), space = _build_char_classes(n_code_points), WHITE_SPACE
    runs = f" ?[{letters}]+| ?[{numbers}]+| ?[^{space}{letters}{numbers}]+"
    return f"'s|'t|'re|'ve|'m|'ll|'d|{runs}|[{space}]+(?![^{space}])|[{space}]+"
