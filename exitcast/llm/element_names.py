"""Learn from labelled pages how an element's class, id and role predict whether it contains main text.

Names are split into hashed tokens: words, word bigrams and character n-grams, so that "commentlist"
shares features with "comments". Logistic regression fits the token weights, and their sum is one
feature for the gradient-boosted trees.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from itertools import pairwise
from zlib import crc32

import numpy as np

CHAR_NGRAM_LENGTH = 5
# Minimum number of distinct name strings a token must appear in to get a weight.
MIN_TOKEN_FREQUENCY = 3
REG_PARAM = 0.3
NUM_ITERATIONS = 200
# Names with these prefixes or suffixes describe an element's state or topic rather than its purpose.
MODIFIER_PREFIXES = frozenset("has with without no is tag category topic".split())
MODIFIER_SUFFIXES = frozenset("open closed enabled disabled free".split())

_WORD_RE = re.compile(r"[A-Z]?[^\W\dA-Z_]+|[A-Z]+(?![a-z])")


def hash_name_tokens(name_string: str) -> set[int]:
    """Tokenize an element's whitespace-separated names and return the token hashes."""
    tokens = []
    for name in name_string.split():
        words = [word.lower() for word in _WORD_RE.findall(name)]
        if len(words) > 1 and (
            words[0] in MODIFIER_PREFIXES or words[-1] in MODIFIER_SUFFIXES
        ):
            tokens.append("-".join(words))
            continue
        tokens += [*words, *map(" ".join, pairwise([*words, "$"]))]
        for anchored_word in (f"^{word}" for word in words):
            tokens.append(anchored_word[: CHAR_NGRAM_LENGTH - 1])
            tokens += (
                anchored_word[start : start + CHAR_NGRAM_LENGTH]
                for start in range(len(anchored_word) - CHAR_NGRAM_LENGTH + 1)
            )
    return {crc32(token.encode()) for token in tokens}


def naming_odds(name_string: str, weights: Mapping[int, float]) -> float:
    """Return the contribution of an element's names to its main-text log-odds. Unknown tokens contribute 0."""
    return sum(weights.get(token, 0.0) for token in hash_name_tokens(name_string))


def fit_token_weights(
    name_strings: Sequence[str], n_positive: np.ndarray, n_elements: np.ndarray
) -> dict[int, float]:
    """Fit token weights with AdaGrad, given the main-text and total element counts per distinct name string."""
    pairs = np.array(
        [
            (row, token)
            for row, name_string in enumerate(name_strings)
            for token in hash_name_tokens(name_string)
        ],
        np.int64,
    )
    rows, hashes = pairs.reshape(-1, 2).T
    hashes, columns, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    weights = np.zeros(len(hashes))
    squared_gradient_sum = np.full(len(hashes), 1e-9)
    for _ in range(NUM_ITERATIONS):
        probabilities = np.exp(
            -np.logaddexp(0, -np.bincount(rows, weights[columns], len(name_strings)))
        )
        errors = (probabilities - n_positive / n_elements) * np.sqrt(n_elements)
        gradient = (
            np.bincount(columns, errors[rows], len(hashes)) + REG_PARAM * weights
        ) * (counts >= MIN_TOKEN_FREQUENCY)
        squared_gradient_sum += gradient**2
        weights -= gradient / np.sqrt(squared_gradient_sum)
    return dict(
        zip(hashes[weights != 0].tolist(), weights[weights != 0].tolist(), strict=True)
    )
