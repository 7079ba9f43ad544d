"""The gap-weighted subsequence kernel (Lodhi et al., 2002), and a Nystroem SVM over sliding character windows.

A string's features are its four-character subsequences, weighted by a factor of ``DECAY`` per skipped
character, so "stuupid", "stxupid" and "stu pid" remain similar to "stupid". The kernel is the
dot product of two strings' feature vectors.

The decision function is a weighted sum of kernels with a few landmark strings. It reduces to one weight
per subsequence, so computing the margins of all windows in a text takes a few table lookups per character.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from exitcast.llm.batches import sizes_to_offsets, concat_ranges

LENGTH = 4
# With two gaps, a repeated syllable as in "ororon" would count the same subsequence four times.
MAX_GAPS = 1
DECAY = 0.85
WINDOW = 10
# Margin of a window that matches no landmark. Low enough that half an insult is still classified as clean.
BIAS = -3.0
MAX_NEWTON_ITERATIONS = 40
WINDOWS_AT_ONCE = 1 << 14

# Offsets of a subsequence's remaining characters relative to its first.
_SUBSEQUENCE_PATTERNS = tuple(combinations(range(1, LENGTH + MAX_GAPS), LENGTH - 1))


def _build_index_table(values: np.ndarray, size: int) -> np.ndarray:
    """Build a lookup table that maps distinct ``values`` to 1-based indices, and all other values below ``size`` to 0."""
    is_used = np.bincount(values.ravel(), minlength=size) > 0
    return np.cumsum(is_used) * is_used


def to_code_point_matrix(texts: Sequence[str]) -> np.ndarray:
    """Encode strings as columns of code points, zero-padded to the longest string and to at least ``WINDOW``."""
    length = max([WINDOW, *map(len, texts)])
    return np.array(texts, f"<U{length}").view(np.uint32).reshape(-1, length).T


class Landmarks:
    """A small set of short reference strings that every window is compared with.

    Their subsequences are indexed exactly, without hashing: each feature ID is a cell in a grid of
    leading bigram by trailing bigram.
    """

    def __init__(self, ngrams: Sequence[str]) -> None:
        self.pieces = list(ngrams)
        subsequences = np.array(
            [
                (
                    row,
                    pattern[-1] + 1 - LENGTH,
                    *(ord(ngram[start + offset]) for offset in (0, *pattern)),
                )
                for row, ngram in enumerate(ngrams)
                for pattern in _SUBSEQUENCE_PATTERNS
                for start in range(len(ngram) - pattern[-1])
            ]
        )
        self.symbols = _build_index_table(
            subsequences[:, 2:], subsequences[:, 2:].max() + 2
        )
        self.base, symbols = self.symbols.max() + 1, self.symbols[subsequences[:, 2:]]
        heads, tails = (symbols[:, ::2] * self.base + symbols[:, 1::2]).T
        self.tails = _build_index_table(tails, self.base**2)
        self.heads = _build_index_table(heads, self.base**2) * (self.tails.max() + 1)
        self.n_cells, feature_ids = (
            self.heads.max() + self.tails.max() + 1,
            self.heads[heads] + self.tails[tails],
        )
        order = feature_ids.argsort(kind="stable")
        self.cells = feature_ids[order]
        self.rows = subsequences[order, 0]
        self.weights = DECAY ** subsequences[order, 1]

    def cells_of(self, code_points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each of ``_SUBSEQUENCE_PATTERNS``, yield its gap count and the feature ID at each position along axis 0."""
        symbols = self.symbols.take(code_points, mode="clip")
        leading = symbols * self.base
        bigrams = {
            step: leading[:-step] + symbols[step:] for step in range(1, MAX_GAPS + 2)
        }
        heads, tails = (
            {step: table.take(codes) for step, codes in bigrams.items()}
            for table in (self.heads, self.tails)
        )
        for second, third, last in _SUBSEQUENCE_PATTERNS:
            yield last + 1 - LENGTH, heads[second][: len(code_points) - last] + tails[
                last - third
            ][third:]

    def kernel(self, code_points: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between a bounded batch of strings (one per column) and the landmarks."""
        n_strings = code_points.shape[1]
        offsets = sizes_to_offsets(np.bincount(self.cells, minlength=self.n_cells))
        flat_indices, products = [], []
        for n_gaps, feature_ids in self.cells_of(code_points):
            feature_ids = feature_ids.ravel()
            counts = offsets[feature_ids + 1] - offsets[feature_ids]
            postings = concat_ranges(offsets[feature_ids], counts)
            string_ids = np.repeat(np.arange(len(feature_ids)) % n_strings, counts)
            flat_indices.append(string_ids * len(self.pieces) + self.rows[postings])
            products.append(DECAY**n_gaps * self.weights[postings])
        sums = np.bincount(
            np.concatenate(flat_indices),
            np.concatenate(products),
            n_strings * len(self.pieces),
        )
        return sums.reshape(n_strings, -1)


@dataclass(frozen=True)
class KernelSvm:
    """A fitted kernel SVM with one coefficient per landmark."""

    landmarks: Landmarks
    coefficients: np.ndarray

    def margins(self, code_points: np.ndarray) -> np.ndarray:
        """Return the decision value of the window at each position along axis 0; positive for the positive class."""
        landmarks = self.landmarks
        weights = np.bincount(
            landmarks.cells,
            landmarks.weights * self.coefficients[landmarks.rows],
            landmarks.n_cells,
        ).astype("f4")
        margins = np.full(
            (max(len(code_points) - WINDOW + 1, 0), *code_points.shape[1:]),
            BIAS,
            np.float32,
        )
        for start in range(0, len(margins), WINDOWS_AT_ONCE):
            batch_margins = margins[start : start + WINDOWS_AT_ONCE]
            sums_by_gaps = [0] * (MAX_GAPS + 1)
            for n_gaps, feature_ids in landmarks.cells_of(
                code_points[start : start + len(batch_margins) + WINDOW - 1]
            ):
                sums_by_gaps[n_gaps] += weights.take(feature_ids)
            for n_gaps, sums in enumerate(sums_by_gaps):
                sums *= DECAY**n_gaps
                for offset in range(WINDOW - LENGTH - n_gaps + 1):
                    batch_margins += sums[offset : offset + len(batch_margins)]
        return margins


def fit_svm(
    windows: np.ndarray,
    labels: np.ndarray,
    target_margins: np.ndarray,
    sample_weights: np.ndarray,
    ngrams: Sequence[str],
    negative_ngrams: Sequence[str] = (),
) -> KernelSvm:
    """Minimise ``|w|^2 / 2`` plus the weighted squared hinge loss over the windows, with w in the landmarks' span.

    A window has zero loss once its signed label times its margin reaches its target margin. Restricting w
    to that span is equivalent to the Nystroem kernel approximation. The solver is projected Newton's method.

    The landmarks are ``ngrams`` and ``negative_ngrams``. The latter are constrained to non-positive
    coefficients, so they can only lower a margin.
    """
    all_ngrams = np.array([*ngrams, *negative_ngrams])
    landmarks = Landmarks(all_ngrams)
    upper_bounds = np.repeat([np.inf, 0], [len(ngrams), len(negative_ngrams)])
    gram_matrix = landmarks.kernel(to_code_point_matrix(all_ngrams)) + 1e-6 * np.eye(
        len(all_ngrams)
    )
    kernel, hessian, active_weights, coefficients = (
        landmarks.kernel(windows),
        gram_matrix.copy(),
        0 * sample_weights,
        np.zeros(len(all_ngrams)),
    )

    def compute_hinge_losses(candidate: np.ndarray) -> np.ndarray:
        return np.maximum(target_margins - labels * (kernel @ candidate + BIAS), 0)

    def compute_loss(candidate: np.ndarray) -> float:
        return (
            candidate @ gram_matrix @ candidate / 2
            + sample_weights @ compute_hinge_losses(candidate) ** 2
        )

    for _ in range(MAX_NEWTON_ITERATIONS):
        weight_delta = (
            2 * sample_weights * (compute_hinge_losses(coefficients) > 0)
            - active_weights
        )
        hessian += (
            kernel[weight_delta != 0].T * weight_delta[weight_delta != 0]
        ) @ kernel[weight_delta != 0]
        active_weights = active_weights + weight_delta
        gradient = (
            gram_matrix @ coefficients
            - active_weights * labels * compute_hinge_losses(coefficients) @ kernel
        )
        is_free = (coefficients < upper_bounds - 1e-6) | (gradient > 0)
        step, previous_loss = np.zeros(len(all_ngrams)), compute_loss(coefficients)
        step[is_free] = np.linalg.solve(hessian[is_free][:, is_free], gradient[is_free])
        candidates = (
            np.minimum(coefficients - step / 2**n_halvings, upper_bounds)
            for n_halvings in range(20)
        )
        coefficients = next(
            (
                candidate
                for candidate in candidates
                if compute_loss(candidate) < previous_loss
            ),
            coefficients,
        )
        if compute_loss(coefficients) > previous_loss * (1 - 1e-5):
            break
    is_used = coefficients < upper_bounds
    return KernelSvm(Landmarks(all_ngrams[is_used].tolist()), coefficients[is_used])
